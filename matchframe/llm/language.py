"""Language identification with span-level labels for mixed-language text.

A word is a run of letters in a single script, and its candidate languages are those that use that
script. Each candidate is scored from the word's character n-grams. Viterbi decoding then assigns
the best language to every word, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from matchframe.llm import batches
from matchframe.llm.frames import document_key, stored, text_or_empty, exclude_documents
from matchframe.llm.words import TokenizedBatch, in_categories, lower_case, split_words

UNDETERMINED = "und"

# Unicode ranges of the major scripts. All other letters are grouped into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

SWITCH_PENALTY = 8.0
MIN_SCORE = 0.25
MAX_LANGUAGES = 256
MIN_SCRIPT_SHARE = 0.01
NGRAM_LETTERS = 4
# Cap each word's cost for a candidate language so that a single outlier cannot start a new span.
MAX_WORD_COST = 6.0

_NGRAM_BITS = 17
_NGRAM_SLOTS = 2**_NGRAM_BITS
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_EXCLUDED_SCORE = -1e4
_SCORES_PER_SLICE = 16 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """N-gram and script tables with one column per language, by descending training text size."""

    languages: tuple[str, ...]
    ngram_scores: np.ndarray
    written_in: np.ndarray
    """Boolean (script, language) matrix indicating which scripts each language uses."""


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from hashed n-gram and script counts over non-null (``text``, ``lang``) rows.

    The model uses about 0.5 MB per language and supports up to :data:`MAX_LANGUAGES` languages.
    """
    labelled = docs.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    ).dropna()
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"Column lang has more than {MAX_LANGUAGES} values")
    partial = batches.map_batches(
        labelled, _count_features, "lang string, slot long, count double"
    )
    totals = stored(
        partial.groupBy("lang", "slot").agg(F.sum("count").alias("count")), "n-grams"
    )
    sizes = totals.groupBy("lang").agg(F.sum("count").alias("size"))
    languages = tuple(row.lang for row in sizes.orderBy(desc("size"), "lang").collect())
    counts = np.zeros((_NGRAM_SLOTS + _N_SCRIPTS, len(languages)), np.float32)
    for lang_idx, language in enumerate(languages):
        table = totals.filter(col("lang") == language).drop("lang").toArrow()
        counts[table["slot"].to_numpy(), lang_idx] = table["count"].to_numpy()

    ngram_probs, script_probs = (
        part / part.sum(axis=0) for part in np.split(counts, [_NGRAM_SLOTS])
    )
    background_probs = ngram_probs.sum(axis=1, keepdims=True) / max(1, len(languages))
    scores = np.log(ngram_probs + 0.01 * background_probs + 1e-12) / NGRAM_LETTERS
    return LanguageModel(languages, scores, script_probs >= MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict ``lang_pred``, ``score`` and language ``spans`` for each (``doc_id``, ``text``) row.

    The prediction is the language whose spans cover the most letters, with ties going to the one
    with more training text. The score is its fraction of all letters times the confidence in those
    spans. Span ``start`` and ``end`` are code point offsets. ``document`` is the join key.

    Null text and text without letters get ``und``, a score of 0 and no spans, as does every text if
    the model has no languages. Letters in a script unknown to the model count toward no language.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = batches.map_column(
        docs.select("doc_id", document_key(), text_or_empty().alias("text")),
        "text",
        lambda texts: _identify_batch(texts, broadcast_model.value, switch_penalty),
        "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>",
        min(batches.SLICE_BYTES, _SCORES_PER_SLICE // max(1, len(model.languages))),
    )
    return predictions.select("doc_id", "lang_pred", "score", "spans", "document")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows identified as a known language with a score of at least ``min_score``.

    A model with no languages cannot score text, so it only drops rows without letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    is_rejected = (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    return exclude_documents(docs, identify_languages(docs, model).filter(is_rejected))


def viterbi_decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, ...]:
    """Viterbi-decode a batch of texts and return each span's first word index and label, in order.

    ``scores`` has one row per word and one column per label.
    """
    n_words, lengths = len(scores), np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    step_offsets = batches.lengths_to_offsets(active_counts)
    # Arrange the words in time-major order so that each step operates on a contiguous slice.
    step_ids = batches.offsets_to_segment_ids(step_offsets)
    word_order = (
        offsets[longest_first[np.arange(n_words) - step_offsets[step_ids]]] + step_ids
    )
    trellis = np.ascontiguousarray(scores[word_order].T)
    previous = None
    for start, n_active in zip(
        step_offsets.tolist(), active_counts.tolist(), strict=False
    ):
        current = trellis[:, start : start + n_active]
        if previous is not None:
            current += np.maximum(previous[:, :n_active], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    relative_scores = np.empty_like(trellis)
    relative_scores[:, word_order] = trellis

    # Backtrack: a path keeps its label until that label trails the best by more than the penalty.
    breaks = np.append(-1, np.flatnonzero(relative_scores < -penalty))
    text_starts = offsets[:-1][lengths > 0]
    ends = offsets[1:][lengths > 0] - 1
    span_starts, labels = [ends[:0]], [ends[:0]]
    while len(ends):
        label = relative_scores[:, ends].argmax(axis=0)
        last_break = (
            breaks[np.searchsorted(breaks, label * n_words + ends) - 1]
            - label * n_words
        )
        starts = np.maximum(last_break + 1, text_starts)
        span_starts.append(starts)
        labels.append(label)
        text_starts, ends = (
            text_starts[starts > text_starts],
            starts[starts > text_starts] - 1,
        )
    order = np.argsort(np.concatenate(span_starts))
    return np.concatenate(span_starts)[order], np.concatenate(labels)[order]


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> list:
    n_texts = len(texts)
    n_languages = len(model.languages)
    if not n_languages:
        return [[UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts]
    words = split_words(texts, _build_script_table(), lower_case())
    scripts, letter_counts = _get_scripts_and_letter_counts(words)
    candidates = model.written_in[scripts]
    valid_idx = np.flatnonzero(letter_counts[words.codes])
    codes = words.codes[valid_idx]
    offsets = np.searchsorted(valid_idx, words.offsets)
    scores = _score_words(words, candidates, model)[codes]
    span_starts, labels = viterbi_decode_spans(scores, offsets, penalty)

    bounds = np.append(span_starts, len(codes))
    span_offsets = np.searchsorted(span_starts, offsets)
    text_ids = batches.offsets_to_segment_ids(span_offsets)
    support = np.zeros((n_texts, n_languages))
    known_letters = letter_counts * candidates.any(axis=1)
    np.add.at(
        support, (text_ids, labels), batches.segment_sums(known_letters[codes], bounds)
    )
    best_lang = support.argmax(axis=1)
    total_letters = batches.segment_sums(letter_counts[codes], offsets)
    best_span_scores = (
        batches.segment_sums(scores, bounds) * (labels == best_lang[text_ids])[:, None]
    )
    confidence = np.exp(
        _log_softmax(batches.segment_sums(best_span_scores, span_offsets))
    )
    score = (support * confidence)[np.arange(n_texts), best_lang] / np.maximum(
        total_letters, 1
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    text_starts = words.text_offsets[text_ids]
    starts = words.starts[valid_idx[span_starts]]
    ends = words.ends[valid_idx[bounds[1:] - 1]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts, lang_names.take(labels)],
        ["start", "end", "lang"],
    )
    predicted = lang_names.take(np.where(total_letters > 0, best_lang, n_languages))
    return [predicted, np.minimum(score, 1), batches.to_list_array(span_offsets, spans)]


def _score_words(
    words: TokenizedBatch, candidates: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return the log probability of each language for each vocabulary word."""
    offsets, slots = _hash_ngrams(words)
    padded = np.vstack([model.ngram_scores, np.zeros_like(model.ngram_scores[:1])])
    logits = batches.segment_sums(
        sum(padded[row] for row in slots), offsets, np.float32
    )
    scores = np.maximum(
        _log_softmax(np.where(candidates, logits, -1e30)), -MAX_WORD_COST
    )
    is_unknown_script = ~candidates.any(axis=1, keepdims=True)
    return np.where(
        is_unknown_script, 0, np.where(candidates, scores, _EXCLUDED_SCORE)
    ).astype(np.float32)


def _count_features(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's features per language: n-gram slots, then letters per script."""
    counts = defaultdict(lambda: np.zeros(_NGRAM_SLOTS + _N_SCRIPTS))
    for batch in batches.slice_batches(rows, "text"):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words = split_words(texts, _build_script_table(), lower_case())
            scripts, letter_counts = _get_scripts_and_letter_counts(words)
            word_counts = np.bincount(words.codes) * (letter_counts > 0)
            offsets, slots = _hash_ngrams(words)
            weights = np.tile(np.repeat(word_counts, np.diff(offsets)), NGRAM_LETTERS)
            ngram_counts = np.bincount(slots.ravel(), weights, _NGRAM_SLOTS + 1)[:-1]
            script_counts = np.bincount(
                scripts, word_counts * letter_counts, _N_SCRIPTS
            )
            counts[language.as_py()] += np.append(ngram_counts, script_counts)
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "slot": nonzero,
                "count": totals[nonzero],
            }
        )


def _hash_ngrams(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each vocabulary word, padded with a boundary marker at both ends.

    Returns per-word offsets and one row of hash slots per n-gram length. Positions where no n-gram
    starts get the sentinel slot ``_NGRAM_SLOTS``.
    """
    offsets, code_points = words.vocabulary_points()
    padded_offsets = offsets + 2 * np.arange(len(offsets))
    size = padded_offsets[-1]
    padded = np.ones(size + NGRAM_LETTERS, np.uint32)
    padded[
        np.arange(len(code_points)) + 2 * batches.offsets_to_segment_ids(offsets) + 1
    ] = code_points
    remaining = np.repeat(padded_offsets[1:], np.diff(padded_offsets)) - np.arange(size)
    hashes = np.zeros(size, np.uint32)
    slots = np.empty((NGRAM_LETTERS, size), np.int32)
    for shift in range(NGRAM_LETTERS):
        hashes = (hashes ^ (hashes >> 15) ^ padded[shift : shift + size]) * np.uint32(
            0x9E3779B1
        )
        slots[shift] = np.where(
            remaining > shift, hashes >> (32 - _NGRAM_BITS), _NGRAM_SLOTS
        )
    return padded_offsets, slots


def _get_scripts_and_letter_counts(
    words: TokenizedBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vocabulary word's script id and letter count, excluding combining marks."""
    offsets, code_points = words.vocabulary_points()
    return _build_script_table()[code_points[offsets[:-1]]], batches.segment_sums(
        in_categories("L")[code_points], offsets
    )


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@cache
def _build_script_table() -> np.ndarray:
    """Map each code point to a 1-based script id for letters and marks, or 0 for anything else."""
    is_letter_or_mark = in_categories("L", "M")
    scripts = np.full(len(is_letter_or_mark), _N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    return scripts * is_letter_or_mark
