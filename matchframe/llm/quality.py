"""A document quality classifier using boosted trees on document-level text statistics."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.llm.batches import (
    to_list_array,
    map_column,
    offsets_to_segment_ids,
    segment_sums,
)
from matchframe.llm.boosting import TreeEnsemble, TreeSettings, fit_boosted_trees
from matchframe.llm.frames import sample_binary_labels, text_or_empty
from matchframe.llm.words import (
    TokenizedBatch,
    in_categories,
    compute_shingle_sets,
    split_on_whitespace,
)
from matchframe.operators.keyed import first_per_key

MAX_TRAINING_ROWS = 100_000

CHARACTER_CLASSES = (
    "other",
    "lower",
    "upper",
    "digit",
    "punctuation",
    "symbol",
    "space",
    "newline",
)
STATISTICS = (
    "chars",
    "words",
    *[f"{char_class}_share" for char_class in CHARACTER_CLASSES],
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "capitalized_word_share",
    "odd_start_share",
    "odd_end_share",
    "distinct_word_share",
    "word_concentration",
    "word_entropy",
    "stutter_share",
    "repeated_bigram_share",
    "repeated_fivegram_share",
)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and an array of :data:`STATISTICS`, all zero for a null or empty text."""

    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        stats_by_name = _compute_statistics(split_on_whitespace(texts))
        matrix = np.stack([stats_by_name[name] for name in STATISTICS], axis=1).astype(
            np.float32
        )
        return [
            to_list_array(np.arange(len(matrix) + 1) * len(STATISTICS), matrix.ravel())
        ]

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_column(texts, "text", compute_batch, "statistics array<float>")


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    settings: TreeSettings = TreeSettings(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> TreeEnsemble:
    """Train on (``doc_id``, ``label``) for at most ``max_training_rows`` documents, sampled by id.

    Labels are parsed by :func:`~matchframe.llm.frames.sample_binary_labels`, and training rows are
    deduplicated by id. The model does not depend on row order or partitioning.
    """
    labelled = statistics.join(
        sample_binary_labels(labels, max_training_rows), "doc_id"
    )
    sample = (
        first_per_key(labelled, ["doc_id"], ["statistics"]).toArrow().sort_by("doc_id")
    )
    features = _to_feature_matrix(sample["statistics"].combine_chunks())
    return fit_boosted_trees(features, sample["label"].to_numpy(), settings)


def score_quality(statistics: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Replace ``statistics`` with ``score``, the predicted probability of label 1."""
    return map_column(
        statistics,
        "statistics",
        lambda batch: [model.probabilities(_to_feature_matrix(batch))],
        "score double",
    )


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_statistics(words: TokenizedBatch) -> dict[str, np.ndarray]:
    n_chars = np.diff(words.text_offsets) - 1
    n_words = np.diff(words.offsets)
    n_texts = len(n_words)
    divisor = np.maximum(n_words, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets) / divisor

    def repeated_ngram_share(width: int) -> np.ndarray:
        n_distinct = np.diff(
            compute_shingle_sets(words.offsets, words.codes + 1, width)[0]
        )
        return np.where(
            n_words > 0, 1 - n_distinct / np.maximum(n_words - width + 1, 1), 0
        )

    class_ids = _build_character_class_table()[words.points]
    n_classes = len(CHARACTER_CLASSES)
    bin_ids = offsets_to_segment_ids(words.text_offsets) * n_classes + class_ids
    class_counts = (
        np.bincount(bin_ids, minlength=n_texts * n_classes)
        .reshape(n_texts, n_classes)
        .T
    )
    class_counts[CHARACTER_CLASSES.index("space")] -= 1
    class_shares = zip(
        CHARACTER_CLASSES, class_counts / np.maximum(n_chars, 1), strict=True
    )
    is_non_alnum = ~np.isin(CHARACTER_CLASSES, ["lower", "upper", "digit"])

    lengths = words.ends - words.starts
    mean_length = mean_per_text(lengths)
    text_ids, _, counts = words.counts()
    frequencies = counts / divisor[text_ids]
    repeats_previous = words.codes == np.roll(words.codes, 1)
    repeats_previous[words.offsets[:-1][n_words > 0]] = False
    return {
        "chars": n_chars,
        "words": n_words,
        **{f"{char_class}_share": share for char_class, share in class_shares},
        "mean_word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(mean_per_text(lengths**2) - mean_length**2, 0)
        ),
        "short_word_share": mean_per_text(lengths <= 3),
        "long_word_share": mean_per_text(lengths > 20),
        "capitalized_word_share": mean_per_text(
            class_ids[words.starts] == CHARACTER_CLASSES.index("upper")
        ),
        "odd_start_share": mean_per_text(is_non_alnum[class_ids[words.starts]]),
        "odd_end_share": mean_per_text(is_non_alnum[class_ids[words.ends - 1]]),
        "distinct_word_share": np.bincount(text_ids, minlength=n_texts) / divisor,
        "word_concentration": np.bincount(text_ids, frequencies**2, n_texts),
        "word_entropy": np.bincount(
            text_ids, -frequencies * np.log(frequencies), n_texts
        ),
        "stutter_share": mean_per_text(repeats_previous),
        "repeated_bigram_share": repeated_ngram_share(2),
        "repeated_fivegram_share": repeated_ngram_share(5),
    }


@cache
def _build_character_class_table() -> np.ndarray:
    """Map code points to :data:`CHARACTER_CLASSES` indices. Uncased letters count as lowercase."""
    class_ids = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, categories in enumerate(
        [("L", "M"), ("Lu",), ("N",), ("P",), ("S",), ("Z",)], 1
    ):
        class_ids[in_categories(*categories) == 1] = class_id
    class_ids[ord("\n")] = CHARACTER_CLASSES.index("newline")
    return class_ids
