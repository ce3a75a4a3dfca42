"""Toxicity scoring by k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

A few offensive words barely affect the cosine similarity of two whole documents, so neighbours
would match on topic instead. The vocabulary is therefore restricted to terms associated with the
toxic label. A term is a lower-cased word, or a stem: its first 3, 5 or 7 letters and a ``*``. An
extra wildcard term counts all words, so a long text with one borderline word matches similar texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    log,
    posexplode,
    when,
    xxhash64,
)

from matchframe.llm import batches
from matchframe.llm.block_max import BlockMaxIndex
from matchframe.llm.boosting import sigmoid
from matchframe.llm.frames import (
    sample_binary_labels,
    broadcast_if_small,
    stored,
    text_or_empty,
)
from matchframe.llm.shingles import with_shingle_sets
from matchframe.llm.words import TokenizedBatch, in_categories, lower_case, split_words
from matchframe.operators.keyed import first_per_key
from matchframe.session import shuffle_partitions

ANY_WORD = "*"
STEM_LETTERS = (3, 5, 7)
MAX_TERM_LETTERS = 64
# Each example counts towards a stem once per distinct word with that stem, up to this cap.
MAX_WORD_FORMS = 3

_TERM_COUNT_COLUMNS = ("clean", "toxic", "clean_forms", "toxic_forms")


@dataclass(frozen=True)
class NeighbourSettings:
    """Settings for example sampling, term selection and neighbour voting.

    Training uses at most ``max_examples`` labelled documents and indexes at most ``max_postings``
    postings; with ``max_terms`` this bounds the model size. A term is selected if its G statistic
    reaches ``min_significance`` (by default p = 0.0001) and its odds ratio for toxicity reaches
    ``min_odds_ratio``. Each of the ``neighbours`` votes with weight ``cosine ** sharpness``.
    """

    neighbours: int = 15
    sharpness: float = 4.0
    min_significance: float = 15.14
    min_odds_ratio: float = 3.0
    max_terms: int = 20_000
    max_examples: int = 200_000
    max_postings: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples. Identical vectors share one entry, with a count per label."""

    settings: NeighbourSettings
    terms: tuple[str, ...]
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    label_counts: np.ndarray
    background: float
    """The smoothed toxicity rate of the examples with an empty term vector."""
    calibration: np.ndarray

    def votes(
        self, vectors: pa.ListArray, own_labels: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Yield each vector's nearest entries, their similarities, and the clean and toxic votes.

        With ``own_labels``, the vectors are training examples and each one's own vote is excluded.
        """
        offsets, terms, weights = _compute_tf_idf(vectors, self.idf)
        empty_result = np.empty(0, np.int64), np.empty(0), np.zeros(2)
        for row, (start, end) in enumerate(pairwise(offsets)):
            if start == end:
                yield empty_result
                continue
            k = self.settings.neighbours
            neighbours, similarities = self.index.nearest(
                terms[start:end], weights[start:end], k
            )
            label_counts = self.label_counts[neighbours]
            if own_labels is not None:
                label_counts[
                    np.flatnonzero(label_counts[:, own_labels[row]])[:1],
                    own_labels[row],
                ] -= 1
            yield neighbours, similarities, similarities**self.settings.sharpness @ label_counts


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> tuple[ToxicityModel, DataFrame]:
    """Fit on (``doc_id``, ``label``); return the model and the stored term vectors of ``docs``.

    Document frequencies are computed over all ``docs``. Labels are read by
    :func:`~matchframe.llm.frames.sample_binary_labels`; examples are deduplicated by ``doc_id``.
    """
    labels = broadcast_if_small(sample_binary_labels(labels, settings.max_examples))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    terms = (*_select_toxic_terms(texts.join(labels, "doc_id"), settings), ANY_WORD)
    vectors = stored(compute_term_vectors(docs, terms), "term-vectors")

    doc_frequencies = np.zeros(len(terms))
    doc_counts = (
        vectors.select(explode("vector.term").alias("term")).groupBy("term").count()
    )
    for term, doc_count in doc_counts.collect():
        doc_frequencies[term] = doc_count
    idf = 1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))
    idf[terms.index(ANY_WORD)] = 1

    examples = first_per_key(vectors.join(labels, "doc_id"), ["doc_id"], ["vector"])
    counts = array(*[count_if(col("label") == label) for label in (0, 1)]).alias(
        "counts"
    )
    first_id = F.min("doc_id").cast("long").alias("id")
    entries = stored(examples.groupBy("vector").agg(first_id, counts), "examples")
    empty_entry = entries.filter(F.size("vector") == 0).first()
    clean_count, toxic_count = empty_entry["counts"] if empty_entry else (0, 0)
    entries = _limit_postings(
        entries.filter(F.size("vector") > 0), settings.max_postings
    )
    table = entries.orderBy(F.size("vector"), "vector").toArrow()
    model = ToxicityModel(
        settings=settings,
        terms=terms,
        idf=idf,
        index=BlockMaxIndex.build(
            *_compute_tf_idf(table["vector"].combine_chunks(), idf), len(terms)
        ),
        example_ids=table["id"].to_numpy(),
        label_counts=table["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2),
        background=(toxic_count + 0.1) / (clean_count + toxic_count + 1),
        calibration=np.array([0.0, -1.0, 1.0]),
    )
    return replace(model, calibration=_calibrate(model, entries)), vectors


def compute_term_vectors(docs: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """Return ``doc_id`` and a sparse ``vector`` of (``term``, ``count``) over the whole text.

    :data:`ANY_WORD` is counted only if the text has another term; otherwise the vector is empty.
    """
    vocabulary = pa.array(terms, pa.string())
    any_word_id = terms.index(ANY_WORD)

    def vectorize_batch(texts: pa.Array) -> list[pa.Array]:
        words, candidates = _extract_words_and_terms(texts)
        candidate_ids = pc.index_in(candidates, vocabulary)
        rows, term_ids, counts = _count_term_occurrences(words, candidate_ids)
        matched_rows = np.unique(rows)
        keys = np.append(
            rows * len(terms) + term_ids, matched_rows * len(terms) + any_word_id
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(
            inverse, np.append(counts, np.diff(words.offsets)[matched_rows])
        )
        rows, term_ids = np.divmod(keys, len(terms))
        entries = pa.StructArray.from_arrays([term_ids, counts], ["term", "count"])
        return [
            batches.to_list_array(
                np.searchsorted(rows, np.arange(len(texts) + 1)), entries
            )
        ]

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return batches.map_column(
        texts, "text", vectorize_batch, "vector array<struct<term:int,count:int>>"
    )


def score_toxicity(
    vectors: DataFrame, model: ToxicityModel, max_evidence: int = 3
) -> DataFrame:
    """Replace ``vector`` with the calibrated ``score`` and the nearest examples as ``evidence``.

    A text that shares no term with any example, such as a null or empty one, has no evidence and
    is scored at the model's ``background`` rate. Without any labels, that rate is 0.1.
    """
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.ListArray) -> list:
        local_model = broadcast_model.value
        evidence = []
        tallies = []
        for neighbours, similarities, tally in local_model.votes(batch):
            tallies.append(tally)
            evidence.append(
                [
                    (
                        local_model.example_ids[entry],
                        similarity,
                        *local_model.label_counts[entry],
                    )
                    for entry, similarity in zip(
                        neighbours[:max_evidence],
                        similarities[:max_evidence],
                        strict=True,
                    )
                ]
            )
        tallies = np.array(tallies)
        scores = sigmoid(_build_vote_features(tallies) @ local_model.calibration)
        return [np.where(tallies.any(axis=1), scores, local_model.background), evidence]

    example_type = "struct<doc_id:long,cosine:double,clean:long,toxic:long>"
    output_schema = f"score double, evidence array<{example_type}>"
    return batches.map_column(
        _repartition_vectors(vectors, "doc_id"), "vector", score_batch, output_schema
    )


def _extract_words_and_terms(texts: pa.Array) -> tuple[TokenizedBatch, pa.Array]:
    """Return the tokenized texts, and their vocabulary followed by its stems of each length.

    A stem is null if it would repeat the word's shorter stem.
    """
    words = split_words(texts, in_categories("L", "M", "N"), lower_case())
    vocabulary = pa.array(words.spellings(), pa.string())
    term_arrays = [vocabulary]
    word_lengths = pc.utf8_length(vocabulary)
    for prev_length, length in pairwise((0, *STEM_LETTERS)):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        term_arrays.append(
            pc.if_else(pc.greater(word_lengths, prev_length), stems, None)
        )
    return words, pa.concat_arrays(term_arrays)


def _count_term_occurrences(
    words: TokenizedBatch, candidate_ids: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return (row, term ID, count) for every non-null term ID of each row's distinct words."""
    rows, codes, counts = words.counts()
    term_ids = (
        candidate_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LETTERS), -1)[:, codes]
    )
    term_types, entries = np.nonzero(term_ids >= 0)
    return rows[entries], term_ids[term_types, entries], counts[entries]


def _count_terms(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document and capped word-form counts by label, for each batch slice."""
    for batch in batches.slice_batches(rows, "text"):
        words, candidates = _extract_words_and_terms(batch["text"])
        encoded = candidates.dictionary_encode()
        row_ids, term_ids, _ = _count_term_occurrences(words, encoded.indices)
        n_terms = len(encoded.dictionary)
        pairs, form_counts = np.unique(
            term_ids * np.int64(len(batch)) + row_ids, return_counts=True
        )
        term_ids, row_ids = np.divmod(pairs, len(batch))
        keys = batch["label"].to_numpy()[row_ids] * n_terms + term_ids
        sums = [
            np.bincount(keys, np.minimum(form_counts, cap), 2 * n_terms)
            for cap in (1, MAX_WORD_FORMS)
        ]
        columns = np.array(sums, np.int64).reshape(len(_TERM_COUNT_COLUMNS), n_terms)
        yield pa.record_batch(
            [encoded.dictionary, *columns], names=["term", *_TERM_COUNT_COLUMNS]
        )


def _select_toxic_terms(
    labelled: DataFrame, settings: NeighbourSettings
) -> tuple[str, ...]:
    """Return the terms associated with label 1, in descending order of significance.

    Examples are deduplicated by label and minimum shingle hash; otherwise every word of a heavily
    duplicated toxic document would appear significant.
    """
    duplicate_groups = with_shingle_sets(labelled, 5).groupBy(
        "label", get("shingles", 0)
    )
    representatives = duplicate_groups.agg(F.min("doc_id").alias("doc_id"))
    representatives = stored(representatives.select("doc_id", "label"), "witnesses")
    class_sizes = dict(representatives.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return ()

    texts = labelled.join(broadcast_if_small(representatives), "doc_id", "left_semi")
    schema = ", ".join(
        ["term string", *[f"{name} long" for name in _TERM_COUNT_COLUMNS]]
    )
    by_term = batches.map_batches(texts, _count_terms, schema).groupBy("term")
    counts = by_term.agg(*[F.sum(name).alias(name) for name in _TERM_COUNT_COLUMNS])
    trials = [MAX_WORD_FORMS * class_sizes[label] for label in (0, 1)]
    form_counts = [
        least("clean_forms", lit(trials[0])),
        least("toxic_forms", lit(trials[1])),
    ]
    pooled_rate = sum(form_counts) / sum(trials)
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for size, hits in zip(trials, form_counts, strict=True)
        for observed, expected in (
            (hits, size * pooled_rate),
            (size - hits, size * (1 - pooled_rate)),
        )
    )
    clean = least("clean", lit(class_sizes[0]))
    toxic = least("toxic", lit(class_sizes[1]))
    odds_ratio = (
        (toxic + 0.5)
        / (class_sizes[1] - toxic + 0.5)
        * (class_sizes[0] - clean + 0.5)
        / (clean + 0.5)
    )
    selected = (
        counts.filter(F.length("term") <= MAX_TERM_LETTERS)
        .filter(g_statistic >= settings.min_significance)
        .filter(odds_ratio >= settings.min_odds_ratio)
        .orderBy(g_statistic.desc(), "term")
        .limit(settings.max_terms)
    )
    return tuple(row.term for row in selected.collect())


def _limit_postings(entries: DataFrame, max_postings: int) -> DataFrame:
    """Keep as many entries, in hash order, as fit within ``max_postings`` postings."""
    id_hash = xxhash64("id")
    sizes = entries.select(
        id_hash.alias("draw"), F.size("vector").alias("size")
    ).toArrow()
    sizes = sizes.sort_by("draw")
    cutoff = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_postings, side="right"
    )
    if cutoff == len(sizes):
        return entries
    return entries.filter(id_hash < sizes["draw"][cutoff].as_py())


def _repartition_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` with an explicit partition count.

    Vectors are small but expensive to search for, so data size must not determine parallelism.
    """
    return vectors.repartition(shuffle_partitions(vectors.sparkSession), key)


def _compute_tf_idf(
    vectors: pa.ListArray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return offsets, term IDs and L2-normalised TF-IDF weights, using sublinear term frequency."""
    offsets, entries = batches.unpack_list_array(vectors)
    terms = entries.field("term").to_numpy()
    weights = (1 + np.log(entries.field("count").to_numpy())) * idf[terms]
    norms = np.sqrt(batches.segment_sums(weights**2, offsets))
    return offsets, terms, weights / np.repeat(norms, np.diff(offsets))


def _build_vote_features(tallies: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(tallies)), np.log(tallies + 0.1)])


def _calibrate(model: ToxicityModel, entries: DataFrame) -> np.ndarray:
    """Fit a logistic regression to the examples' leave-one-out votes and return its coefficients.

    A weak prior keeps the fit close to the raw vote odds when there are few examples.
    """
    broadcast_model = entries.sparkSession.sparkContext.broadcast(model)

    def compute_leave_one_out_votes(
        rows: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            votes = broadcast_model.value.votes(
                batch["vector"], batch["label"].to_numpy()
            )
            tallies = pa.array([tally for _, _, tally in votes], pa.list_(pa.float64()))
            yield batch.drop_columns("vector").append_column("tally", tallies)

    exploded = entries.select(
        "id", "vector", posexplode("counts").alias("label", "examples")
    )
    repartitioned = _repartition_vectors(exploded.filter(col("examples") > 0), "id")
    votes_df = batches.map_batches(
        repartitioned,
        compute_leave_one_out_votes,
        "id long, label int, examples long, tally array<double>",
    )
    table = votes_df.toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    features = _build_vote_features(
        table["tally"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    )
    labels = table["label"].to_numpy()
    sample_weights = table["examples"].to_numpy()
    # Steps using this upper bound on the Hessian always improve the fit, unlike plain Newton steps.
    inverse_hessian_bound = np.linalg.inv(
        features.T * sample_weights @ features / 4 + np.eye(3)
    )
    coefficients = model.calibration
    for _ in range(1000):
        errors = sample_weights * (sigmoid(features @ coefficients) - labels)
        coefficients = coefficients - inverse_hessian_bound @ (
            features.T @ errors + coefficients - model.calibration
        )
    return coefficients
