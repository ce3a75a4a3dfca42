"""Detect benchmark contamination in training documents by phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from matchframe.llm.frames import document_key, stored, text_or_empty, exclude_documents
from matchframe.llm.positional_index import PositionalIndex, tokenize_words
from matchframe.sources.workspace import keeps_only_result

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


@keeps_only_result
def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Measure each (``doc_id``, ``text``) row's overlap with a (``item_id``, ``text``) benchmark.

    Benchmark items are split into n-grams of ``window_words`` words; a shorter item forms a single
    n-gram. A document word is a hit if it falls within a matching n-gram. Returns ``doc_id``,
    ``n_words``, ``n_hit``, the distinct ``item_ids`` of the matching n-grams, ``contaminated`` (at
    least one hit, and hits make up at least ``min_percent`` of the words) and the join key
    ``document``.

    Null text has zero words. Duplicate items count once. Items with a null id produce hits but are
    omitted from ``item_ids``. Pass a prebuilt ``index`` of ``docs`` to reuse it across benchmarks.
    """
    index = index or PositionalIndex.build(docs)
    ngrams_df = _build_benchmark_ngrams(benchmark, window_words)
    distinct_df = ngrams_df.select("words").distinct()
    phrases_df = stored(
        distinct_df.withColumn("phrase_id", monotonically_increasing_id()), "phrases"
    )
    matches_df = stored(index.search(phrases_df), "phrase-matches")

    hit_position = explode(sequence("start", col("start") + col("length") - 1))
    hits_by_doc = matches_df.select("document", hit_position.alias("position")).groupBy(
        "document"
    )
    matched_items_df = (
        matches_df.join(ngrams_df.join(phrases_df, "words").drop("words"), "phrase_id")
        .groupBy("document")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_words = coalesce("n_words", lit(0))
    n_hit = coalesce("n_hit", lit(0))
    return (
        docs.select(document_key())
        .join(index.lengths(), "document", "left")
        .join(
            hits_by_doc.agg(count_distinct("position").alias("n_hit")),
            "document",
            "left",
        )
        .join(matched_items_df, "document", "left")
        .select(
            "document.doc_id",
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias(
                "contaminated"
            ),
            "document",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`contamination`, preserving all columns."""
    contamination_df = contamination(docs, benchmark, window_words, min_percent)
    return exclude_documents(docs, contamination_df.filter("contaminated"))


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct word n-grams of each benchmark item as (``item_id``, ``words``)."""
    items_df = benchmark.select(
        "item_id", tokenize_words(text_or_empty()).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = explode(
        transform(starts, lambda start: F.slice("words", start, ngram_size))
    )
    return (
        items_df.filter(size("words") > 0)
        .select("item_id", ngrams.alias("words"))
        .distinct()
    )
