"""A positional inverted index over a corpus, built and queried using only Spark expressions."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    translate,
)

from matchframe.llm.frames import (
    MAX_BROADCAST_ROWS,
    document_key,
    stored,
    text_or_empty,
)
from matchframe.sources.tables import read_parquet, write_table

# Words consist of digits, a-z and any non-ASCII characters.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"

# Bytes budgeted per term, on average, when deciding whether to broadcast a term table.
MAX_MEAN_TERM_BYTES = 32


def tokenize_words(text: Column) -> Column:
    """Split a text into words, lowercasing A-Z."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized postings (``term``, ``document``, ``position``) for every word in a corpus.

    The index is partitioned by document: each file holds the posting lists for the documents read
    by one task. Building it therefore requires no shuffle, and frequent terms do not cause skew.
    """

    postings: DataFrame
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index (``doc_id``, ``text``) rows, writing to ``path`` or else to a scratch table.

        A saved index clusters postings by term to reduce its size. A scratch index is queried only
        once, so its postings are written unsorted to avoid the memory use and spill of a sort.
        """
        words = posexplode(tokenize_words(col("text"))).alias("position", "term")
        texts = docs.select(document_key(), text_or_empty().alias("text"))
        postings = texts.select("document", words)
        if path is None:
            return cls(stored(postings, "postings"))
        return cls(write_table(postings.sortWithinPartitions(F.hash("term")), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load a previously built index from ``path``."""
        return cls(read_parquet(spark, path, "Positional index"))

    def lengths(self) -> DataFrame:
        """Return ``n_words`` for each ``document`` with at least one word."""
        max_position = F.max("position").cast("long")
        by_document = self.postings.groupBy("document.doc_id", "document.version")
        return by_document.agg((max_position + 1).alias("n_words")).select(
            struct("doc_id", "version").alias("document"), "n_words"
        )

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return (``phrase_id``, ``document``, ``start``, ``length``) for every phrase match.

        ``phrases`` has a unique ``phrase_id`` and an array of ``words``; an empty array matches
        nothing. With ``slack`` 0 the match is exact. Otherwise it is a proximity match: the rarest
        word anchors ``start``, and every other word is within ``slack`` of its expected position.

        The posting lists of the two rarest words are shifted by their offsets in the phrase and
        intersected. The longer posting lists are checked only for the resulting candidates.
        """
        terms = stored(self._rarest_first(phrases), "phrase-terms")
        rarity = col("rarity")
        match_keys = ["phrase_id", "document", "start", "length"]
        start = (col("position") - col("offset")).alias("start")
        shift = explode(sequence(lit(-slack), lit(slack))).alias("shift")

        rare_postings = self.postings.join(
            self._term_table(terms.filter(rarity <= 2)), "term"
        )
        candidates = stored(
            rare_postings.select(
                "phrase_id", "document", start, "length", "rarity", shift
            )
            .filter((rarity > 1) | (col("shift") == 0))
            .withColumn("start", col("start") + col("shift"))
            .groupBy(*match_keys)
            .agg(F.min(rarity).alias("first"), F.max(rarity).alias("last"))
            .filter((col("first") == 1) & (col("last") == least("length", lit(2))))
            .select(*match_keys),
            "phrase-candidates",
        )

        candidate_postings = _prefilter_postings(
            self.postings, candidates, max(1, self.max_broadcast_rows)
        ).join(self._term_table(terms.select("term").distinct()), "term", "left_semi")
        return (
            candidates.join(
                self._term_table(terms.drop("length", "rarity")), "phrase_id"
            )
            .select("*", shift)
            .withColumn("position", col("start") + col("offset") + col("shift"))
            .join(candidate_postings, ["document", "position", "term"], "left_semi")
            .groupBy(*match_keys)
            .agg(count_distinct("offset").alias("found"))
            .filter(col("found") == col("length"))
            .select(*match_keys)
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's words by ``rarity``, dropping phrases with out-of-vocabulary words."""
        words = posexplode("words").alias("offset", "term")
        terms = phrases.select("phrase_id", size("words").alias("length"), words)
        vocabulary = self._term_table(terms.select("term").distinct())
        term_counts = (
            self.postings.join(vocabulary, "term", "left_semi").groupBy("term").count()
        )
        phrase_window = Window.partitionBy("phrase_id")
        return (
            terms.join(stored(term_counts, "term-counts"), "term")
            .withColumn(
                "rarity", row_number().over(phrase_window.orderBy("count", "offset"))
            )
            .withColumn("known", count("*").over(phrase_window))
            .filter(col("known") == col("length"))
            .drop("count", "known")
        )

    def _term_table(self, terms: DataFrame) -> DataFrame:
        """Mark ``terms`` for broadcast if its measured row count and byte size are small enough."""
        n_rows, n_bytes = terms.agg(count("*"), F.sum(octet_length("term"))).first()
        is_small = (
            max(n_rows, (n_bytes or 0) / MAX_MEAN_TERM_BYTES) <= self.max_broadcast_rows
        )
        return broadcast(terms) if is_small else terms


def _prefilter_postings(
    postings: DataFrame, candidates: DataFrame, n_filter_words: int
) -> DataFrame:
    """Filter postings to candidate documents, plus a few false positives, without shuffling them.

    The documents are broadcast as a Bloom filter of ``n_filter_words`` 64-bit words, regardless of
    how many there are.
    """
    word_index = pmod("document.version", lit(n_filter_words)).alias("filter_word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(document.version >>> {n}))" for n in (46, 52, 58)
        )
    )
    bloom_filter = broadcast(
        candidates.groupBy(word_index).agg(bit_or(mask).alias("filter_bits"))
    )
    might_contain = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return postings.join(bloom_filter, might_contain, "left_semi")
