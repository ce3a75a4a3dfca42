"""Predefined corpus queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Each query applies one operator to a full table. Where the result can be expressed in SQL, an
adjacent ``*_SQL`` constant provides a DuckDB reference query that the tests compare against.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    length,
    sha2,
    size,
    sort_array,
)

from matchframe.llm import bpe, html_extraction, language, quality, toxicity
from matchframe.llm.decontamination import contamination
from matchframe.llm.exact_dedup import find_exact_duplicates
from matchframe.llm.frames import stored
from matchframe.llm.jaccard_join import near_duplicates
from matchframe.llm.line_dedup import dedup_lines
from matchframe.sources.tables import read_parquet, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"

_LOWER_CASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT_SQL = _LOWER_CASE_SQL.format("coalesce(text, '')")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), f"Table {name}")


def load_default_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load :data:`TOKENIZER_FILE` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


EXACT_COPIES_SQL = r"""
WITH normal AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(text) AS text_sha256
FROM normal
WINDOW ranked AS (PARTITION BY text ORDER BY n_chars DESC, doc_id)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("n_chunks")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third from training."""
    held_out = _in_fold(1, of=3)
    statistics = stored(
        quality.compute_document_statistics(read_corpus_table(spark, data_dir)),
        "statistics",
    )
    model = quality.fit_quality_model(
        statistics, _load_training_labels(spark, data_dir, "quality", held_out)
    )
    scores = quality.score_quality(statistics, model)
    return scores.select("doc_id", held_out, "score", _predicted_label())


NEAR_COPIES_SQL = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_id, len(words) AS size, generate_subscripts(words, 1) AS start, unnest(words) AS word
    FROM docs
), shingles AS (
    SELECT DISTINCT row_id, list(word) OVER (
        PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places QUALIFY start <= greatest(size - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles
), links AS (
    SELECT a.row_id AS here, b.row_id AS there
    FROM sized a JOIN sized b USING (shingle) GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_id, doc_id FROM docs
    UNION
    SELECT there, doc_id FROM reached JOIN links ON here = row_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE row_id = docs.row_id) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE row_id = docs.row_id) AS component_id
FROM docs
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 75% Jaccard similarity of five-word shingles."""
    components = near_duplicates(read_corpus_table(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id,
           unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), places AS (
    SELECT row_id, start, list(word) OVER (
        PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT row_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM docs)
), hits AS (
    SELECT row_id, item_id, unnest(range(start, start + len(phrase))) AS place
    FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[1:len(phrase)] = phrase
), totals AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN totals USING (row_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    overlap = contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as a single line of text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = html_extraction.fit_content_model(html_extraction.label_by_markup(pages))
    text = array_join("blocks", " ")
    return html_extraction.extract_main_text(pages, model).select(
        "page_id", "url", text.alias("text"), length(text).cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest example, holding out a fifth."""
    held_out = _in_fold(0, of=5)
    labels = _load_training_labels(spark, data_dir, "toxic", held_out)
    model, vectors = toxicity.fit_toxicity_model(
        read_corpus_table(spark, data_dir), labels
    )
    nearest = get("evidence", 0)
    return toxicity.score_toxicity(vectors, model).select(
        "doc_id",
        held_out,
        "score",
        _predicted_label(),
        nearest["doc_id"].alias("nearest_id"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language spans, holding out a quarter."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score", size("spans").alias("n_spans")
    )


REPEATED_LINES_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM docs
), keyed AS (
    SELECT *, regexp_replace({_LOWER_CASE_SQL.format("line")},
                             '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT [doc_id]) OVER same_key >= 5
              AND doc_id IS DISTINCT FROM max(doc_id) OVER same_key AS dropped
    FROM keyed WINDOW same_key AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and summarize each remaining text."""
    text_digest = _sha256(col("text")).alias("kept_sha256")
    return dedup_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", text_digest
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded text."""
    return bpe.round_trip_documents(
        read_corpus_table(spark, data_dir), load_default_tokenizer()
    ).select(
        "doc_id",
        "n_tokens",
        _sha256(col("packed_ids")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    checksum = crc32(col("doc_id").cast("string"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")


def _load_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(column).alias("label"))


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
