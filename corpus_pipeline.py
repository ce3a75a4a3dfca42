"""Five-stage pipeline from raw documents to token IDs; each stage reads the previous one's output.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages but the last preserve the columns of ``docs``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm.bpe import encode_documents
from matchframe.llm.decontamination import drop_contaminated
from matchframe.llm.jaccard_join import drop_near_duplicates
from matchframe.llm.language import drop_unidentified, fit_language_model
from matchframe.llm.line_dedup import drop_repeated_lines
from matchframe.llm.queries import read_corpus_table, load_default_tokenizer
from matchframe.sources.workspace import keeps_only_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents it cannot identify.

    Null texts and texts without letters are dropped. A document's own ``lang`` may be null.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate frequently repeated lines across documents and drop documents left blank."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their content overlapping the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with BPE and return its ``doc_id``, ``n_tokens`` and token ``ids``."""
    return encode_documents(docs, load_default_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs
