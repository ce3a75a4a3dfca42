"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from matchframe.session import configured, shuffle_partitions
from matchframe.sources.workspace import materialize

# Row limit for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_HASH_BUCKETS = 2**40


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def document_key() -> Column:
    """Build a document join key that works even if ``doc_id`` is null or shared by several texts."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("version")).alias(
        "document"
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into the struct ``row`` and left join ``results`` on ``document``."""
    keyed = docs.select(document_key(), struct("*").alias("row"))
    return keyed.join(results, "document", "left")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``document`` key is not in ``rejected``."""
    rejected_keys = broadcast_if_small(
        stored(rejected.select("document").distinct(), "rejected")
    )
    keyed = docs.select(document_key(), struct("*").alias("row"))
    return keyed.join(rejected_keys, "document", "left_anti").select("row.*")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files, and read it back."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, True):
        return materialize(df, label)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``max_rows`` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows with distinct ``key`` values, selected by key hash.

    A DataFrame that is already within the limit is returned unchanged.
    """
    row_count = df.count()
    if row_count <= max_rows:
        return df
    hash_bucket = pmod(xxhash64(key), lit(_SAMPLE_HASH_BUCKETS))
    oversampled_fraction = min(1.0, (1.1 * max_rows + 100) / row_count)
    sampled = df.filter(
        hash_bucket < oversampled_fraction * _SAMPLE_HASH_BUCKETS
    ).dropDuplicates([key])
    return sampled.orderBy(hash_bucket, key).limit(max_rows)


def sample_binary_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a materialized sample of (``doc_id``, ``label``) with one row per document.

    Rows with a null id or a label other than 0 or 1 are ignored. Multiple labels for a document
    are resolved by majority vote, with ties going to 1.
    """
    label = col("label").cast("int")
    valid = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    majority_labels = valid.groupBy("doc_id").agg(
        (avg(label) >= 0.5).cast("int").alias("label")
    )
    return stored(bounded_sample(majority_labels, "doc_id", max_rows), "labels")


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add per-``key`` aggregates to each row, using salting to avoid skew on large groups.

    ``aggregations`` maps each output column to (``F.sum``, ``F.min`` or ``F.max``, input value).
    Groups are salted by column ``salt_by``, so the final merge sees one partial aggregate per salt.
    """
    n_salts = shuffle_partitions(df.sparkSession)
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
    partial_aggs = salted.groupBy(key, "salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(col(name)).over(window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(final_aggs, [key, "salt"]).drop("salt")


def with_group_ranks(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add a zero-based ``rank`` within each non-null ``key``, ordered by column ``order_by``.

    A window function would sort each group in a single task. Range partitioning spreads a group
    across tasks, even if its rows are identical, and only the per-partition counts are combined.
    """
    ordered = df.withColumn("origin", spark_partition_id()).orderBy(
        key, order_by, "origin"
    )
    index_cols = {"run": spark_partition_id(), "place": monotonically_increasing_id()}
    indexed = stored(ordered.withColumns(index_cols).drop("origin"), "sorted-groups")
    runs = indexed.groupBy(key, "run").agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    cum_size = F.sum("size").over(Window.partitionBy(key).orderBy("run"))
    offsets = stored(
        runs.select(key, "run", (cum_size - 1 - col("last")).alias("shift")), "runs"
    )
    joined = indexed.join(broadcast_if_small(offsets), [key, "run"])
    return joined.select(*df.columns, (col("place") + col("shift")).alias("rank"))
