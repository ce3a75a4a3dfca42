"""Append and upsert streaming sinks with exactly-once semantics.

Each query owns its output directory: ``table`` holds the result and ``checkpoint`` its progress.
Restarting with the same directory resumes from the checkpoint. With a trigger ``interval`` such as
``"1 minute"`` the query keeps running; without one it processes all available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchframe.sources import filesystem
from matchframe.sources.stored_table import StoredTable

TABLE = "table"
CHECKPOINT = "checkpoint"

# Bucket count for a new query's state table. A micro-batch reads only the buckets for its keys.
STATE_BUCKETS_SETTING = "spark.matchframe.stateBuckets"
DEFAULT_STATE_BUCKETS = 32


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_dir``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = filesystem.join(output_dir, CHECKPOINT)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate; if one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def append_rows(
    stream_df: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's file sink."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", filesystem.join(output_dir, TABLE)
    )
    return start(writer, output_dir, interval)


def read_appended_rows(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read the rows that :func:`append_rows` has committed so far."""
    return spark.read.schema(schema).parquet(filesystem.join(output_dir, TABLE))


def current_table(
    spark: SparkSession, output_dir: str, keys: Sequence[str]
) -> StoredTable:
    """Return the output table maintained by a streaming query."""
    return StoredTable(spark, filesystem.join(output_dir, TABLE), keys)


def state_table(
    spark: SparkSession, output_dir: str, keys: Sequence[str], name: str = TABLE
) -> StoredTable:
    """Return a bucketed state table for key lookups in each micro-batch."""
    num_buckets = int(spark.conf.get(STATE_BUCKETS_SETTING, str(DEFAULT_STATE_BUCKETS)))
    return StoredTable(spark, filesystem.join(output_dir, name), keys, num_buckets)


def upsert_batches(
    stream_df: DataFrame,
    compute_updates: Callable[[DataFrame, DataFrame | None], DataFrame],
    get_keys: Callable[[DataFrame], DataFrame],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert the rows from ``compute_updates(batch_df, existing_df)`` for each micro-batch.

    ``get_keys(batch_df)`` returns the table's key columns for the rows that the batch may change.
    The table is the query's only state, so no watermark drops late rows, and hot keys are partially
    aggregated in each task before the merge. Committed batches are skipped if replayed on restart.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = get_keys(batch_df)
        table = state_table(batch_df.sparkSession, output_dir, keys_df.columns)
        if not table.has_batch(batch_id):
            table.upsert(
                compute_updates(
                    batch_df, table.read(keys_df) if table.exists() else None
                ),
                batch_id,
            )

    return start(stream_df.writeStream.foreachBatch(upsert_batch), output_dir, interval)
