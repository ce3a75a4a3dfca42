"""Batch and streaming I/O for Parquet tables."""

import logging
import posixpath
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe.schema import TABLE_SCHEMAS
from matchframe.sources import filesystem

log = logging.getLogger(__name__)

# Process a backlog in bounded micro-batches, each committed separately. Raise maxFileAge because
# by default Spark skips files more than a week older than the newest one.
STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30, "maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a directory."""
    return filesystem.join(data_dir, f"{name}.parquet")


def history_path(data_dir: str) -> str:
    """Return the path of the cleaned match history table in ``data_dir``."""
    return table_path(data_dir, "match_history")


def read_parquet(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a Parquet table; raise FileNotFoundError, citing ``description``, if it is missing."""
    filesystem.require_exists(spark, path, description)
    try:
        return spark.read.parquet(str(path))
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise FileNotFoundError(
                f"{description} not found at {path}: the folder is empty"
            ) from error
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema; missing columns are null."""
    path = table_path(data_dir, name)
    filesystem.require_exists(spark, path, f"Table {name}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned match history table from ``data_dir``."""
    return read_table(spark, data_dir, "match_history")


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Reserve ``path`` for an output table that reruns overwrite; raise if it holds other data.

    A marker file in a hidden sibling directory records the reservation, so a job only ever
    overwrites the output of a previous run.
    """
    parent_dir, name = posixpath.split(str(path).rstrip("/"))
    marker_path = posixpath.join(parent_dir, ".outputs", name)
    if filesystem.exists(spark, marker_path):
        return
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")
    filesystem.create_json(spark, marker_path, {"table": name})


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    claim_output_path(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    log.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stream_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream the Parquet files at ``path`` using the declared schema of table ``name``."""
    filesystem.require_exists(spark, path, f"Table {name}")
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{filesystem.escape_glob(str(path)[:-1])}[{str(path)[-1]}]"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**STREAM_OPTIONS)
        .parquet(str(path))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), name)


def small_table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence[Any]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so Spark reads it without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
