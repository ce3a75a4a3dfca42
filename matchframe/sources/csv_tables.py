"""Lossless reading and writing of CSV tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    when,
)

from matchframe.session import shuffle_partitions
from matchframe.sources import filesystem
from matchframe.sources.tables import claim_output_path, small_table
from matchframe.sources.workspace import materialize

log = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The writer quotes a first field that starts with the comment character. Using a comma avoids
# extra quoting, since such a field is quoted anyway.
_WRITE_OPTIONS = {"comment": ","}
_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    # An unquoted empty field is always read as null. An unused sentinel keeps "" an empty string.
    "nullValue": "\x00null\x00",
    # The default is the NUL character, which would be stripped from quoted text.
    "charToEscapeQuoteEscaping": '"',
}
# Part file numbers are padded to five digits, so any more files would not sort correctly by name.
_MAX_ORDERED_FILES = 100_000
# Maximum number of file splits whose offsets (a path and two numbers each) are broadcast.
_MAX_BROADCAST_SPLITS = 200_000


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[Column | str] = ("*",),
) -> None:
    """Overwrite ``path`` with CSV files that are sorted by ``order_by`` when read in name order.

    Every file has a header. Nulls are written as empty fields and empty strings as ``""``.
    Adaptive query execution sizes the files, so a small table produces a single file.
    """
    claim_output_path(df.sparkSession, path)
    if shuffle_partitions(df.sparkSession) > _MAX_ORDERED_FILES:
        sorted_df = df.repartitionByRange(
            _MAX_ORDERED_FILES, *order_by
        ).sortWithinPartitions(*order_by)
    else:
        sorted_df = df.orderBy(*order_by)
    writer = sorted_df.select(*columns).write.options(**_DIALECT, **_WRITE_OPTIONS)
    writer.csv(str(path), mode="overwrite")
    log.info("Wrote %s", path)


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory containing CSV files."""
    if filesystem.is_file(spark, path):
        return str(path).endswith(".csv")
    return filesystem.last_matching_name(spark, path, "*.csv") is not None


def read_csv(
    spark: SparkSession,
    path: str,
    description: str,
    schema: str | None = None,
    large: bool = False,
) -> DataFrame:
    """Read a CSV table. Without a schema, all columns are strings and CRLF endings are accepted.

    Fails if the table is missing, or if a header or value does not match the schema.
    A ``large`` table is first scanned for quoted line breaks. If there are none, its files are
    splittable, so multiple tasks can read one file in parallel.
    """
    if not contains_csv(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")
    multiline = not large or _has_quoted_line_breaks(spark, path)
    reader = spark.read.options(**_DIALECT, **_READ_OPTIONS, multiLine=multiline)
    df = reader.csv(str(path), schema=schema)
    if df.columns[-1].endswith("\r"):
        return reader.csv(str(path), lineSep="\r\n")
    return df


def to_raw_records(raw_df: DataFrame) -> DataFrame:
    """Serialize an all-string table's header and rows to ``is_header`` and ``record_text``."""

    def format_field(name: str) -> Column:
        value = coalesce(raw_df[name], lit(""))
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike('[,"\r\n]'), quoted).otherwise(value)

    header = [(True, ",".join(raw_df.columns))]
    records_df = raw_df.select(
        lit(False), concat_ws(",", *map(format_field, raw_df.columns))
    )
    schema = "is_header boolean, record_text string"
    return small_table(
        raw_df.sparkSession, schema, [] if raw_df.isEmpty() else header
    ).union(records_df)


def with_row_position(df: DataFrame, column_name: str = "row_position") -> DataFrame:
    """Add a 1-based row number, in file order, to a DataFrame from :func:`read_csv`.

    A single scan assigns sequential IDs within each file split and is materialized. A row's
    position is its ID plus the split's offset, which avoids shuffling the rows.
    """
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("_split")
    indexed_df = materialize(
        df.select("*", split, monotonically_increasing_id().alias("_serial")),
        "csv-rows",
    )
    split_stats_df = indexed_df.groupBy("_split").agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_split")) - col("last")
    offsets_df = materialize(
        split_stats_df.select("_split", offset.alias("_offset")), "csv-offsets"
    )
    if offsets_df.count() <= _MAX_BROADCAST_SPLITS:
        offsets_df = broadcast(offsets_df)
    position = (col("_serial") + col("_offset")).alias(column_name)
    numbered_df = indexed_df.join(offsets_df, "_split").select(position, "*")
    return numbered_df.drop("_split", "_serial", "_offset")


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline records by checking for lines with an odd number of quotes."""
    without_quotes = replace("value", lit('"'))
    quote_count = octet_length("value") - octet_length(without_quotes)
    return (
        not spark.read.text(str(path), lineSep="\n")
        .filter(quote_count % 2 == 1)
        .isEmpty()
    )
