"""Skew-tolerant lookup joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from matchframe.schema import MATCH_ORDER

RECENCY_COLUMN = "recency"


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe key equality.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if both join inputs come directly from a shuffle, which is not true
    of a table just grouped by the same keys. Using a single struct as the join key forces that
    shuffle.
    """
    value_columns = [name for name in table.columns if name not in keys]
    lookup_df = table.select(struct(*keys).alias("_lookup_key"), *value_columns)
    return rows.join(lookup_df, struct(*keys) == col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def latest(
    rows: DataFrame, keys: Sequence[str], limit: int, order: Sequence[str] = MATCH_ORDER
) -> DataFrame:
    """Return the latest ``limit`` rows per key, ranked in ``recency`` with 1 as the newest.

    Spark applies the limit within each input partition before the shuffle, so even a hot key
    shuffles at most ``limit`` rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order])
    ranked_df = rows.withColumn(RECENCY_COLUMN, F.row_number().over(window))
    return ranked_df.filter(col(RECENCY_COLUMN) <= limit)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = MATCH_ORDER
) -> DataFrame:
    """Return the last row per key, with the same pre-shuffle limit as :func:`latest`."""
    return latest(rows, keys, 1, order).drop(RECENCY_COLUMN)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = MATCH_ORDER
) -> DataFrame:
    """Return the first row per key, with the same pre-shuffle limit as :func:`latest`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )
