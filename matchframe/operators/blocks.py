"""Skew handling for chronological windows over keys that may have too many rows for one task.

A window sorts all rows of a key in one task. This module splits the history of a hot key into
consecutive blocks that are sorted in separate tasks. Other keys have a single block, and if there
are no hot keys the plan is a regular window.

As in range partitioning, block boundaries are estimated from a sample. They affect only how the
work is distributed, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from matchframe.schema import MATCH_ORDER
from matchframe.session import shuffle_partitions
from matchframe.sources.workspace import materialize

BLOCK_COLUMN = "_block"

# Keys with up to this many rows are not worth splitting.
BLOCK_ROWS_SETTING = "spark.matchframe.minBlockRows"
DEFAULT_BLOCK_ROWS = 250_000
# Block size scales with the table, giving at most about this many blocks per shuffle partition.
BLOCKS_PER_PARTITION = 4
# Number of sampled rows of a key between consecutive block boundaries.
SAMPLES_PER_BLOCK = 128
# A block's lookback starts this many sampled rows before it, so it holds at least this many rows.
LOOKBACK_ROWS = 10
# Above this many boundaries (tens of megabytes), use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BOUNDARIES = 500_000

_BOUNDARY_COLUMNS = ("_key", "_starts", "_lead_ins")
_IS_COPY_COLUMN = "_is_copy"


@dataclass(frozen=True)
class KeyBlocks:
    """A plan for splitting a table into blocks when it is partitioned by ``keys``.

    ``cuts`` holds the boundaries of each hot key: the start position of every block after the
    first, and of its lookback range. It is None if there are no hot keys. ``last_block`` is the
    highest block index across all keys. Methods expect the same rows that the plan was built from,
    optionally with additional columns.
    """

    keys: Sequence[str]
    cuts: DataFrame | None = None
    last_block: int = 0

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based block index as :data:`BLOCK_COLUMN`."""
        if self.cuts is None:
            return df.withColumn(BLOCK_COLUMN, lit(0))
        return self._located(df).drop(*_BOUNDARY_COLUMNS)

    def cold_and_hot(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into single-block keys and hot keys. Requires at least one hot key."""
        return self._with_cuts(df, "left_anti"), self._with_cuts(df, "left_semi")

    def trailing(
        self,
        df: DataFrame,
        lookback: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that read at most ``lookback`` preceding rows of the same key.

        Rows in a block's lookback range are replicated into that block, so the result matches a
        regular window and still takes only one shuffle.
        """
        if lookback > LOOKBACK_ROWS:
            raise ValueError(
                f"A window may look back {LOOKBACK_ROWS} rows, not {lookback}"
            )
        if self.cuts is None:
            # Repartition first to keep the window's derived values out of the shuffle.
            window = Window.partitionBy(*self.keys).orderBy(*MATCH_ORDER)
            return df.repartition(*self.keys).withColumns(build_columns(window))
        next_block = col(BLOCK_COLUMN) + 1
        needs_copy = (next_block <= array_size("_starts")) & _has_reached_boundary(
            "_lead_ins", next_block
        )
        copy_flags = when(needs_copy, lit([False, True])).otherwise(lit([False]))
        return (
            self._located(df)
            .withColumn(_IS_COPY_COLUMN, explode(copy_flags))
            .withColumn(
                BLOCK_COLUMN,
                when(col(_IS_COPY_COLUMN), next_block).otherwise(col(BLOCK_COLUMN)),
            )
            .withColumns(
                build_columns(
                    Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*MATCH_ORDER)
                )
            )
            .filter(~col(_IS_COPY_COLUMN))
            .drop(BLOCK_COLUMN, _IS_COPY_COLUMN, *_BOUNDARY_COLUMNS)
        )

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.cuts, _composite_key(self.keys) == col("_key"), how)

    def _located(self, df: DataFrame) -> DataFrame:
        """Join each row to its key's boundaries and find its block index by binary search."""
        indexed_df = self._with_cuts(df, "left").withColumn(BLOCK_COLUMN, lit(0))
        for power in reversed(range(self.last_block.bit_length())):
            candidate = col(BLOCK_COLUMN) + 2**power
            block_index = when(
                _has_reached_boundary("_starts", candidate), candidate
            ).otherwise(col(BLOCK_COLUMN))
            indexed_df = indexed_df.withColumn(BLOCK_COLUMN, block_index)
        return indexed_df


def plan_blocks(
    df: DataFrame, match_count: int, *key_sets: Sequence[str], min_blocks: int = 1
) -> list[KeyBlocks]:
    """Detect hot keys in ``df`` and return one block plan per key set, computed together.

    ``match_count`` is the row count of the source table, an upper bound on the rows of any key.
    Parquet provides it without a scan. The block size grows beyond its minimum only once the table
    is large enough to fill ``min_blocks`` blocks.
    """
    spark = df.sparkSession
    min_block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    max_blocks = max(min_blocks, BLOCKS_PER_PARTITION * shuffle_partitions(spark))
    block_rows = max(min_block_rows, match_count // max_blocks, 2 * LOOKBACK_ROWS)
    plans = [KeyBlocks(keys) for keys in key_sets]
    if match_count <= block_rows:
        return plans

    stride = min(SAMPLES_PER_BLOCK, block_rows // 2)
    sample_df = df.sample(fraction=stride / block_rows, seed=0)
    boundaries_df = materialize(
        _compute_block_boundaries(sample_df, key_sets, stride), "block-cuts"
    )
    sizes_df = boundaries_df.groupBy("key_set").agg(
        F.max(size("_starts")), F.sum(size("_starts"))
    )
    for index, last_block, boundary_count in sizes_df.collect():
        key_set_boundaries_df = boundaries_df.filter(col("key_set") == index).drop(
            "key_set"
        )
        if boundary_count <= MAX_BROADCAST_BOUNDARIES:
            key_set_boundaries_df = broadcast(key_set_boundaries_df)
        plans[index] = KeyBlocks(key_sets[index], key_set_boundaries_df, last_block)
    return plans


def _compute_block_boundaries(
    sample_df: DataFrame, key_sets: Sequence[Sequence[str]], stride: int
) -> DataFrame:
    def collect_positions(rows_before_start: int) -> Column:
        start = col("sampled_before") + rows_before_start
        is_start = (start > 0) & (start % stride == 0)
        return sort_array(collect_list(when(is_start, col("position"))))

    window = Window.partitionBy("key_set", "_key").orderBy("position")
    return (
        sample_df.select(
            posexplode(array(*map(_composite_key, key_sets))).alias("key_set", "_key"),
            struct(*MATCH_ORDER).alias("position"),
        )
        .withColumn("sampled_before", row_number().over(window) - 1)
        .groupBy("key_set", "_key")
        .agg(
            collect_positions(0).alias("_starts"),
            collect_positions(LOOKBACK_ROWS).alias("_lead_ins"),
        )
        .filter(size("_starts") > 0)
    )


def _has_reached_boundary(boundary_column: str, block_index: Column) -> Column:
    return try_element_at(boundary_column, block_index) <= struct(*MATCH_ORDER)


def _composite_key(keys: Sequence[str]) -> Column:
    return array(*[col(name).cast("string") for name in keys])
