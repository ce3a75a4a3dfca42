"""Tests for scalability: skew handling, column pruning, predicate pushdown and shuffle counts."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, to_date, when, xxhash64

from matchframe.operators import season_files
from matchframe.operators.blocks import (
    BLOCK_COLUMN,
    BLOCK_ROWS_SETTING,
    BLOCKS_PER_PARTITION,
    plan_blocks,
)
from matchframe.operators.keyed import lookup
from matchframe.queries.catalog import all_queries
from tests import samples
from tests.comparison import explain_plan

QUERIES = all_queries()


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame of 90,000 same-day matches, a third of them for one team."""
    row_id = col("id")
    return spark.range(90_000, numPartitions=8).select(
        xxhash64(row_id).alias("match_id"),
        to_date(lit("2020-01-01")).alias("match_date"),
        when(row_id % 3 == 0, "Hot")
        .otherwise((row_id % 3_000).cast("string"))
        .alias("team"),
    )


def test_hot_key_is_split_into_balanced_blocks_within_single_day(lopsided, configure):
    configure({BLOCK_ROWS_SETTING: "3000"})
    (block_plan,) = plan_blocks(lopsided, 90_000, ["team"])
    block_sizes = (
        block_plan.numbered(lopsided).groupBy("team", BLOCK_COLUMN).count().collect()
    )
    assert sum(row["count"] for row in block_sizes) == 90_000
    assert max(row["count"] for row in block_sizes) < 6_000
    assert {row["team"] for row in block_sizes if row[BLOCK_COLUMN] > 0} == {"Hot"}


def test_block_count_is_bounded_by_partition_count_not_row_count(lopsided, configure):
    configure({BLOCK_ROWS_SETTING: "1"})
    (block_plan,) = plan_blocks(lopsided, 90_000, ["match_date"])
    assert 0 < block_plan.last_block <= 1.25 * BLOCKS_PER_PARTITION * 8


def test_no_block_boundaries_without_hot_keys(lopsided, configure):
    configure({BLOCK_ROWS_SETTING: "3000"})
    (block_plan,) = plan_blocks(lopsided.where("team <> 'Hot'"), 90_000, ["team"])
    assert block_plan.cuts is None


def test_lookup_uses_skew_join_when_too_large_to_broadcast(lopsided, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    joined_df = lookup(lopsided, lopsided.groupBy("team").count(), ["team"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in explain_plan(joined_df)


def test_large_file_is_parsed_by_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    large_file = samples.make_season_file(
        "north/a.csv", samples.make_season_csv(samples.valid_matches(9_000))
    )
    lines_df = season_files.parse_data_lines(
        samples.make_df(spark, "season_files", [large_file]),
        samples.make_df(spark, "leagues", samples.LEAGUES),
    )
    partition_sizes = (
        lines_df.groupBy(spark_partition_id()).agg(F.count("fields")).collect()
    )
    assert sum(count for _, count in partition_sizes) == 9_000
    assert max(count for _, count in partition_sizes) <= 4_000


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("team_results", 0),
        ("clean_staged_rows", 0),
        ("total_matches", 1),
        ("top_winrate", 1),
        ("pair_records", 1),
        ("h2h_history", 1),
        ("team_streaks", 1),
        ("form_short", 2),
        ("feature_table", 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(
    spark, small_data, name, shuffles
):
    plan = explain_plan(QUERIES[name](spark, small_data))
    assert plan.count("Exchange ") == shuffles
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_feature_shuffles_exclude_derived_columns(spark, small_data):
    plan = explain_plan(QUERIES["feature_table"](spark, small_data), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(exchange_inputs) == 3
    assert not re.search(r"team_a|a_won|_w\d", "".join(exchange_inputs))


def test_report_scan_prunes_unused_columns(spark, small_data):
    plan = explain_plan(QUERIES["total_matches"](spark, small_data), "formatted")
    assert "ReadSchema: struct<match_date:date,league_name:string>" in plan


def test_holdout_filter_is_pushed_down_to_scan(spark, small_data):
    plan = explain_plan(QUERIES["forecast_metrics"](spark, small_data), "formatted")
    assert "GreaterThanOrEqual(match_date,2022-01-01)" in plan


def test_h2h_latest_applies_window_group_limit_before_shuffle(spark, small_data):
    plan = explain_plan(QUERIES["h2h_latest"](spark, small_data))
    assert re.search("WindowGroupLimit .* Partial", plan)
