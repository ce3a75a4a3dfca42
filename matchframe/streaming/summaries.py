"""Streaming league reports, team form and head-to-head records.

Each output is independent of match order and micro-batch boundaries, however late the data arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchframe.functions.results import alias_columns, explode_sides, team_pair
from matchframe.operators.form import FORM_KEY, current_form
from matchframe.operators.head_to_head import PAIR_KEY, current_records
from matchframe.operators.reports import home_advantage_points, yearly_report
from matchframe.schema import LEAGUE_YEAR_KEY, MATCH_ORDER
from matchframe.session import limit_shuffle_partitions
from matchframe.streaming import sinks

# Every batch commits one state store per partition, and the state is only one row per league-year.
REPORT_STATE_PARTITIONS = 8

# Spark does not push column pruning through foreachBatch, so select the required columns upfront.
_MEETING_COLUMNS = (*MATCH_ORDER, "home_team", "away_team", "ftr")


def start_league_reports(
    matches: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts aggregates per league and year."""
    report = yearly_report(matches).withColumn(
        "home_advantage_points", home_advantage_points()
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The rows are totals, so the upsert is idempotent. A replayed batch must be written again
        # for Spark to rebuild its aggregation state.
        table = sinks.current_table(batch_df.sparkSession, output_dir, LEAGUE_YEAR_KEY)
        table.upsert(batch_df, batch_id)

    writer = report.writeStream.outputMode("update").foreachBatch(upsert_batch)
    with limit_shuffle_partitions(matches.sparkSession, REPORT_STATE_PARTITIONS):
        return sinks.start(writer, output_dir, interval)


def read_league_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored aggregates per league and year."""
    return sinks.current_table(spark, output_dir, LEAGUE_YEAR_KEY).read()


def start_team_form(
    matches: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts each team's home and away form."""
    results = matches.select(*_MEETING_COLUMNS, "fthg", "ftag")
    return sinks.upsert_batches(
        results, current_form, _teams_and_venues, output_dir, interval
    )


def read_team_form(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored form per team and venue."""
    return sinks.current_table(spark, output_dir, FORM_KEY).read().drop("recent")


def start_head_to_head(
    matches: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts each team pair's record over its last five meetings."""
    meetings = matches.select(*_MEETING_COLUMNS)
    return sinks.upsert_batches(meetings, current_records, _pairs, output_dir, interval)


def read_head_to_head(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored head-to-head record per team pair."""
    return sinks.current_table(spark, output_dir, PAIR_KEY).read().drop("recent")


def _teams_and_venues(matches: DataFrame) -> DataFrame:
    return matches.select(explode_sides()).select(*FORM_KEY)


def _pairs(matches: DataFrame) -> DataFrame:
    return matches.select(*alias_columns(team_pair()))
