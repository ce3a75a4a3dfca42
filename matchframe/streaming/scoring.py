"""Streaming scoring of fixture requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchframe.models.bundle import load_bundle
from matchframe.models.scoring import score
from matchframe.operators.head_to_head import compute_recent_records
from matchframe.session import ending_stalled_workers
from matchframe.sources.workspace import materialize
from matchframe.streaming import sinks

ANSWER_SCHEMA = "fixture_id bigint, status string, p_home double, p_away double"


def start_scoring(
    requests_df: DataFrame,
    bundle_path: str,
    history_df: DataFrame | None,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one prediction or rejection per request to a table.

    Setup runs once before the query starts: the model bundle is loaded and validated, its snapshots
    are resolved by name, and ``history_df`` is aggregated into head-to-head records.
    """
    bundle = load_bundle(requests_df.sparkSession, bundle_path)
    bundle = replace(bundle, snapshots=bundle.snapshots.resolved())
    head_to_head_df = (
        None
        if history_df is None
        else materialize(compute_recent_records(history_df), "pair-records")
    )
    predictions_df = score(requests_df, bundle, head_to_head_df).drop(
        "home_team", "away_team"
    )
    with ending_stalled_workers(requests_df.sparkSession):
        return sinks.append_rows(predictions_df, output_dir, interval)


def read_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions and rejections written so far."""
    return sinks.read_appended_rows(spark, output_dir, ANSWER_SCHEMA)
