"""Batch scoring jobs that load a saved model bundle without retraining."""

from pyspark.sql import DataFrame

from matchframe.models import explanations, scoring
from matchframe.models.bundle import load_bundle
from matchframe.operators.head_to_head import (
    compute_recent_records,
    prefilter_requested_meetings,
)
from matchframe.sources import filesystem
from matchframe.sources.tables import write_table

PAIRINGS = "pairings"


def score_fixtures(
    bundle_path: str, fixtures: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return each fixture's predicted probabilities, or the reason it cannot be scored.

    If ``history`` is omitted, all head-to-head features default to 0.
    """
    bundle = load_bundle(fixtures.sparkSession, bundle_path)
    return scoring.score(fixtures, bundle, _head_to_head_records(history, fixtures))


def explain_fixtures(
    bundle_path: str, fixtures: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Attribute each fixture's home win probability to form, momentum, shots and head-to-head."""
    bundle = load_bundle(fixtures.sparkSession, bundle_path)
    return explanations.explain_scores(
        fixtures, bundle, _head_to_head_records(history, fixtures)
    )


def publish_pairings(
    bundle_path: str, history: DataFrame, output_dir: str
) -> DataFrame:
    """Precompute each division's possible fixture scores into the ``pairings`` Parquet table."""
    bundle = load_bundle(history.sparkSession, bundle_path)
    predictions = scoring.score_all_pairings(
        history, bundle, compute_recent_records(history)
    )
    return write_table(predictions, filesystem.join(output_dir, PAIRINGS))


def _head_to_head_records(
    history: DataFrame | None, fixtures: DataFrame
) -> DataFrame | None:
    return (
        None
        if history is None
        else compute_recent_records(prefilter_requested_meetings(history, fixtures))
    )
