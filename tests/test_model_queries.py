"""Tests that model queries score the expected matches and beat baselines on the holdout years."""

import math
from statistics import mean

import pytest
from matchframe.models.dataset import TEST_START
from matchframe.queries import ingest, streams
from matchframe.queries.features import FEATURE_TABLE_SQL
from matchframe.queries.fixtures import FIXTURE_FEATURES_SQL
from tests import brute_force, samples
from tests.brute_force import mean_recall
from tests.comparison import run_sql


def split(rows: list[dict], labels: str) -> tuple[list[dict], dict[int, dict]]:
    labeled_rows = [row for row in rows if row["ftr"] in tuple(labels)]
    train_rows = [row for row in labeled_rows if row["match_date"] < TEST_START]
    return train_rows, {
        row["match_id"]: row for row in labeled_rows if row["match_date"] >= TEST_START
    }


def assert_beats_recent_points_baseline(
    predictions: list, holdout_by_id: dict[int, dict]
) -> None:
    assert sorted(row["match_id"] for row in predictions) == sorted(holdout_by_id)
    assert all(
        row["pred"] == ("H" if row["p_home"] > 0.5 else "A") for row in predictions
    )
    baseline = [
        (row["ftr"], "H" if row["diff_avg_pts"] > 0 else "A")
        for row in holdout_by_id.values()
    ]
    assert mean_recall(
        [(row["ftr"], row["pred"]) for row in predictions]
    ) > mean_recall(baseline)


def test_files_to_predictions_orders_same_day_matches_by_league_file_and_line(
    spark, medium_data, tmp_path
):
    input_tables = [
        samples.read_rows(medium_data, name) for name in ("season_files", "leagues")
    ]
    matches_by_key = {
        tuple(m.values())[:3]: m for m in brute_force.cleaned_matches(*input_tables)
    }
    ids_by_key = {key: match_id for match_id, key in enumerate(sorted(matches_by_key))}
    matches_with_ids = [
        {**m, "match_id": ids_by_key[key]} for key, m in matches_by_key.items()
    ]
    features = run_sql(
        samples.write_tables(tmp_path, match_history=matches_with_ids),
        FEATURE_TABLE_SQL,
    )
    predictions = ingest.files_to_predictions(spark, medium_data).collect()
    assert_beats_recent_points_baseline(
        [{**row.asDict(), "match_id": ids_by_key[row[:3]]} for row in predictions],
        split(features.to_pylist(), "HA")[1],
    )


def build_holdout_sql(condition: str) -> str:
    return f"""
    SELECT match_id FROM match_history SEMI JOIN ({FEATURE_TABLE_SQL}) USING (match_id)
    WHERE match_date >= DATE '{TEST_START}' AND {condition}
    """


@pytest.fixture(scope="module")
def learnable(tmp_path_factory, spark) -> str:
    """Write a small dataset in which the stronger team usually wins.

    The result feed updates Oak's last six home matches to losses.
    """
    matches = samples.valid_matches(900)
    pairs = enumerate([("Oak", "Ash"), ("Ash", "oak"), ("Oak", "Nobody")])
    recent_home_matches = [m for m in matches if m["home_team"] == "Oak"][-6:]
    return samples.write_tables(
        tmp_path_factory.mktemp("learnable"),
        match_history=matches,
        fixtures=[
            {"fixture_id": n, "home_team": home, "away_team": away}
            for n, (home, away) in pairs
        ],
        result_feed=[
            samples.make_message(n, 1, m, fthg=0, ftr="A")
            for n, m in enumerate(recent_home_matches)
        ],
    )


@pytest.fixture(scope="module")
def home_wins_only(tmp_path_factory, spark) -> str:
    """Write a dataset whose training period contains a single class (home wins)."""
    matches = [
        {**m, "ftr": "H"} if m["match_date"] < TEST_START else m
        for m in samples.valid_matches(200)
    ]
    fixtures = [
        {"fixture_id": 1, "home_team": "ash", "away_team": "Elm"},
        {"fixture_id": 2},
    ]
    data_dir = tmp_path_factory.mktemp("one-class")
    return samples.write_tables(
        data_dir, match_history=matches, fixtures=fixtures, match_odds=[]
    )
