"""Tests for form, head-to-head and fixture features on histories small enough to verify by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from matchframe.operators import features
from matchframe.operators.features import ALL_FEATURES, BASE_FEATURES, build_features
from matchframe.operators.form import with_form
from matchframe.operators.head_to_head import (
    h2h_history,
    compute_recent_records,
    prefilter_requested_meetings,
    with_recent_record,
)
from matchframe.sources.tables import small_table
from tests import samples
from tests.comparison import assert_same_rows, explain_plan
from tests.samples import make_match

HEAD_TO_HEAD_MATCHES = [
    make_match(1, "2021-01-01", "Ash", "Birch", fthg=2, ftag=0, hst=5, ast=2),
    make_match(2, "2021-02-01", "Birch", "Ash", fthg=1, ftag=1, hst=3, ast=2),
    make_match(3, "2021-03-01", "Ash", "Birch", fthg=0, ftag=1),
    make_match(4, "2021-04-01", "Ash", "Cedar", fthg=3, ftag=1, hst=7, ast=2),
    make_match(5, "2021-05-01", "Birch", "Ash", fthg=0, ftag=2, hst=2, ast=2),
    make_match(6, "2021-06-01", "Ash", "Birch", fthg=None, ftag=None, ftr=None),
    make_match(7, "2021-07-01", "Ash", "Birch", fthg=1, ftag=0, hst=3, ast=2),
    make_match(8, "2021-07-01", "Birch", "Ash", fthg=2, ftag=1, hst=4, ast=2),
    make_match(9, "2022-01-01", "Ash", "Birch", fthg=4, ftag=0, hst=6, ast=2),
    make_match(10, "2022-02-01", "Ash", "Birch", fthg=0, ftag=0, hst=1, ast=2),
    make_match(11, "2021-01-15", "Ash", None, fthg=9, ftag=0),
]


def test_nulls_count_toward_window_size_but_not_average(spark):
    form_df = with_form(samples.make_history_df(spark, HEAD_TO_HEAD_MATCHES)).select(
        "match_id",
        "home_avg_gf",
        "home_avg_pts",
        "home_avg_pts_long",
        "home_avg_sot_for",
    )
    insufficient_history_rows = [
        (match_id, None, None, None, None) for match_id in (1, 2, 3, 4, 5, 8)
    ]
    populated_rows = [
        (6, 5 / 3, 2.0, None, None),
        (7, 5 / 3, 2.0, None, None),
        (9, 1.5, 2.25, None, 5.0),
        (10, 2.0, 2.25, 2.4, 16 / 3),
    ]
    assert_same_rows(form_df, insufficient_history_rows + populated_rows)


def test_h2h_is_relative_to_home_team(spark):
    assert_same_rows(
        h2h_history(samples.make_history_df(spark, HEAD_TO_HEAD_MATCHES)),
        [
            (1, 0.0, 0.0, 0.0, 0.0),
            (2, 0.0, 1.0, 0.0, 1.0),
            (3, 1 / 2, 0.0, 1 / 2, 2.0),
            (4, 0.0, 0.0, 0.0, 0.0),
            (5, 1 / 3, 1 / 3, 1 / 3, 3.0),
            (6, 2 / 4, 1 / 4, 1 / 4, 4.0),
            (7, 2 / 5, 1 / 5, 2 / 5, 5.0),
            (8, 1 / 5, 2 / 5, 2 / 5, 5.0),
            (9, 2 / 5, 2 / 5, 1 / 5, 5.0),
            (10, 3 / 5, 1 / 5, 1 / 5, 5.0),
        ],
    )


def test_h2h_excludes_same_day_meetings(spark):
    h2h_df = h2h_history(
        samples.make_history_df(spark, HEAD_TO_HEAD_MATCHES[1:])
    ).filter("match_id in (7, 8)")
    assert_same_rows(h2h_df.select("match_id", "h2h_matches"), [(7, 4.0), (8, 4.0)])


def test_swapping_fixture_teams_swaps_win_rates(spark):
    expected = [
        ("Ash", "Birch", 0.4, 0.2, 0.4, 5.0),
        ("Birch", "Ash", 0.2, 0.4, 0.4, 5.0),
        ("ash", "Birch", 0.0, 0.0, 0.0, 0.0),
        ("Ash", None, 0.0, 0.0, 0.0, 0.0),
        ("Ash", "Ash", 0.0, 1.0, 0.0, 1.0),
    ]
    fixtures_df = small_table(
        spark, "home_team string, away_team string", [r[:2] for r in expected]
    )
    history_df = samples.make_history_df(
        spark,
        [*HEAD_TO_HEAD_MATCHES, make_match(12, "2020-01-01", "Ash", "Ash", ftr="A")],
    )
    assert_same_rows(
        with_recent_record(fixtures_df, compute_recent_records(history_df)), expected
    )


def test_history_is_prefiltered_only_within_fixture_limit(spark, monkeypatch):
    history_df = samples.make_history_df(spark, HEAD_TO_HEAD_MATCHES)
    fixtures_df = small_table(
        spark, "home_team string, away_team string", [("CEDAR", "ash")] * 2
    )
    assert_same_rows(
        prefilter_requested_meetings(history_df, fixtures_df).select("match_id"), [(4,)]
    )
    monkeypatch.setattr("matchframe.operators.head_to_head.MAX_FILTERING_FIXTURES", 1)
    assert prefilter_requested_meetings(history_df, fixtures_df) is history_df


def test_result_does_not_leak_into_own_or_earlier_features(spark):
    rows = samples.valid_matches(300)
    overrides = {"fthg": 0, "ftag": 9, "ftr": "A", "hst": 0, "ast": 20}
    modified_rows = [
        {**row, **overrides} if row["match_id"] == 200 else row for row in rows
    ]

    def collect_features(matches: list[dict]) -> dict:
        table = build_features(samples.make_history_df(spark, matches).repartition(5))
        return {
            row[0]: row[1:]
            for row in table.rows.select("match_id", *table.names).collect()
        }

    before = collect_features(rows)
    after = collect_features(modified_rows[::-1])
    assert before.keys() == after.keys()
    assert (
        min(match_id for match_id in before if before[match_id] != after[match_id])
        > 200
    )


def test_feature_list_depends_on_input_columns(spark):
    history_df = samples.make_history_df(spark, HEAD_TO_HEAD_MATCHES)
    assert build_features(history_df).names == ALL_FEATURES
    assert build_features(history_df.drop("ast")).names == BASE_FEATURES
    assert (len(ALL_FEATURES), len(BASE_FEATURES)) == (26, 24)


def test_prefiltering_latest_matches_preserves_team_snapshots(spark, monkeypatch):
    features_df = build_features(
        samples.make_history_df(spark, samples.edge_case_matches())
    ).rows
    latest_df = features.prefilter_latest_matches(features_df)
    assert 0 < latest_df.count() < features_df.count() / 4
    assert_same_rows(
        features.build_team_snapshots(latest_df),
        features.build_team_snapshots(features_df),
    )
    monkeypatch.setattr(features, "MAX_FILTERING_DAYS", 1)
    assert features.prefilter_latest_matches(features_df) is features_df


def test_recent_records_sort_by_pair_hash_and_handle_collisions(spark, monkeypatch):
    history_df = samples.make_history_df(spark, HEAD_TO_HEAD_MATCHES)
    plan = explain_plan(compute_recent_records(history_df))
    assert 0 < plan.count("Sort [") == plan.count("Sort [_pair_hash")
    monkeypatch.setattr(F, "xxhash64", lambda first_col, *other_cols: length(first_col))
    expected = [("Ash", "Birch", 5, 2, 1), ("Ash", "Cedar", 1, 1, 0)]
    assert_same_rows(compute_recent_records(history_df), expected)
