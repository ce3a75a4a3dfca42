"""Tests that loads and corrections are incremental, idempotent and recover from failures."""

import datetime as dt
import re

import pytest
from matchframe.plans.loads import MatchUpsertTable, FileOverwriteTable
from matchframe.queries.features import FEATURE_TABLE_SQL
from matchframe.queries.updates import MERGE_RESULT_FEED_SQL, REFRESH_REPORTS_SQL
from matchframe.sources.tables import read_table
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import make_match, make_message

MATCH_HISTORY = [
    make_match(1, "2020-01-01", "Ash", "Birch", referee="A Whistle"),
    make_match(2, "2020-01-01", "Ash", "Birch", fthg=2, source_file="b.csv"),
    make_match(3, "2021-01-01", "Elm", "Fir", source_file="c.csv"),
    make_match(4, "2022-01-01", "Elm", None, source_file="c.csv"),
]


def make_staged_row(
    row_id: int,
    source_file: str,
    match_date: str,
    home_team: str,
    away_team: str,
    **values
) -> dict:
    lineage = {"row_id": row_id, "league_name": "North", "source_file": source_file}
    return {
        **lineage,
        "match_date": match_date,
        "home_team": home_team,
        "away_team": away_team,
        **values,
    }


@pytest.fixture
def history(spark):
    return samples.make_history_df(spark, MATCH_HISTORY)


@pytest.fixture
def staged(spark):
    rows = [
        make_staged_row(1, "a.csv", "1/1/20", "Ash", "Birch", fthg="5"),
        make_staged_row(2, "a.csv", "1/1/20", "Ash", "Birch", fthg="NA", hc="4"),
        make_staged_row(3, "b.csv", "never", "Ash", "Birch"),
        make_staged_row(4, "d.csv", "2/1/20", "Oak", "Ash", fthg="3"),
        make_staged_row(5, "d.csv", "3/1/20", "Oak", ""),
    ]
    return samples.make_df(spark, "staged_rows", rows)


@pytest.fixture
def feed(spark):
    return lambda *messages: samples.make_df(spark, "result_feed", messages)


def test_redelivered_file_is_overwritten_atomically(
    spark, tmp_path, history, staged, stop_before_commit
):
    job = FileOverwriteTable(spark, tmp_path)
    job.store(history)
    before_df = job.table.read()
    with stop_before_commit("matches"):
        job.load(staged)
    assert_same_rows(job.table.read(), before_df)

    for _ in range(2):
        job.load(staged)
        assert_same_rows(
            job.table.read().select("origin", "origin_id", "hc"),
            [("history", 3, None), ("history", 4, None), ("staged", 2, 4)]
            + [("staged", row_id, None) for row_id in (1, 4, 5)],
        )


def test_retried_upsert_does_not_drop_or_duplicate_matches(
    spark, tmp_path, history, staged, stop_before_commit
):
    job = MatchUpsertTable(spark, tmp_path)
    job.store(history)
    with stop_before_commit("matches"):
        job.upsert(staged)
    for _ in range(2):
        job.upsert(staged)
        assert_same_rows(
            job.table.read().select("home_team", "fthg", "change_kind"),
            [("Ash", None, "updated"), ("Elm", 1, "kept"), ("Oak", 3, "inserted")],
        )
        quarantined_df = job.quarantine.read().select("origin", "origin_id")
        assert_same_rows(quarantined_df, [("history", 4), ("staged", 5)])


@pytest.fixture
def two_circles():
    """Return matches for two disjoint groups of teams that never play each other."""
    return samples.isolated_match_group(200, 0) + samples.isolated_match_group(200, 1)
