"""Tests that summary queries match pure-Python reference implementations on dirty data."""

import inspect

import pytest

from matchframe.queries.catalog import all_queries
from matchframe.queries.features import FEATURE_TABLE_SQL
from tests import plain_queries, samples
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def tables(awkward_data) -> dict[str, list[dict]]:
    table_names = ("match_history", "match_odds", "fixtures")
    features = run_sql(awkward_data, FEATURE_TABLE_SQL).to_pylist()
    return {name: samples.read_rows(awkward_data, name) for name in table_names} | {
        "features": features
    }


@pytest.mark.parametrize("plain", plain_queries.QUERIES)
def test_query_matches_reference_implementation(spark, awkward_data, tables, plain):
    expected = list(
        plain(*[tables[name] for name in inspect.signature(plain).parameters])
    )
    assert expected
    assert_same_rows(all_queries()[plain.__name__](spark, awkward_data), expected)


@pytest.mark.parametrize("name", ["goals_trend", "goals_home_away_series"])
def test_goal_series_are_sorted_by_year(spark, small_data, name):
    points = all_queries()[name](spark, small_data).collect()
    sort_keys = [
        (point["league_name"], point["series"], int(point["item"])) for point in points
    ]
    assert sort_keys == sorted(sort_keys)
