"""Test training, persistence and scoring of the home/away classifier."""

import math
import multiprocessing
import shutil
from statistics import mean

import pytest

from matchframe.models import market
from matchframe.models.dataset import TEST_START
from matchframe.plans.scoring import score_fixtures
from matchframe.queries.features import FEATURE_TABLE_SQL, TEAM_SNAPSHOTS_SQL
from matchframe.queries.fixtures import FIXTURE_FEATURES_SQL, UNSCORABLE_FIXTURES_SQL
from matchframe.queries.updates import MERGE_RESULT_FEED_SQL
from matchframe.sources.commits import CommitFolder
from matchframe.sources.tables import (
    read_history,
    read_table,
    small_table,
)
from matchframe.streaming.scoring import read_answers, start_scoring
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("model")


@pytest.fixture(scope="module")
def held_out(medium_features) -> dict[int, dict]:
    non_draws = [row for row in medium_features if row["ftr"] in ("H", "A")]
    return {
        row["match_id"]: row for row in non_draws if row["match_date"] >= TEST_START
    }


@pytest.fixture(scope="module")
def history(spark, medium_data):
    return read_history(spark, medium_data)


@pytest.fixture(scope="module")
def requests(spark, medium_data):
    return read_table(spark, medium_data, "fixtures")


@pytest.fixture(scope="module")
def request_features(spark, medium_data):
    return spark.createDataFrame(run_sql(medium_data, FIXTURE_FEATURES_SQL))


def test_scoring_raises_on_missing_model_bundle_or_feature_list(
    spark, tmp_path, requests
):
    with pytest.raises(FileNotFoundError, match="train a model first"):
        score_fixtures(tmp_path, requests)
    CommitFolder(spark, str(tmp_path)).publish({"data": "data/none"}, after=None)
    with pytest.raises(ValueError, match="feature list"):
        score_fixtures(tmp_path, requests)


def test_market_probability_is_mean_of_valid_quotes(spark):
    quotes = [
        (1, 2.0, 6.0),
        (1, 2.0, 6.0),
        (1, 7.0, 3.0),
        (1, 1.0, 9.0),
        (2, math.nan, 2.0),
    ]
    odds_df = small_table(
        spark, "match_id bigint, home_odds double, away_odds double", quotes
    )
    predictions_df = small_table(
        spark,
        "match_id bigint, ftr string, p_home double",
        [(1, "H", 0.7), (2, "A", 0.4)],
    )
    assert_same_rows(
        market.compare_to_market(predictions_df, odds_df),
        [(1, "H", 3, 0.6, 0.7, 0.1), (2, "A", 0, None, 0.4, None)],
    )
