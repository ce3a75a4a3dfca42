"""Implied probabilities from bookmaker odds, used as a benchmark for the classifier."""

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from matchframe.functions.results import AWAY_WIN, HOME_WIN, is_decisive
from matchframe.models.dataset import TEST_START, is_before


def filter_valid_quotes(odds: DataFrame) -> DataFrame:
    """Keep quotes with finite home and away odds above 1, and add ``p_home`` and ``pred``."""
    home = col("home_odds")
    away = col("away_odds")
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return odds.filter(
        (home > 1) & (home < math.inf) & (away > 1) & (away < math.inf)
    ).withColumns(
        {
            "p_home": away / (home + away),
            "pred": when(home < away, HOME_WIN).otherwise(AWAY_WIN),
        }
    )


def get_bookmaker_forecasts(
    odds: DataFrame, matches: DataFrame, test_start: dt.date = TEST_START
) -> DataFrame:
    """Return the valid quotes for decisive test set matches, joined with the actual ``ftr``."""
    test_matches = matches.filter(is_decisive() & ~is_before(test_start))
    return filter_valid_quotes(odds).join(
        test_matches.select("match_id", "ftr"), "match_id"
    )


def compare_to_market(predictions: DataFrame, odds: DataFrame) -> DataFrame:
    """Return the model's ``p_home``, the bookmakers' mean, and their difference as ``edge``."""
    market = (
        filter_valid_quotes(odds)
        .groupBy("match_id")
        .agg(count("*").alias("quotes"), avg("p_home").alias("market_p_home"))
    )
    return predictions.join(market, "match_id", "left").select(
        "match_id",
        "ftr",
        coalesce("quotes", lit(0)).alias("quotes"),
        "market_p_home",
        "p_home",
        (col("p_home") - col("market_p_home")).alias("edge"),
    )
