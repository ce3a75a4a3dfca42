"""League profiles: yearly trends, seasonality, half-time results and referee statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    month,
    regr_slope,
    sqrt,
    stddev_pop,
    try_divide,
    weekday,
)

from matchframe.functions.results import (
    AWAY,
    HOME,
    RESULTS,
    has_result,
    season_year,
    total_goals,
)
from matchframe.operators.keyed import lookup
from matchframe.operators.reports import home_advantage_points
from matchframe.schema import LEAGUE_YEAR_KEY
from matchframe.sources.workspace import materialize

# Booking points for a yellow and for a red card.
YELLOW_POINTS, RED_POINTS = 10, 25


def home_adv_by_year(matches: DataFrame) -> DataFrame:
    """Compute home advantage over a cube of league and year; a null key marks a subtotal.

    ``z_score`` tests the null hypothesis that home and away wins are equally likely.
    """
    counts = matches.groupBy("league_name", season_year()).agg(
        count("*").alias("matches"),
        count_if(HOME.won()).alias("home_wins"),
        count_if(AWAY.won()).alias("away_wins"),
    )
    totals = [F.sum(name).alias(name) for name in ("matches", "home_wins", "away_wins")]
    home_wins = col("home_wins")
    away_wins = col("away_wins")
    return (
        counts.cube(*LEAGUE_YEAR_KEY)
        .agg(*totals)
        .withColumns(
            {
                "home_win_pct": 100.0 * home_wins / col("matches"),
                "home_advantage_points": home_advantage_points(),
                "z_score": try_divide(
                    home_wins - away_wins, sqrt(home_wins + away_wins)
                ),
            }
        )
    )


def month_weekday_profile(matches: DataFrame) -> DataFrame:
    """Aggregate matches, goals and home wins per league by month and by weekday (Monday is 1)."""
    periods = matches.select(
        "league_name",
        total_goals().alias("goals"),
        HOME.won().alias("home_won"),
        month("match_date").alias("month"),
        (weekday("match_date") + 1).alias("weekday"),
    ).unpivot(["league_name", "goals", "home_won"], None, "period_kind", "period_no")
    return periods.groupBy("league_name", "period_kind", "period_no").agg(
        count("*").alias("matches"),
        avg("goals").alias("avg_total_goals"),
        (100.0 * count_if("home_won") / count("*")).alias("home_win_pct"),
    )


def goals_stability(matches: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and trend of each league's yearly goal averages.

    All years are weighted equally.
    """
    yearly_averages = (
        matches.filter(col("fthg").isNotNull() & col("ftag").isNotNull())
        .groupBy("league_name", season_year())
        .agg(avg(total_goals()).alias("goals"))
    )
    return yearly_averages.groupBy("league_name").agg(
        count("*").alias("year_count"),
        avg("goals").alias("mean_goals"),
        stddev_pop("goals").alias("std_goals"),
        regr_slope("goals", "season_year").alias("trend_per_year"),
    )


def half_time_transitions(matches: DataFrame) -> DataFrame:
    """Compute the distribution of full-time results for each league and half-time result."""
    counts = (
        matches.filter(col("htr").isin(*RESULTS) & has_result())
        .groupBy("league_name", "htr", "ftr")
        .agg(count("*").alias("matches"))
    )
    htr_window = Window.partitionBy("league_name", "htr")
    return counts.withColumn(
        "share", col("matches") / F.sum("matches").over(htr_window)
    )


def referee_cards(matches: DataFrame) -> DataFrame:
    """Compute each referee's mean home and away booking points and compare with the league mean."""
    totals = materialize(
        matches.filter(
            "hy is not null and ay is not null and hr is not null and ar is not null"
        )
        .groupBy("league_name", "referee")
        .agg(
            count("*").alias("matches"),
            F.sum(_compute_booking_points("hy", "hr")).alias("home_points"),
            F.sum(_compute_booking_points("ay", "ar")).alias("away_points"),
        ),
        "referee-totals",
    )
    points = col("home_points") + col("away_points")
    match_count = col("matches")
    league_means = totals.groupBy("league_name").agg(
        (F.sum(points) / F.sum(match_count)).alias("usual")
    )
    return lookup(
        totals.filter(col("referee").isNotNull()), league_means, ["league_name"]
    ).select(
        "league_name",
        "referee",
        "matches",
        (col("home_points") / match_count).alias("avg_home_booking_points"),
        (col("away_points") / match_count).alias("avg_away_booking_points"),
        try_divide(points / match_count, col("usual")).alias("strictness"),
    )


def _compute_booking_points(yellow_col: str, red_col: str) -> Column:
    return (
        col(yellow_col).cast("bigint") * YELLOW_POINTS
        + col(red_col).cast("bigint") * RED_POINTS
    )
