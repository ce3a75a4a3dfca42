"""Labelled data points for the five charts, each derived from one league report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, lit, when

from matchframe.functions.numbers import format_fixed_point, season_label
from matchframe.functions.results import AWAY_WIN, DRAW, HOME_WIN
from matchframe.operators.reports import best_first

CHART_SCHEMA = (
    "league_name string, series string, item string, value double, label string"
)
TOP_CHART_TEAMS = 10

# The series name of each full-time result.
RESULT_NAMES = {HOME_WIN: "Home Win", DRAW: "Draw", AWAY_WIN: "Away Win"}


def ftr_distribution(ftr_dist: DataFrame) -> DataFrame:
    """Return three bars per league: the percentage of home wins, draws and away wins."""
    pct_aggregates = [
        F.max(when(col("ftr") == result, col("pct")).otherwise(0.0)).alias(name)
        for result, name in RESULT_NAMES.items()
    ]
    pivoted_df = ftr_dist.groupBy("league_name").agg(*pct_aggregates)
    bars_df = pivoted_df.unpivot("league_name", None, "series", "pct")
    pct = col("pct")
    return _select_chart_points(
        bars_df,
        series=col("series"),
        value=pct,
        label=when(pct > 0, _format_percent(pct)),
    )


def avg_goals_trend(avg_goals: DataFrame) -> DataFrame:
    """Return one line per league: mean total goals by year."""
    year = col("season_year")
    return _select_chart_points(
        avg_goals, item=year, value=col("avg_total_goals"), label=season_label(year)
    )


def avg_goals_home_away(avg_goals: DataFrame) -> DataFrame:
    """Return two lines per league: mean home goals and mean away goals by year."""
    side_columns = [
        col("avg_home_goals").alias("Home"),
        col("avg_away_goals").alias("Away"),
    ]
    lines_df = avg_goals.unpivot(
        ["league_name", "season_year"], side_columns, "side", "goals"
    )
    series = format_string("%s (%s)", "league_name", "side")
    year = col("season_year")
    return _select_chart_points(
        lines_df, series=series, item=year, value=col("goals"), label=season_label(year)
    )


def home_advantage(home_adv: DataFrame) -> DataFrame:
    """Return one bar per league: its home advantage in points per match."""
    points = col("home_advantage_points")
    label = concat("league_name", lit(" "), format_fixed_point(points, 3))
    return _select_chart_points(home_adv, value=points, label=label)


def top_winrate_top10(
    top_winrate: DataFrame, teams: int = TOP_CHART_TEAMS
) -> DataFrame:
    """Return one bar per top-ranked team: its win percentage."""
    top_teams_df = top_winrate.orderBy(*best_first()).limit(teams)
    pct = col("win_rate_pct")
    label = concat("team", lit(" "), _format_percent(pct))
    return _select_chart_points(top_teams_df, item=col("team"), value=pct, label=label)


def _format_percent(value: Column) -> Column:
    return concat(format_fixed_point(value, 1), lit("%"))


def _select_chart_points(
    df: DataFrame,
    value: Column,
    label: Column,
    series: Column | None = None,
    item: Column | None = None,
) -> DataFrame:
    return df.select(
        "league_name",
        (col("league_name") if series is None else series).alias("series"),
        (lit(None) if item is None else item).cast("string").alias("item"),
        value.alias("value"),
        label.alias("label"),
    )
