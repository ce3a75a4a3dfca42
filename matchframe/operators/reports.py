"""League reports: match counts, results, goals, win rates and home advantage.

Input rows are not deduplicated. Names and results are compared exactly, and null forms its own
group. Each report uses partial aggregation before the shuffle, so skew towards one league or team
adds no cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    trunc,
    when,
)

from matchframe.functions.numbers import rounded_percentage
from matchframe.functions.results import (
    AWAY,
    HOME,
    WIN_POINTS,
    is_draw,
    alias_columns,
    explode_sides,
    season_year,
    total_goals,
)

MIN_GAMES = 30
TOP_TEAMS = 50

_ROW_COUNT_COLUMN = "_copies"


def preaggregate_matches(matches: DataFrame) -> DataFrame:
    """Pre-aggregate matches into row counts by league, year, score and result.

    :func:`total_matches`, :func:`ftr_dist`, :func:`avg_goals` and :func:`home_adv` return the same
    results on this small table as on the original matches, so one scan can serve all four.
    """
    year = trunc("match_date", "year").alias("match_date")
    grouped = matches.groupBy("league_name", year, "fthg", "ftag", "ftr")
    return grouped.agg(count("*").alias(_ROW_COUNT_COLUMN))


def total_matches(matches: DataFrame) -> DataFrame:
    """Count matches per league and calendar year."""
    match_count = F.sum(_row_weight(matches)).alias("matches")
    return matches.groupBy("league_name", season_year()).agg(match_count)


def ftr_dist(matches: DataFrame) -> DataFrame:
    """Compute the count and percentage of each full-time result per league."""
    counts = matches.groupBy("league_name", "ftr").agg(
        F.sum(_row_weight(matches)).alias("cnt")
    )
    league_total = F.sum("cnt").over(Window.partitionBy("league_name"))
    return counts.withColumn("pct", rounded_percentage(col("cnt"), league_total))


def avg_goals(matches: DataFrame) -> DataFrame:
    """Average home, away and total goals per league and calendar year, ignoring null scores."""
    return matches.groupBy("league_name", season_year()).agg(
        *_goal_averages(_row_weight(matches))
    )


def home_adv(matches: DataFrame) -> DataFrame:
    """Compute each league's mean home points, mean away points and their difference."""
    weight = _row_weight(matches)
    home_points = HOME.report_points()
    away_points = AWAY.report_points()
    return matches.groupBy("league_name").agg(
        _weighted_mean(home_points, weight).alias("avg_home_points_per_match"),
        _weighted_mean(away_points, weight).alias("avg_away_points_per_match"),
        _weighted_mean(home_points - away_points, weight).alias(
            "home_advantage_points"
        ),
    )


def team_results(matches: DataFrame) -> DataFrame:
    """Explode each match into a home row and an away row, each with a win flag and points."""
    return matches.select(
        "match_id",
        "league_name",
        explode_sides(
            lambda side: {
                "played": lit(1),
                "win": side.won().cast("int"),
                "report_points": side.report_points(),
                "form_points": side.form_points(),
            }
        ),
    ).select(
        "match_id",
        "venue",
        "league_name",
        "team",
        "played",
        "win",
        "report_points",
        "form_points",
    )


def win_counts(matches: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count wins and games per league and team; a ``weight`` of -1 retracts a match."""
    row_weight = lit(1) if weight is None else weight
    appearances = matches.select(
        "league_name",
        row_weight.alias("played"),
        explode_sides(lambda side: {"wins": when(side.won(), row_weight).otherwise(0)}),
    )
    return sum_win_counts(appearances)


def sum_win_counts(counts: DataFrame) -> DataFrame:
    """Sum ``wins`` and ``played`` per league and team."""
    return counts.groupBy("league_name", "team").agg(
        F.sum("wins").alias("wins"), F.sum("played").alias("played")
    )


def with_win_rate(counts: DataFrame, min_games: int) -> DataFrame:
    """Filter :func:`win_counts` to teams with at least ``min_games`` and add the win percentage."""
    return counts.filter(col("played") >= min_games).withColumn(
        "win_rate_pct", rounded_percentage(col("wins"), col("played"))
    )


def team_win_rates(matches: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Return wins, games and win percentage for teams with at least ``min_games`` in a league."""
    return with_win_rate(win_counts(matches), min_games)


def best_first() -> list[Column]:
    """Return the sort order of the win rate ranking; names break ties deterministically."""
    return [
        desc("win_rate_pct"),
        desc("wins"),
        asc_nulls_last("league_name"),
        asc_nulls_last("team"),
    ]


def top_winrate(
    matches: DataFrame, top_n: int = TOP_TEAMS, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return the ``top_n`` teams by win percentage across all leagues, ranked from 1."""
    top_teams = team_win_rates(matches, min_games).orderBy(*best_first()).limit(top_n)
    return top_teams.withColumn(
        "ranking", row_number().over(Window.orderBy(*best_first()))
    )


def ftr_pivot(matches: DataFrame) -> DataFrame:
    """Pivot each league's results into home win, draw and away win percentage columns."""
    outcomes = {
        "home_win_pct": HOME.won(),
        "draw_pct": is_draw(),
        "away_win_pct": AWAY.won(),
    }
    percentages = {
        name: rounded_percentage(count_if(condition), count("*"))
        for name, condition in outcomes.items()
    }
    return matches.groupBy("league_name").agg(*alias_columns(percentages))


def yearly_report(matches: DataFrame) -> DataFrame:
    """Aggregate match counts, results and goal averages per league and calendar year.

    Accepts a batch or streaming DataFrame.
    """
    return matches.groupBy("league_name", season_year()).agg(
        count("*").alias("matches"),
        count_if(HOME.won()).alias("home_wins"),
        count_if(is_draw()).alias("draws"),
        count_if(AWAY.won()).alias("away_wins"),
        *_goal_averages(lit(1).cast("bigint")),
    )


def home_advantage_points() -> Column:
    """Compute home minus away points per match from result counts; points for draws cancel out."""
    return WIN_POINTS * (col("home_wins") - col("away_wins")) / col("matches")


def _row_weight(matches: DataFrame) -> Column:
    return (
        col(_ROW_COUNT_COLUMN)
        if _ROW_COUNT_COLUMN in matches.columns
        else lit(1).cast("bigint")
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(when(value.isNotNull(), weight))


def _goal_averages(weight: Column) -> list[Column]:
    return [
        _weighted_mean(col("fthg"), weight).alias("avg_home_goals"),
        _weighted_mean(col("ftag"), weight).alias("avg_away_goals"),
        _weighted_mean(total_goals(), weight).alias("avg_total_goals"),
    ]
