"""Team-level aggregations: standings, home advantage and match statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from matchframe.functions.results import (
    AWAY,
    HOME,
    SIDES,
    Side,
    has_both_teams,
    has_result,
    explode_sides,
    season_year,
)
from matchframe.operators.keyed import lookup
from matchframe.operators.reports import MIN_GAMES, home_adv
from matchframe.schema import FILE_KEY, LEAGUE_YEAR_KEY
from matchframe.sources.workspace import materialize

# Maps each statistic to its (home, away) source columns.
STATISTICS = {
    "shots": ("home_shots", "away_shots"),
    "on_target": ("hst", "ast"),
    "corners": ("hc", "ac"),
    "fouls": ("hf", "af"),
    "yellow": ("hy", "ay"),
    "red": ("hr", "ar"),
}


def season_standings(matches: DataFrame) -> DataFrame:
    """Compute the final standings for each season file.

    Teams are ranked by points, goal difference and goals scored. Ties on all three share a rank.
    """
    completed_matches = matches.filter(has_both_teams() & has_result()).filter(
        col("fthg").isNotNull() & col("ftag").isNotNull()
    )

    def outcome_columns(side: Side) -> dict[str, Column]:
        return {
            "won": side.won(),
            "lost": side.lost(),
            "goals_for": col(side.goals_for),
            "goals_against": col(side.goals_against),
            "points": side.report_points(),
        }

    standings = materialize(
        completed_matches.select(*FILE_KEY, explode_sides(outcome_columns))
        .groupBy(*FILE_KEY, "team")
        .agg(
            count("*").alias("played"),
            count_if("won").alias("won"),
            count_if(~col("won") & ~col("lost")).alias("drawn"),
            count_if("lost").alias("lost"),
            *[
                F.sum(name).alias(name)
                for name in ("goals_for", "goals_against", "points")
            ],
        ),
        "standings",
    )
    # Rank distinct totals instead of teams to keep window partitions small at any file size.
    rank_key = [*FILE_KEY, "points", "goals_for", "goals_against"]
    goal_difference = col("goals_for") - col("goals_against")
    preceding_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy(desc("points"), goal_difference.desc(), desc("goals_for"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranking = (1 + coalesce(F.sum("count").over(preceding_window), lit(0))).cast("int")
    ranks = (
        standings.groupBy(*rank_key).count().select(*rank_key, ranking.alias("ranking"))
    )
    return lookup(standings, ranks, rank_key)


def team_home_advantage(matches: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute average home points minus average away points for each team and for its league."""
    by_side = {side: when(col("venue") == side.venue, col("points")) for side in SIDES}
    home_played = col(HOME.column("played"))
    away_played = col(AWAY.column("played"))
    team_advantage = (
        matches.select(
            "league_name", explode_sides(lambda side: {"points": side.report_points()})
        )
        .filter(col("team").isNotNull())
        .groupBy("league_name", "team")
        .agg(
            *[
                count(points).alias(side.column("played"))
                for side, points in by_side.items()
            ],
            *[
                avg(points).alias(f"avg_{side.venue}_points")
                for side, points in by_side.items()
            ],
        )
        .filter(
            (home_played + away_played >= min_games)
            & (home_played > 0)
            & (away_played > 0)
        )
        .withColumn(
            "home_advantage_points", col("avg_home_points") - col("avg_away_points")
        )
    )
    league_advantage = home_adv(matches).select(
        "league_name", col("home_advantage_points").alias("league_advantage_points")
    )
    return lookup(team_advantage, league_advantage, ["league_name"])


def team_statistics(matches: DataFrame) -> DataFrame:
    """Compute mean match statistics and goals per shot on target by league, year and team."""

    def stat_columns(side: Side) -> dict[str, Column]:
        columns = {
            name: col(pair[SIDES.index(side)]) for name, pair in STATISTICS.items()
        }
        return {**columns, "goals": col(side.goals_for)}

    goals = col("goals")
    on_target = col("on_target")
    conversion_rate = try_divide(
        F.sum(when(on_target.isNotNull(), goals)),
        F.sum(when(goals.isNotNull(), on_target)),
    )
    return (
        matches.select("league_name", season_year(), explode_sides(stat_columns))
        .filter(col("team").isNotNull())
        .groupBy(*LEAGUE_YEAR_KEY, "team")
        .agg(
            count("*").alias("played"),
            *[avg(name).alias(f"avg_{name}") for name in STATISTICS],
            conversion_rate.alias("goals_per_on_target"),
        )
    )
