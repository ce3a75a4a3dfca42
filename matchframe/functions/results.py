"""Column expressions for match results from the home and away perspectives."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    year,
)

HOME_WIN, DRAW, AWAY_WIN = "H", "D", "A"
RESULTS = (HOME_WIN, DRAW, AWAY_WIN)
WIN_POINTS, DRAW_POINTS = 3, 1


@dataclass(frozen=True)
class Side:
    """Column names and result codes of a match from the home or away team's perspective."""

    venue: str
    team: str
    opponent: str
    goals_for: str
    goals_against: str
    on_target_for: str
    on_target_against: str
    winning_result: str
    losing_result: str

    def column(self, metric: str) -> str:
        """Return this side's column name for a metric, such as ``home_avg_gf``."""
        return f"{self.venue}_{metric}"

    def won(self) -> Column:
        """Return whether the side won; false for an unknown result."""
        return expr(f"ftr <=> '{self.winning_result}'")

    def lost(self) -> Column:
        """Return whether the side lost; false for an unknown result."""
        return expr(f"ftr <=> '{self.losing_result}'")

    def score(self) -> Column:
        """Return 1 for a win, 0.5 for a draw and 0 otherwise."""
        return when(self.won(), 1.0).when(is_draw(), 0.5).otherwise(0.0)

    def form_points(self) -> Column:
        """Return points earned, or null for an unknown result so it does not lower team form."""
        return (
            when(self.won(), WIN_POINTS)
            .when(is_draw(), DRAW_POINTS)
            .when(self.lost(), 0)
        )

    def report_points(self) -> Column:
        """Return points earned, or 0 for an unknown result so that every match is counted."""
        return coalesce(self.form_points(), lit(0))


HOME = Side(
    "home", "home_team", "away_team", "fthg", "ftag", "hst", "ast", HOME_WIN, AWAY_WIN
)
AWAY = Side(
    "away", "away_team", "home_team", "ftag", "fthg", "ast", "hst", AWAY_WIN, HOME_WIN
)
SIDES = (HOME, AWAY)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key."""
    return [column.alias(name) for name, column in columns.items()]


def explode_sides(
    columns_fn: Callable[[Side], Mapping[str, Column]] = lambda side: {},
) -> Column:
    """Explode a match into one row per side, with ``venue``, ``team`` and ``columns_fn(side)``."""
    structs = [
        struct(
            *alias_columns(
                {"venue": lit(side.venue), "team": col(side.team), **columns_fn(side)}
            )
        )
        for side in SIDES
    ]
    return inline(array(*structs))


def is_draw() -> Column:
    """Return whether the match was drawn; false for an unknown result."""
    return expr(f"ftr <=> '{DRAW}'")


def has_result() -> Column:
    """Return whether the result is exactly H, D or A."""
    return col("ftr").isin(*RESULTS)


def is_decisive() -> Column:
    """Return whether the result is exactly H or A."""
    return col("ftr").isin(HOME_WIN, AWAY_WIN)


def has_both_teams() -> Column:
    """Return whether both team names are non-null, even if they are equal."""
    return expr("home_team is not null and away_team is not null")


def has_distinct_teams() -> Column:
    """Return whether the team names differ; null if either is null."""
    return col("home_team") != col("away_team")


def team_pair(
    home_col: str = HOME.team, away_col: str = AWAY.team
) -> dict[str, Column]:
    """Return the two teams in code point order, giving a key that is independent of venue."""
    return {"team_a": least(home_col, away_col), "team_b": greatest(home_col, away_col)}


def result_from_score(home_goals: Column, away_goals: Column) -> Column:
    """Derive the result code from the score; null if either goal count is null."""
    return (
        when(home_goals > away_goals, HOME_WIN)
        .when(home_goals == away_goals, DRAW)
        .when(home_goals < away_goals, AWAY_WIN)
    )


def sum_both_sides(home_col: str, away_col: str) -> Column:
    """Add the home and away counts as bigint to avoid overflow."""
    return col(home_col).cast("bigint") + col(away_col)


def total_goals() -> Column:
    """Return the total full-time goals; null if either side's count is null."""
    return sum_both_sides("fthg", "ftag")


def season_year() -> Column:
    """Return the calendar year of the match, which the reports use as the season."""
    return year("match_date").cast("bigint").alias("season_year")
