"""Team form: rolling averages over a team's recent matches at one venue.

Home form uses only home matches and away form only away matches. Teams are keyed by name alone, so
form carries across seasons and leagues. A match with a null value counts towards the window size
but is excluded from the average.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from matchframe.functions.numbers import packed_sum_count, unpack_mean
from matchframe.functions.results import (
    SIDES,
    Side,
    has_both_teams,
    has_result,
    alias_columns,
    explode_sides,
)
from matchframe.operators.blocks import KeyBlocks, plan_blocks
from matchframe.operators.keyed import latest
from matchframe.schema import MATCH_ORDER


class WindowConfig(NamedTuple):
    """A rolling window's size in matches and the minimum number of non-null values it requires."""

    matches: int
    min_values: int


class RollingAverage(NamedTuple):
    """A form measure: the :func:`match_form_values` entry to average and the window to use."""

    value: str
    span: WindowConfig


SHORT_WINDOW = WindowConfig(matches=5, min_values=3)
LONG_WINDOW = WindowConfig(matches=10, min_values=5)

SHORT_FORM = {
    "avg_gf": RollingAverage("goals_for", SHORT_WINDOW),
    "avg_ga": RollingAverage("goals_against", SHORT_WINDOW),
    "avg_pts": RollingAverage("points", SHORT_WINDOW),
    "win_rate": RollingAverage("win", SHORT_WINDOW),
}
LONG_FORM = {
    "avg_gf_long": RollingAverage("goals_for", LONG_WINDOW),
    "avg_pts_long": RollingAverage("points", LONG_WINDOW),
}
SHOTS_FORM = {
    "avg_sot_for": RollingAverage("on_target_for", SHORT_WINDOW),
    "avg_sot_against": RollingAverage("on_target_against", SHORT_WINDOW),
}
FORM_MEASURES = (*SHORT_FORM, *LONG_FORM, "momentum")
FORM_KEY = ("team", "venue")


def has_shots(matches: DataFrame) -> bool:
    """Return whether the table has shots-on-target columns for both sides."""
    return all(side.on_target_for in matches.columns for side in SIDES)


def side_column_names(measures: Sequence[str]) -> list[str]:
    """Return the home column names for ``measures``, followed by the away column names."""
    return [side.column(measure) for side in SIDES for measure in measures]


def match_form_values(side: Side) -> dict[str, Column]:
    """Return the per-match values that a side's form is averaged from."""
    return {
        "goals_for": col(side.goals_for),
        "goals_against": col(side.goals_against),
        "points": side.form_points(),
        "win": when(has_result(), side.won().cast("int")),
        "on_target_for": col(side.on_target_for),
        "on_target_against": col(side.on_target_against),
    }


def with_form(matches: DataFrame) -> DataFrame:
    """Filter to matches with both team names and add each side's pre-match form.

    Form uses preceding rows only, ordered by ``match_date`` and ``match_id``. Shots-on-target
    averages are added if the table has the source columns.
    """
    df = matches.filter(has_both_teams())
    plans = plan_blocks(df, matches.count(), *[[side.team] for side in SIDES])
    for side, blocks in zip(SIDES, plans, strict=True):
        df = with_side_form(df, side, blocks)
    return df


def with_side_form(matches: DataFrame, side: Side, blocks: KeyBlocks) -> DataFrame:
    """Add one side's form columns, in a single shuffle by that side's team."""
    measures = SHORT_FORM | LONG_FORM | (SHOTS_FORM if has_shots(matches) else {})
    averages = {side.column(name): average for name, average in measures.items()}
    sum_counts = {
        name: packed_sum_count(value) for name, value in match_form_values(side).items()
    }

    def build_rolling_sum_counts(window: WindowSpec) -> dict[str, Column]:
        return {
            name: sum_counts[value].over(window.rowsBetween(-span.matches, -1))
            for name, (value, span) in averages.items()
        }

    means = {
        name: unpack_mean(name, span.min_values) for name, (_, span) in averages.items()
    }
    momentum = means[side.column("avg_pts")] - means[side.column("avg_pts_long")]
    return blocks.trailing(
        matches, LONG_WINDOW.matches, build_rolling_sum_counts
    ).withColumns({**means, side.column("momentum"): momentum})


def current_form(matches: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Return each team's form at each venue after its latest match.

    The ``recent`` column stores the last ten matches used for the averages. For an incremental
    update, pass the previous result as ``earlier`` along with new matches of any date. Only rows
    for the affected teams are returned.
    """
    averages = SHORT_FORM | LONG_FORM
    required_names = list(dict.fromkeys(average.value for average in averages.values()))

    def get_required_values(side: Side) -> dict[str, Column]:
        return {
            name: value
            for name, value in match_form_values(side).items()
            if name in required_names
        }

    appearances_df = matches.filter(has_both_teams()).select(
        *MATCH_ORDER, explode_sides(get_required_values)
    )
    match_struct = struct(*MATCH_ORDER, *required_names)
    counts_df = appearances_df.groupBy(*FORM_KEY).agg(count("*").alias("played"))
    state_df = (
        latest(appearances_df, FORM_KEY, LONG_WINDOW.matches)
        .groupBy(*FORM_KEY)
        .agg(collect_list(match_struct).alias("recent"))
        .join(counts_df, list(FORM_KEY))
    )
    if earlier is not None:
        prior_state_df = earlier.join(counts_df, list(FORM_KEY), "left_semi").select(
            *state_df.columns
        )
        state_df = (
            state_df.unionByName(prior_state_df)
            .groupBy(*FORM_KEY)
            .agg(
                F.sum("played").alias("played"),
                flatten(collect_list("recent")).alias("recent"),
            )
        )
    latest_matches = F.slice(sort_array("recent", asc=False), 1, LONG_WINDOW.matches)
    return (
        state_df.withColumn("recent", latest_matches)
        .select(
            *FORM_KEY,
            "played",
            col("recent")[0]["match_date"].alias("last_date"),
            *alias_columns(
                {name: _rolling_mean(average) for name, average in averages.items()}
            ),
            "recent",
        )
        .withColumn("momentum", col("avg_pts") - col("avg_pts_long"))
    )


def _rolling_mean(average: RollingAverage) -> Column:
    values = array_compact(
        F.slice(col("recent")[average.value], 1, average.span.matches)
    )
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return when(size(values) >= average.span.min_values, total / size(values))
