"""Winning, unbeaten and losing streaks.

A team's home and away matches form one sequence. Each block of that sequence is aggregated to its
opening, closing and longest streak of each type. The block summaries of a skewed team key are then
merged in order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    lit,
    max_by,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from matchframe.functions.results import (
    has_result,
    has_distinct_teams,
    alias_columns,
    explode_sides,
)
from matchframe.operators.blocks import BLOCK_COLUMN, plan_blocks
from matchframe.schema import MATCH_ORDER

# Maps each streak type to the SQL condition under which a match extends it.
STREAK_TYPES = {"wins": "won", "unbeaten": "not lost", "losses": "lost"}

# Rank by length, then by earliest start; any two dates are fewer than 2**22 days apart.
_STREAK_RANK_SQL = "shiftleft(length, 22) - unix_date(start)"


def team_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest streaks, longest win streak start date and current win streak."""
    results = matches.filter(has_distinct_teams() & has_result()).select(
        *MATCH_ORDER,
        explode_sides(lambda side: {"won": side.won(), "lost": side.lost()}),
    )
    (block_plan,) = plan_blocks(results, matches.count(), ["team"])
    # Every match belongs to exactly one unbeaten or losing streak.
    played = F.sum(when(col("kind") != "wins", col("length")))
    summaries = (
        _streaks_per_block(block_plan.numbered(results))
        .groupBy("team", BLOCK_COLUMN)
        .agg(
            played.alias("played"),
            *[_summarize_block(kind, played).alias(kind) for kind in STREAK_TYPES],
        )
    )
    if block_plan.cuts is not None:
        merge_exprs = [
            _merge_block_summaries(kind).alias(kind) for kind in STREAK_TYPES
        ]
        summaries = summaries.groupBy("team").agg(
            F.sum("played").alias("played"), *merge_exprs
        )
    return summaries.select(
        "team",
        "played",
        *[
            col(f"{kind}.longest.length").alias(f"longest_{kind}")
            for kind in STREAK_TYPES
        ],
        col("wins.longest.start").alias("longest_wins_start"),
        col("wins.closing.length").alias("current_wins"),
    )


def _streaks_per_block(results: DataFrame) -> DataFrame:
    """Find the streaks in each block using gaps and islands.

    Each streak is identified by ``breaks``, the running count of matches that break its type.
    """
    running_window = (
        Window.partitionBy("team", BLOCK_COLUMN)
        .orderBy(*MATCH_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    streak_ids = [
        when(extends_streak, count_if(~extends_streak).over(running_window))
        for extends_streak in map(expr, STREAK_TYPES.values())
    ]
    return (
        results.select(
            "team", BLOCK_COLUMN, "match_date", array(*streak_ids).alias("runs")
        )
        .select("*", posexplode_outer("runs").alias("kind", "breaks"))
        .filter(col("breaks").isNotNull())
        .groupBy("team", BLOCK_COLUMN, "kind", "breaks")
        .agg(count("*").alias("length"), F.min("match_date").alias("start"))
        .withColumn("kind", lit(list(STREAK_TYPES))[col("kind")])
    )


def _summarize_block(kind: str, played: Column) -> Column:
    """Aggregate a block's opening, closing and longest streak of one type; ties go to the earliest."""

    def filter_by_kind(sql_expr: str) -> Column:
        return expr(f"if(kind = '{kind}', {sql_expr}, null)")

    def select_top_streak(rank_sql: str, condition: Column) -> Column:
        length, start = (
            when(condition, max_by(c, filter_by_kind(rank_sql)))
            for c in ("length", "start")
        )
        return _streak_struct(coalesce(length, lit(0)), start)

    break_count = played - coalesce(F.sum(filter_by_kind("length")), lit(0))
    summary = {
        "opening": select_top_streak("-breaks", F.min(filter_by_kind("breaks")) == 0),
        "closing": select_top_streak(
            "breaks", F.max(filter_by_kind("breaks")) == break_count
        ),
        "longest": select_top_streak(_STREAK_RANK_SQL, lit(True)),
        "is_unbroken": break_count == 0,
    }
    return struct(*alias_columns(summary))


def _merge_block_summaries(kind: str) -> Column:
    """Aggregate a team's block summaries, in order, into its closing and longest streak."""

    def pick_longer(earlier: Column, later: Column) -> Column:
        return when(later["length"] > earlier["length"], later).otherwise(earlier)

    def merge_block(acc: Column, block: Column) -> Column:
        left, right = acc["closing"], block["opening"]
        merged = _streak_struct(
            left["length"] + right["length"], least(left["start"], right["start"])
        )
        return struct(
            when(block["is_unbroken"], merged)
            .otherwise(block["closing"])
            .alias("closing"),
            pick_longer(pick_longer(acc["longest"], merged), block["longest"]).alias(
                "longest"
            ),
        )

    empty_streak = _streak_struct(lit(0).cast("bigint"), lit(None).cast("date"))
    sorted_blocks = sort_array(collect_list(struct(BLOCK_COLUMN, kind)))[kind]
    return aggregate(
        sorted_blocks,
        struct(empty_streak.alias("closing"), empty_streak.alias("longest")),
        merge_block,
    )


def _streak_struct(length: Column, start: Column) -> Column:
    return struct(length.alias("length"), start.alias("start"))
