"""Head-to-head records: results between two teams, regardless of venue.

Any result other than a home or away win counts as a draw. If a team is listed against itself, a
home win is credited to the home side and an away win to the away side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    lower,
    max_by,
    struct,
    when,
    xxhash64,
)

from matchframe.functions.numbers import ratio_or_zero
from matchframe.functions.results import (
    AWAY,
    HOME,
    has_both_teams,
    has_distinct_teams,
    alias_columns,
    team_pair,
)
from matchframe.operators.blocks import KeyBlocks, plan_blocks
from matchframe.operators.keyed import latest, lookup
from matchframe.schema import MATCH_ORDER
from matchframe.sources.workspace import materialize

RECENT_MEETINGS = 5
PAIR_KEY = ("team_a", "team_b")
H2H_COLUMNS = ("h2h_home_wins", "h2h_away_wins", "h2h_draws", "h2h_matches")
# Maximum number of fixtures whose pair hashes are broadcast, at eight bytes each.
MAX_FILTERING_FIXTURES = 1_000_000

_H2H_COUNT_COLUMNS = ("meetings", "wins_a", "wins_b")


def with_pair_key(matches: DataFrame) -> DataFrame:
    """Filter to matches with both team names and add the :data:`PAIR_KEY` columns."""
    return matches.filter(has_both_teams()).withColumns(team_pair())


def h2h_history(matches: DataFrame, meetings: int = RECENT_MEETINGS) -> DataFrame:
    """For each match with both team names, return the record of their last meetings on earlier dates."""
    paired_df = with_pair_key(matches)
    (blocks,) = plan_blocks(paired_df, matches.count(), PAIR_KEY)
    return with_h2h(paired_df, blocks, meetings).select("match_id", *H2H_COLUMNS)


def with_h2h(
    paired_df: DataFrame, blocks: KeyBlocks, meetings: int = RECENT_MEETINGS
) -> DataFrame:
    """Add :data:`H2H_COLUMNS` to the output of :func:`with_pair_key`, relative to the home team.

    A pair's matches on the same date share one record, and only the last ``meetings`` of them can
    affect later dates. Hot pairs are therefore counted over just those rows per date, and the daily
    counts are joined back to their matches.
    """
    if blocks.cuts is None:
        counts_df = _count_prior_meetings(_repartition_by_pair(paired_df), meetings)
    else:
        cold_df, hot_df = blocks.cold_and_hot(paired_df)
        daily_key = [*PAIR_KEY, "match_date"]
        daily_df = _count_prior_meetings(
            latest(hot_df, daily_key, meetings), meetings
        ).select(*daily_key, *_H2H_COUNT_COLUMNS)
        hot_counts_df = lookup(
            hot_df, materialize(daily_df.distinct(), "daily-records"), daily_key
        )
        counts_df = _count_prior_meetings(
            _repartition_by_pair(cold_df), meetings
        ).unionByName(hot_counts_df)
    return _with_home_perspective(HOME.team, counts_df)


def compute_recent_records(
    matches: DataFrame, meetings: int = RECENT_MEETINGS
) -> DataFrame:
    """Count each pair's latest meetings and each team's wins among them."""
    # Lead the sort key with a hash so names are compared only within a pair, not across all of a
    # team's pairs.
    hashed_df = _select_meetings(with_pair_key(matches)).withColumn(
        "_pair_hash", xxhash64(*PAIR_KEY)
    )
    key = ("_pair_hash", *PAIR_KEY)
    return (
        latest(hashed_df, key, meetings)
        .groupBy(*key)
        .agg(*alias_columns(_h2h_aggregates()))
        .drop("_pair_hash")
    )


def prefilter_requested_meetings(matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return a superset of the meetings of the pairs in ``fixtures``, matched case-insensitively.

    If there are few enough fixtures, they are broadcast as a filter to avoid shuffling the full
    history. Otherwise ``matches`` is returned unfiltered.
    """
    if fixtures.count() > MAX_FILTERING_FIXTURES:
        return matches
    team_names = [lower(side.team) for side in (HOME, AWAY)]
    pair_hash = xxhash64(least(*team_names), greatest(*team_names))
    requested_df = broadcast(fixtures.select(pair_hash.alias("_requested")))
    return matches.join(requested_df, pair_hash == col("_requested"), "left_semi")


def with_recent_record(
    fixtures: DataFrame,
    records_df: DataFrame | None,
    home_column: str = HOME.team,
    away_column: str = AWAY.team,
) -> DataFrame:
    """Add :data:`H2H_COLUMNS` from :func:`compute_recent_records`, or 0 where there is no record."""
    if records_df is None:
        return fixtures.withColumns({name: lit(0.0) for name in H2H_COLUMNS})
    teams_not_null = col(home_column).isNotNull() & col(away_column).isNotNull()
    pair_key = {
        name: when(teams_not_null, team)
        for name, team in team_pair(home_column, away_column).items()
    }
    return _with_home_perspective(
        home_column, lookup(fixtures.withColumns(pair_key), records_df, PAIR_KEY)
    )


def pair_records(matches: DataFrame) -> DataFrame:
    """Return the all-time record of every pair of distinct teams that have played each other."""
    return (
        _select_meetings(with_pair_key(matches.filter(has_distinct_teams())))
        .groupBy(*PAIR_KEY)
        .agg(
            *alias_columns(_h2h_aggregates_with_draws()),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )


def current_records(
    matches: DataFrame,
    earlier: DataFrame | None = None,
    meetings: int = RECENT_MEETINGS,
) -> DataFrame:
    """Return the record of every pair of distinct teams over its latest meetings.

    The ``recent`` column stores those meetings. For an incremental update, pass the previous result
    as ``earlier`` along with new matches of any date. Only rows for the affected pairs are returned.
    """
    candidates_df = _select_meetings(
        with_pair_key(matches.filter(has_distinct_teams()))
    )
    if earlier is not None:
        affected_pairs_df = candidates_df.select(*PAIR_KEY).distinct()
        prior_state_df = earlier.join(affected_pairs_df, list(PAIR_KEY), "left_semi")
        candidates_df = candidates_df.unionByName(
            prior_state_df.select(*PAIR_KEY, inline("recent"))
        )
    return (
        latest(candidates_df, PAIR_KEY, meetings)
        .groupBy(*PAIR_KEY)
        .agg(
            *[
                count.cast("int").alias(name)
                for name, count in _h2h_aggregates_with_draws().items()
            ],
            max_by("match_id", struct(*MATCH_ORDER)).alias("last_match_id"),
            F.max("match_date").alias("last_date"),
            collect_list(struct(*MATCH_ORDER, "a_won", "b_won")).alias("recent"),
        )
    )


def _winner_flags() -> dict[str, Column]:
    is_team_a_home = col(HOME.team) == col("team_a")
    return {
        "a_won": when(is_team_a_home, HOME.won()).otherwise(AWAY.won()),
        "b_won": when(is_team_a_home, AWAY.won()).otherwise(HOME.won()),
    }


def _select_meetings(paired_df: DataFrame) -> DataFrame:
    return paired_df.select(*PAIR_KEY, *MATCH_ORDER, *alias_columns(_winner_flags()))


def _h2h_aggregates() -> dict[str, Column]:
    return {
        "meetings": F.count("*"),
        "wins_a": count_if("a_won"),
        "wins_b": count_if("b_won"),
    }


def _h2h_aggregates_with_draws() -> dict[str, Column]:
    return {**_h2h_aggregates(), "draws": count_if(~col("a_won") & ~col("b_won"))}


def _repartition_by_pair(paired_df: DataFrame) -> DataFrame:
    """Repartition by pair, recomputing the key afterwards to avoid shuffling the names twice."""
    return (
        paired_df.drop(*PAIR_KEY)
        .repartition(*team_pair().values())
        .withColumns(team_pair())
    )


def _count_prior_meetings(paired_df: DataFrame, meetings: int) -> DataFrame:
    """Count each pair's last meetings and wins on earlier dates.

    Only the first match of a date is preceded solely by earlier dates, so its counts are
    forward-filled to the other matches on that date.
    """
    window = Window.partitionBy(*PAIR_KEY).orderBy(*MATCH_ORDER)
    trailing_window = window.rowsBetween(-meetings, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_first_of_day = ~lag("match_date").over(window).eqNullSafe(col("match_date"))
    return (
        paired_df.withColumns(_winner_flags())
        .withColumns(
            {
                name: when(is_first_of_day, agg.over(trailing_window))
                for name, agg in _h2h_aggregates().items()
            }
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(cumulative_window)
                for name in _H2H_COUNT_COLUMNS
            }
        )
        .drop("a_won", "b_won")
    )


def _with_home_perspective(home_column: str, counts_df: DataFrame) -> DataFrame:
    is_team_a_home = col(home_column) == col("team_a")
    meetings, wins_a, wins_b = map(col, _H2H_COUNT_COLUMNS)
    return counts_df.withColumns(
        {
            "h2h_home_wins": ratio_or_zero(
                when(is_team_a_home, wins_a).otherwise(wins_b), meetings
            ),
            "h2h_away_wins": ratio_or_zero(
                when(is_team_a_home, wins_b).otherwise(wins_a), meetings
            ),
            "h2h_draws": ratio_or_zero(meetings - wins_a - wins_b, meetings),
            "h2h_matches": coalesce(meetings.cast("double"), lit(0.0)),
        }
    ).drop(*PAIR_KEY, *_H2H_COUNT_COLUMNS)
