"""Model features: form, momentum, head-to-head and their home-minus-away differences."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from matchframe.functions.results import AWAY, HOME, SIDES, explode_sides
from matchframe.operators.blocks import plan_blocks
from matchframe.operators.form import (
    FORM_KEY,
    FORM_MEASURES,
    SHOTS_FORM,
    has_shots,
    side_column_names,
    with_side_form,
)
from matchframe.operators.head_to_head import (
    H2H_COLUMNS,
    PAIR_KEY,
    with_h2h,
    with_pair_key,
)
from matchframe.operators.keyed import last_per_key
from matchframe.schema import MATCH_ORDER
from matchframe.sources.workspace import materialize

# Maps each difference feature to the form measure it is computed from (home minus away).
FORM_DIFFERENCES = {
    "diff_avg_gf": "avg_gf",
    "diff_avg_ga": "avg_ga",
    "diff_avg_pts": "avg_pts",
    "diff_win_rate": "win_rate",
    "diff_momentum": "momentum",
}
SHOTS_DIFFERENCES = {
    "diff_sot_for": "avg_sot_for",
    "diff_sot_against": "avg_sot_against",
}

BASE_FEATURES = (
    *side_column_names(FORM_MEASURES),
    *FORM_DIFFERENCES,
    *H2H_COLUMNS,
    "diff_h2h",
)
ALL_FEATURES = (*BASE_FEATURES, *SHOTS_DIFFERENCES)

# Non-feature columns included in a published feature table.
MATCH_FACTS = ("match_id", "match_date", "league_name", "ftr")
# Maximum number of (team, venue, latest date) hashes to broadcast, at eight bytes each.
MAX_FILTERING_DAYS = 1_000_000


@dataclass(frozen=True)
class FeatureTable:
    """Matches with all their features, and the feature names in model input order."""

    rows: DataFrame
    names: tuple[str, ...]

    def published(self) -> DataFrame:
        """Select only :data:`MATCH_FACTS` and the feature columns."""
        return self.rows.select(*MATCH_FACTS, *self.names)


def build_features(matches: DataFrame) -> FeatureTable:
    """Compute the features of every match with enough history, from earlier matches only.

    There are 26 features, or 24 for a table without shots on target. Matches with a missing feature
    are excluded from the output but still count as history. The rows are shuffled three times: by
    team pair, home team and away team.
    """
    shots = has_shots(matches)
    paired_df = with_pair_key(matches)
    pair_blocks, home_blocks, away_blocks = plan_blocks(
        paired_df, matches.count(), PAIR_KEY, [HOME.team], [AWAY.team]
    )
    features_df = (
        with_h2h(paired_df, pair_blocks)
        .transform(with_side_form, HOME, home_blocks)
        .transform(with_side_form, AWAY, away_blocks)
        .transform(_filter_complete_form)
        .withColumns(difference_features(shots))
    )
    return FeatureTable(features_df, ALL_FEATURES if shots else BASE_FEATURES)


def difference_features(shots: bool) -> dict[str, Column]:
    """Return the home-minus-away expressions over both sides' form and head-to-head columns."""
    measures = FORM_DIFFERENCES | (SHOTS_DIFFERENCES if shots else {})
    columns = {
        name: expr(f"{HOME.column(measure)} - {AWAY.column(measure)}")
        for name, measure in measures.items()
    }
    return {**columns, "diff_h2h": expr("h2h_home_wins - h2h_away_wins")}


def build_team_snapshots(form_rows: DataFrame) -> DataFrame:
    """Return the pre-match form per team and venue, from its latest match with complete features.

    ``form_rows`` must contain matches with both sides' form columns.
    """
    measures = _get_available_measures(form_rows)
    team_form_df = _filter_complete_form(form_rows).select(
        *MATCH_ORDER,
        explode_sides(lambda side: {name: col(side.column(name)) for name in measures}),
    )
    return last_per_key(team_form_df, FORM_KEY).select(
        *FORM_KEY, "match_id", "match_date", *measures
    )


def prefilter_latest_matches(matches: DataFrame) -> DataFrame:
    """Return a superset of each team's latest home and away matches. Reads ``matches`` twice.

    If there are few enough teams, their latest match dates are broadcast as a filter to avoid
    sorting the full history. Otherwise ``matches`` is returned unfiltered.
    """
    grouped_dates = matches.select("match_date", explode_sides()).groupBy(*FORM_KEY)
    latest_keys_df = grouped_dates.agg(
        xxhash64(*FORM_KEY, F.max("match_date")).alias("day")
    ).select("day")
    latest_keys_df = materialize(latest_keys_df, "last-days")
    if latest_keys_df.count() > MAX_FILTERING_DAYS:
        return matches
    key_columns = [side.column("last_day") for side in SIDES]
    for side, name in zip(SIDES, key_columns, strict=True):
        join_key = xxhash64(side.team, lit(side.venue), "match_date")
        matches = matches.join(
            broadcast(latest_keys_df.toDF(name)), join_key == col(name), "left"
        )
    return matches.dropna("all", subset=key_columns).drop(*key_columns)


def _get_available_measures(form_rows: DataFrame) -> list[str]:
    all_measures = (*FORM_MEASURES, *SHOTS_FORM)
    return [name for name in all_measures if HOME.column(name) in form_rows.columns]


def _filter_complete_form(form_rows: DataFrame) -> DataFrame:
    """Drop rows with null form columns. Head-to-head values are never null, so need no check."""
    return form_rows.dropna(
        subset=side_column_names(_get_available_measures(form_rows))
    )
