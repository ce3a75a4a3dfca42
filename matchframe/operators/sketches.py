"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline_outer,
    lit,
    lower,
    percentile_approx,
    struct,
    to_json,
    when,
    xxhash64,
)

from matchframe.functions.results import (
    sum_both_sides,
    has_both_teams,
    alias_columns,
    season_year,
    team_pair,
    total_goals,
)
from matchframe.schema import LEAGUE_YEAR_KEY

# 2**14 registers give a standard error of 0.8% and near-exact results at low cardinality.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Minimum share of all requests for a pairing to count as frequent.
FREQUENT_SHARE = 0.0015
# With this many counters per potentially frequent pairing, counts are overestimated by less than a
# quarter of the frequency threshold.
COUNTERS_PER_PAIRING = 15


def approx_distinct_keys(matches: DataFrame) -> DataFrame:
    """Estimate distinct teams, pairs and referees per league and year, per league and overall.

    Rollup totals merge the yearly sketches, which avoids double counting.
    """
    pair = when(has_both_teams(), struct(*team_pair().values()))
    sketches = {
        "teams": hll_union(
            _hll_sketch(col("home_team")), _hll_sketch(col("away_team"))
        ),
        "team_pairs": _hll_sketch(pair),
        "referees": _hll_sketch(col("referee")),
    }
    return (
        matches.groupBy("league_name", season_year())
        .agg(count("*").alias("matches"), *alias_columns(sketches))
        .rollup(*LEAGUE_YEAR_KEY)
        .agg(
            F.sum("matches").alias("matches"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketches
            ],
        )
    )


def approx_statistic_quantiles(matches: DataFrame) -> DataFrame:
    """Estimate quantiles of goals, shots, corners and attendance per match in each league."""
    statistics = {
        "goals": total_goals(),
        "shots": sum_both_sides("home_shots", "away_shots"),
        "shots_on_target": sum_both_sides("hst", "ast"),
        "corners": sum_both_sides("hc", "ac"),
        "attendance": col("attendance").cast("bigint"),
    }
    summaries = [
        struct(
            lit(name).alias("statistic"),
            count(value).alias("value_count"),
            percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        for name, value in statistics.items()
    ]
    return (
        matches.groupBy("league_name")
        .agg(array(*summaries).alias("summaries"))
        .select("league_name", inline_outer("summaries"))
        .filter(col("value_count") > 0)
        .withColumns(
            {name: col("values")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("values")
    )


def approx_frequent_fixtures(
    fixtures: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return lower-cased pairings whose estimated share of all requests is at least ``min_share``."""
    pairing = to_json(array(lower("home_team"), lower("away_team")))
    # At most 1 / min_share pairings can reach the threshold; double that to allow for overestimates.
    k = int(2 / min_share)
    max_items_tracked = int(COUNTERS_PER_PAIRING / min_share)
    top_pairings = call_function(
        "approx_top_k", pairing, lit(k), lit(max_items_tracked)
    )
    team_names = from_json("item", "array<string>")
    return (
        fixtures.filter(has_both_teams())
        .agg(top_pairings.alias("pairings"), count("*").alias("total_requests"))
        .select(inline_outer("pairings"), "total_requests")
        .filter(col("count") >= min_share * col("total_requests"))
        .select(
            team_names[0].alias("home_team"),
            team_names[1].alias("away_team"),
            col("count").alias("requests"),
            "total_requests",
        )
    )


def _hll_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch, hashing values first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), DISTINCT_PRECISION)
