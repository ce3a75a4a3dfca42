"""Opponent-adjusted team ratings, computed by fixed-point iteration over all teams."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from matchframe.functions.results import (
    HOME,
    SIDES,
    Side,
    has_result,
    has_distinct_teams,
    explode_sides,
    season_year,
)
from matchframe.operators.keyed import lookup
from matchframe.schema import LEAGUE_YEAR_KEY
from matchframe.sources.workspace import iterate_with_checkpoints, materialize

STRENGTH_ITERATIONS = 20
ATTACK_DEFENCE_ITERATIONS = 10
# Maximum number of matches in a league-year that a single task processes in memory.
MATCHES_PER_TASK = 250_000

_ATTACK_DEFENCE_SCHEMA = (
    "league_name string, season_year bigint, team string, played bigint, "
    "attack double, defence double"
)


def team_strengths(
    matches: DataFrame, iterations: int = STRENGTH_ITERATIONS
) -> DataFrame:
    """Estimate Bradley-Terry strengths across all leagues, counting a draw as half a win.

    As a prior, every team gets one win and one loss against an opponent of strength 1, which keeps
    its strength positive and finite. Each iteration joins aggregated team pairs, not matches.
    """
    pairs = materialize(
        matches.where(has_distinct_teams() & has_result())
        .select(
            explode_sides(
                lambda side: {"opponent": col(side.opponent), "score": side.score()}
            )
        )
        .groupBy("team", "opponent")
        .agg(count("*").alias("played"), F.sum("score").alias("score")),
        "strength-pairs",
    )
    exposure = F.sum(col("played") / (col("own") + col("other")))
    agg_exprs = [
        F.sum("played").alias("played"),
        F.sum("score").alias("score"),
        ((F.sum("score") + 1) / (2 / (F.max("own") + 1) + exposure)).alias("strength"),
    ]

    def update_strengths(teams: DataFrame) -> DataFrame:
        strengths = teams.select("team", "strength")
        joined = lookup(pairs, strengths.toDF("opponent", "other"), ["opponent"])
        # Join on team last to co-locate each team's pairs for partial aggregation before the shuffle.
        return (
            lookup(joined, strengths.toDF("team", "own"), ["team"])
            .groupBy("team")
            .agg(*agg_exprs)
        )

    initial_pairs = pairs.withColumns({"own": lit(1.0), "other": lit(1.0)})
    initial_strengths = initial_pairs.groupBy("team").agg(*agg_exprs)
    return iterate_with_checkpoints(
        initial_strengths, [update_strengths] * (iterations - 1), "strengths"
    )


def attack_defence_ratings(
    matches: DataFrame,
    iterations: int = ATTACK_DEFENCE_ITERATIONS,
    matches_per_task: int = MATCHES_PER_TASK,
) -> DataFrame:
    """Compute each team's ratio of actual to expected goals for and against, per league and year.

    Expected goals are adjusted for venue and opponent rating, so attack and defence are updated
    alternately. A league-year of up to ``matches_per_task`` matches is solved within one task, at
    the cost of a single shuffle. Larger ones are solved with distributed joins.
    """
    valid_matches = matches.where(
        has_distinct_teams() & (col("fthg") >= 0) & (col("ftag") >= 0)
    ).select("league_name", season_year(), "home_team", "away_team", "fthg", "ftag")
    means = [avg(side.goals_for).alias(f"mean_{side.goals_for}") for side in SIDES]
    seasons = valid_matches.groupBy(*LEAGUE_YEAR_KEY).agg(
        count("*").alias("matches"), *means
    )
    large_seasons = materialize(
        seasons.where(col("matches") > matches_per_task), "large-seasons"
    )
    if large_seasons.isEmpty():
        return _compute_ratings_in_pandas(valid_matches, iterations)
    small_df = lookup(valid_matches, large_seasons, LEAGUE_YEAR_KEY, "left_anti")
    large_df = lookup(valid_matches, large_seasons, LEAGUE_YEAR_KEY, "inner")
    return _compute_ratings_in_pandas(small_df, iterations).unionByName(
        _compute_ratings_with_joins(large_df, iterations)
    )


def _compute_ratings_in_pandas(matches: DataFrame, iterations: int) -> DataFrame:
    """Compute the ratings of each league-year in memory.

    Per-appearance arrays hold all home entries followed by all away entries, so rolling one by
    half its length swaps teams with their opponents.
    """

    def rate_season(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        def concat_sides(home_col: str, away_col: str) -> np.ndarray:
            return np.concatenate(
                [table[home_col].to_numpy(), table[away_col].to_numpy()]
            )

        names = pa.concat_arrays(table["home_team"].chunks + table["away_team"].chunks)
        encoded = names.dictionary_encode()
        team_idx = encoded.indices.to_numpy()
        team_count = len(encoded.dictionary)
        mean_for = np.repeat(
            concat_sides("fthg", "ftag").reshape(2, -1).mean(axis=1), len(table)
        )
        opponent_idx = np.roll(team_idx, len(table))
        mean_against = np.roll(mean_for, len(table))
        scored = np.bincount(team_idx, concat_sides("fthg", "ftag"))
        conceded = np.bincount(team_idx, concat_sides("ftag", "fthg"))
        attack = defence = np.ones(team_count)
        for _ in range(iterations):
            attack = (1 + scored) / (
                1 + np.bincount(team_idx, mean_for * defence[opponent_idx])
            )
            defence = (1 + conceded) / (
                1 + np.bincount(team_idx, mean_against * attack[opponent_idx])
            )
        return pa.table(
            {
                "league_name": pa.repeat(key[0], team_count),
                "season_year": pa.repeat(key[1], team_count),
                "team": encoded.dictionary,
                "played": np.bincount(team_idx),
                "attack": attack,
                "defence": defence,
            }
        )

    return matches.groupBy(*LEAGUE_YEAR_KEY).applyInArrow(
        rate_season, _ATTACK_DEFENCE_SCHEMA
    )


def _compute_ratings_with_joins(matches: DataFrame, iterations: int) -> DataFrame:
    def build_measures(side: Side) -> dict[str, Column]:
        return {
            "played": lit(1),
            "scored": col(side.goals_for),
            "conceded": col(side.goals_against),
            "usual_scored": col(f"mean_{side.goals_for}"),
            "usual_conceded": col(f"mean_{side.goals_against}"),
        }

    appearances = explode_sides(
        lambda side: {"opponent": col(side.opponent), **build_measures(side)}
    )
    pairs = materialize(
        matches.select(*LEAGUE_YEAR_KEY, appearances)
        .groupBy(*LEAGUE_YEAR_KEY, "team", "opponent")
        .agg(*[F.sum(name).alias(name) for name in build_measures(HOME)]),
        "season-pairs",
    )
    team_key = [*LEAGUE_YEAR_KEY, "team"]
    opponent_key = [*LEAGUE_YEAR_KEY, "opponent"]

    def update_ratings(measure: str, opponent_ratings: DataFrame) -> DataFrame:
        joined = pairs.join(
            opponent_ratings.toDF(*opponent_key, "faced"), opponent_key, "left"
        )
        expected = F.sum(col(f"usual_{measure}") * col("faced"))
        rating = ((1 + F.sum(measure)) / (1 + expected)).alias("rating")
        return joined.groupBy(*team_key).agg(rating)

    update_attack = partial(update_ratings, "scored")
    update_defence = partial(update_ratings, "conceded")
    teams = pairs.groupBy(*team_key).agg(F.sum("played").alias("played"))
    initial_attack = update_attack(teams.select(*team_key, lit(1.0)))
    steps = [update_defence, update_attack] * (iterations - 1)
    attack = materialize(
        iterate_with_checkpoints(initial_attack, steps, "attack-defence"), "attack"
    )
    return teams.join(attack.toDF(*team_key, "attack"), team_key).join(
        update_defence(attack).toDF(*team_key, "defence"), team_key
    )
