"""Elo ratings, computed by replaying each league's results in chronological order.

Leagues are processed in parallel, but within a league every match depends on earlier ones. A large
league is therefore processed in sequential steps, each covering a time range and starting from the
previous step's checkpointed ratings. Within such a short range the league splits into connected
components of teams, such as its divisions, which are processed by separate tasks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, max_by

from matchframe.functions.results import (
    HOME,
    SIDES,
    has_result,
    has_distinct_teams,
    alias_columns,
)
from matchframe.operators.blocks import BLOCK_COLUMN, plan_blocks
from matchframe.operators.connections import connected_teams
from matchframe.operators.keyed import lookup
from matchframe.schema import MATCH_ORDER, TEAM_KEY
from matchframe.sources.workspace import iterate_with_checkpoints, materialize

# Initial rating, K-factor (maximum change per match), and the rating difference for 10:1 odds.
START_RATING = 1500.0
MAX_GAIN = 20.0
SCALE = 400.0
# Maximum number of sequential steps. Over twenty years, each covers about two weeks.
MAX_STEPS = 512
# A league with this share of a large table is split into the maximum number of steps.
HOT_LEAGUE_SHARE = 0.1

_SCHEMA = (
    "league_name string, team string, played bigint, rating double, peak_rating double"
)


def elo_ratings(matches: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Return the matches played, final rating and peak rating for each league and team."""
    results = matches.where(has_distinct_teams() & has_result()).select(
        "league_name",
        *MATCH_ORDER,
        "home_team",
        "away_team",
        HOME.score().alias("score"),
        col("league_name").alias("group"),
    )
    min_blocks = math.ceil(max_steps / HOT_LEAGUE_SHARE)
    (blocks,) = plan_blocks(
        results, matches.count(), ["league_name"], min_blocks=min_blocks
    )
    if blocks.cuts is None:
        return _replay_matches(results)

    cold_leagues_df, hot_leagues_df = blocks.cold_and_hot(results)
    blocks_per_step = math.ceil((blocks.last_block + 1) / max_steps)
    step = floor(col(BLOCK_COLUMN) / blocks_per_step)
    steps_df = blocks.numbered(hot_leagues_df).withColumn("step", step)
    steps_df = _group_by_connected_component(steps_df).hint("rebalance", "step")
    steps_df = materialize(steps_df, "elo-steps", partition_by=["step"])
    first_df, *remaining_dfs = (
        steps_df.where(col("step") == step_index)
        for step_index in range(blocks.last_block // blocks_per_step + 1)
    )
    hot_ratings_df = iterate_with_checkpoints(
        _replay_matches(first_df),
        [partial(_replay_matches, df) for df in remaining_dfs],
        "elo-ratings",
    )
    return _replay_matches(cold_leagues_df).unionByName(hot_ratings_df)


def _group_by_connected_component(steps_df: DataFrame) -> DataFrame:
    """Set ``group`` to each match's connected component of teams within its step and league."""
    vertex_ids = {
        side.team: concat_ws("/", "step", "league_name", side.team) for side in SIDES
    }
    components_df = connected_teams(steps_df.select(*alias_columns(vertex_ids))).select(
        "team", "group_team"
    )
    keyed_df = steps_df.drop("group").withColumn("seat", vertex_ids[HOME.team])
    return lookup(keyed_df, components_df.toDF("seat", "group"), ["seat"]).drop("seat")


def _replay_matches(results: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """Apply ``results`` to ``ratings``, or to the initial rating, and return the updated ratings."""
    rating_columns = [side.column("rating") for side in SIDES]
    if ratings is None:
        return _compute_group_ratings(
            results.withColumns(dict.fromkeys(rating_columns, lit(START_RATING)))
        )
    for side in SIDES:
        prior_ratings_df = ratings.select(
            *TEAM_KEY, col("rating").alias(side.column("rating"))
        )
        results = lookup(
            results.withColumn("team", col(side.team)), prior_ratings_df, TEAM_KEY
        )
    updates_df = _compute_group_ratings(
        results.fillna(START_RATING, subset=rating_columns)
    )
    return (
        ratings.withColumn("is_newer", lit(False))
        .unionByName(updates_df.withColumn("is_newer", lit(True)))
        .groupBy(*TEAM_KEY)
        .agg(
            F.sum("played").alias("played"),
            max_by("rating", "is_newer").alias("rating"),
            F.max("peak_rating").alias("peak_rating"),
        )
    )


def _compute_group_ratings(results: DataFrame) -> DataFrame:
    """Stream each group's matches through one task, keeping only per-team state in memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        team_ids: dict[tuple[str, str], int] = {}
        match_counts, ratings, peak_ratings = [], [], []

        def encode_teams(matches: pd.DataFrame, venue: str) -> list[int]:
            """Return the ID of each match's ``venue`` team, initializing state for unseen teams."""
            key = ["league_name", f"{venue}_team"]
            teams = matches[[*key, f"{venue}_rating"]].drop_duplicates(key)
            batch_ids = []
            for league, name, rating in teams.itertuples(index=False):
                batch_ids.append(team_ids.setdefault((league, name), len(team_ids)))
                if batch_ids[-1] == len(ratings):
                    match_counts.append(0)
                    ratings.append(rating)
                    peak_ratings.append(-math.inf)
            return np.take(
                batch_ids, matches.groupby(key, sort=False).ngroup()
            ).tolist()

        for batch in batches:
            matches = batch.to_pandas(types_mapper=pd.ArrowDtype)
            home_ids = encode_teams(matches, "home")
            away_ids = encode_teams(matches, "away")
            scores = batch["score"].to_numpy().tolist()
            for home_id, away_id, score in zip(home_ids, away_ids, scores, strict=True):
                rating_diff = ratings[home_id] - ratings[away_id]
                home_delta = MAX_GAIN * (score - 1 / (1 + 10 ** (-rating_diff / SCALE)))
                for team_id, delta in ((home_id, home_delta), (away_id, -home_delta)):
                    match_counts[team_id] += 1
                    ratings[team_id] += delta
                    peak_ratings[team_id] = max(peak_ratings[team_id], ratings[team_id])
        if team_ids:
            arrays = [*zip(*team_ids, strict=True), match_counts, ratings, peak_ratings]
            yield pa.record_batch(
                arrays, names=[*TEAM_KEY, "played", "rating", "peak_rating"]
            )

    input_columns = [
        "league_name",
        "home_team",
        "away_team",
        "home_rating",
        "away_rating",
        "score",
    ]
    return _dealt(results).select(*input_columns).mapInArrow(process_partition, _SCHEMA)


def _dealt(results: DataFrame) -> DataFrame:
    """Repartition the matches by group and sort each partition chronologically."""
    return results.repartition("group").sortWithinPartitions(*MATCH_ORDER)
