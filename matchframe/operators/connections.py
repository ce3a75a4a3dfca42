"""Connected components of the graph whose vertices are teams and whose edges are matches."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from matchframe.functions.results import has_both_teams, alias_columns, team_pair
from matchframe.operators.keyed import lookup
from matchframe.sources.workspace import materialize

# Number of edges a task merges in memory at a time.
EDGES_PER_MERGE = 500_000


def connected_teams(
    matches: DataFrame, links_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return each team with the smallest team name in its connected component and the component size.

    Uses iterative graph contraction. Each task finds the components of its local edges, every team
    picks one of its candidate leaders, and only edges between different leaders pass to the next
    iteration. Leaders are chosen by a hash that is reseeded in each iteration, so even a long path
    shrinks by a constant factor and the number of iterations is logarithmic.
    """
    edges_df = (
        matches.where(has_both_teams()).select(*alias_columns(team_pair())).distinct()
    )
    contractions = []
    for iteration in count():
        candidates_df = materialize(
            _merge_local_components(edges_df, iteration, links_per_merge),
            "team-leaders",
        )
        if contractions and candidates_df.isEmpty():
            break
        min_hash_leader = min_by(
            "leader", struct(xxhash64(lit(iteration), "leader"), "leader")
        )
        leaders_df = candidates_df.groupBy("team").agg(min_hash_leader.alias("leader"))
        contractions.append(leaders_df)
        edges_df = (
            candidates_df.transform(lookup, leaders_df.toDF("team", "first"), ["team"])
            .transform(lookup, leaders_df.toDF("leader", "second"), ["leader"])
            .where(col("first") != col("second"))
            .select(*alias_columns(team_pair("first", "second")))
            .distinct()
        )

    membership_df = contractions.pop()
    for leaders_df in reversed(contractions):
        joined_df = lookup(
            leaders_df, membership_df.toDF("leader", "later"), ["leader"]
        )
        final_leader = coalesce("later", "leader").alias("leader")
        membership_df = materialize(
            joined_df.select("team", final_leader), "team-groups"
        )
    components_df = membership_df.groupBy("leader").agg(
        F.min("team").alias("group_team"), F.count("*").alias("group_size")
    )
    return lookup(membership_df, components_df, ["leader"]).drop("leader")


def _merge_local_components(
    edges_df: DataFrame, iteration: int, links_per_merge: int
) -> DataFrame:
    """Within each chunk of edges, map every team to the lowest-hash team in its component."""

    def find_leaders(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints, teams = pd.factorize(pd.concat([chunk["team_a"], chunk["team_b"]]))
        hashes = np.empty(len(teams), dtype="int64")
        hashes[endpoints] = np.concatenate([chunk["draw_a"], chunk["draw_b"]])
        hash_order = np.argsort(hashes)
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        teams = teams[hash_order]
        parent = np.arange(len(teams))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        return pd.DataFrame({"team": teams, "leader": teams[parent]})

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_merge:
                yield find_leaders(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_leaders(pd.concat(buffer))

    hash_columns = {
        f"draw_{suffix}": xxhash64(lit(iteration), f"team_{suffix}") for suffix in "ab"
    }
    return edges_df.withColumns(hash_columns).mapInPandas(
        process_partition, "team string, leader string"
    )
