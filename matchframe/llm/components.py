"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from matchframe.llm.batches import map_batches
from matchframe.llm.frames import stored
from matchframe.operators.keyed import lookup

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return (``node``, ``root``) for every node in a materialized (``a``, ``b``) edge list.

    Nodes in the same component share a root, which is a member of that component. Each task finds
    the components of its own partition, each node picks one of its local roots as its leader, and
    the edges between distinct leaders form a smaller graph for the next level. The hash that
    selects leaders is reseeded at each level, so even a long chain shrinks by a constant factor.
    Edges are partitioned by both endpoints to avoid skew from high-degree nodes.
    """
    num_tasks = max(1, math.ceil(edges_df.count() / edges_per_task))
    hashed_df = edges_df.select(
        "a", "b", *[xxhash64(lit(level), endpoint) for endpoint in "ab"]
    )
    partitioned_df = (
        hashed_df.coalesce(1)
        if num_tasks == 1
        else hashed_df.repartition(num_tasks, "a", "b")
    )
    local_roots_df = stored(
        map_batches(partitioned_df, _merge_local_components, "node long, root long"),
        "leaders",
    )
    if num_tasks == 1:
        return local_roots_df

    min_hash_root = min_by("root", struct(xxhash64(lit(level), "root"), "root"))
    leaders_df = stored(
        local_roots_df.groupBy("node").agg(min_hash_root.alias("leader")),
        "adopted-leaders",
    )
    contracted_df = (
        local_roots_df.transform(lookup, leaders_df.toDF("node", "a"), ["node"])
        .transform(lookup, leaders_df.toDF("root", "b"), ["root"])
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    leader_roots_df = connected_components(
        stored(contracted_df, "links"), edges_per_task, level + 1
    )
    roots_df = lookup(leaders_df, leader_roots_df.toDF("leader", "root"), ["leader"])
    return stored(
        roots_df.select("node", coalesce("root", "leader").alias("root")), "roots"
    )


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node in its partition-local component."""
    all_batches = list(batches)
    if not all_batches:
        return
    a, b, hash_a, hash_b = (
        column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
    )
    nodes, first_index, endpoints = np.unique(
        np.append(a, b), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(np.append(hash_a, hash_b)[first_index])
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
