"""Find connected components and tree roots in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch directory. This truncates the lineage and lets
Spark use actual sizes to choose between a broadcast and a skew-optimized shuffle for later joins.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit, min_by, xxhash64

from kerbline.sources.scratch import materialize

EDGES_PER_TASK = 250_000

# Pointer doubling covers paths of length 2 ** iterations, so exhausting this limit implies a cycle.
_MAX_POINTER_JUMPS = 62


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in the undirected edge list ``a``, ``b``.

    A component is identified by one of its nodes. In each iteration, every node merges into the
    neighbour with the lowest hash, which contracts the graph by a constant factor regardless of
    its shape (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).

    Here a neighbour is any node reachable within one partition of the edges. Edges are range
    partitioned by node ID, so two iterations are often enough when nearby nodes have similar IDs.
    """
    leader_maps = []
    edges = materialize(_normalize_edges(edges, "a", "b"))
    while True:
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        partitioned_edges = edges.repartitionByRange(num_partitions, "a", "b")
        leader_maps.append(
            materialize(_select_leaders(partitioned_edges, seed=len(leader_maps)))
        )
        if num_partitions == 1:
            break
        edges = materialize(_contract_edges(edges, leader_maps[-1]))

    components = leader_maps.pop()
    for leaders in reversed(leader_maps):
        merged = leaders.join(components.toDF("leader", "final"), "leader", "left")
        components = materialize(
            merged.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return components.toDF("node", "component")


def _normalize_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(least(a, b).alias("a"), greatest(a, b).alias("b")).distinct()


def _select_leaders(partitioned_edges: DataFrame, seed: int) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        a, b, hash_a, hash_b = map(np.asarray, pa.Table.from_batches(batches).columns)
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[hash_a, hash_b][first_idx])
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        yield pa.record_batch(
            {"node": nodes[hash_order], "lowest": nodes[hash_order][root]}
        )

    hashed = partitioned_edges.select(
        "a", "b", *[xxhash64(lit(seed), name) for name in "ab"]
    )
    local_components = hashed.mapInArrow(
        find_local_components, "node bigint, lowest bigint"
    )
    leader = min_by("lowest", xxhash64(lit(seed), "lowest"))
    return local_components.groupBy("node").agg(leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges.join(leaders.toDF("a", "new_a"), "a").join(
        leaders.toDF("b", "new_b"), "b"
    )
    return _normalize_edges(relabelled.filter("new_a != new_b"), "new_a", "new_b")


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each ``node``, ``parent`` row of a forest.

    Uses pointer doubling: each node points to an ancestor and adopts that ancestor's pointer on
    every iteration. Nodes that have reached their root are excluded from further updates.
    """
    pointers = materialize(
        edges.selectExpr("node", "parent root", "1L depth", "false arrived")
    )
    for _ in range(_MAX_POINTER_JUMPS):
        ancestors = pointers.toDF("root", "further", "steps", "ends")
        updated = (
            pointers.filter("NOT arrived")
            .join(ancestors, "root", "left")
            .selectExpr(
                "node",
                "coalesce(further, root) AS root",
                "depth + coalesce(steps, 0) AS depth",
                "coalesce(ends, true) AS arrived",
            )
        )
        pointers = materialize(updated.union(pointers.filter("arrived")))
        if pointers.filter("NOT arrived").isEmpty():
            return pointers.drop("arrived")
    raise ValueError("the links contain a cycle")
