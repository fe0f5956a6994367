"""Distributed connected components for graphs that may not fit on one machine.

Each task contracts a bounded partition of the edges into stars. While stars from different partitions
overlap, large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) move every node towards its component's minimum. This converges in few rounds, even for long chains.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.functions.sql import named
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import attach

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its component. Roots have no row of their own.

    `edges` must have two long columns and is read more than once.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = (
            edges.coalesce(1)
            if num_tasks == 1
            else edges.repartitionByRange(num_tasks, "root", "node")
        )
        stars = materialize(
            partitioned.mapInArrow(_contract_edges, "node long, root long"), "stars"
        )
        if num_tasks == 1 or _are_disjoint(stars):
            return stars
        edges = _small_star(_large_star(stars))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, linking larger roots to smaller ones and compressing paths."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _are_disjoint(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a root and a child."""
    roles = stars.selectExpr("stack(2, node, true, root, false) AS (node, follows)")
    node_stats = roles.groupBy("node").agg(
        *named(follows="bool_or(follows)", edges="count(*)")
    )
    return node_stats.filter("follows AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    minima = materialize(
        edges.groupBy("node").agg(*named(lowest="min(root)")).toDF("root", "lowest"),
        "lowest",
    )
    relinked = attach(edges, minima, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )
    return materialize(relinked, "large-star")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    minima = materialize(
        edges.groupBy("node").agg(*named(lowest="min(root)")), "lowest"
    )
    relinked = (
        attach(edges, minima, ["node"])
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return materialize(
        minima.union(relinked).toDF("node", "root").distinct(), "small-star"
    )
