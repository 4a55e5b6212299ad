"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.sources.scratch import ScratchDir

_EDGES_PER_TASK = 2_000_000


def spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges before the shuffle, linking each node to its component's minimum."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each non-root ``node`` and its ``component``: the root, or smallest reachable node.

    ``input_edges`` has two integer columns. In each iteration, a node takes its smallest neighbour
    as its parent. The parent edge is redirected to the grandparent (path halving), and every other
    edge is rewired to connect the two parents. The edge count never grows, parents are found by
    partial aggregation, and the joins are plain equi-joins that Spark can split on skewed keys.
    """
    src, dst = (F.col(name) for name in input_edges.columns)
    edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = scratch.keep(edges.where("high > low"))
    n_cores = input_edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, edges.count() // _EDGES_PER_TASK)
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        parents = scratch.keep(parents.coalesce(n_partitions))
        edges = scratch.keep(_contract_edges(edges, parents).coalesce(n_partitions))
        if edges.where("moved").isEmpty():
            return parents.toDF("node", "component")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges.join(parents, "high").join(
        parents.toDF("low", "low_parent"), "low", "left"
    )
    high = F.col("high")
    low = F.col("low")
    parent = F.col("parent")
    src = F.when(low == parent, high).otherwise(parent)
    dst = F.coalesce("low_parent", "low")
    return joined.where(src != dst).select(
        F.greatest(src, dst).alias("high"),
        F.least(src, dst).alias("low"),
        ((src != high) | (dst != low)).alias("moved"),
    )
