"""Clusters near-duplicate pairs into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from quotemill.operators.components import connected_components
from quotemill.session import checkpoint


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_edges(shard: pa.Table) -> pa.Table:
    """Replace a shard's edges with one star graph per component, preserving connectivity."""
    endpoints = np.stack([shard[side].to_numpy() for side in ("left", "right")])
    nodes, (left, right) = np.unique(endpoints, return_inverse=True)
    return pa.table(
        {
            "left": nodes,
            "right": nodes[local_connected_components(len(nodes), left, right)],
        }
    )


def find_connected_components(
    edges: DataFrame, shard_links: int = 500_000
) -> DataFrame:
    """Map each `node` in the `left` and `right` columns to its `component` (smallest node id).

    Component roots get no row. Edges are first contracted in shards of about `shard_links` edges,
    which saves most iterations of the distributed algorithm. They are hash-partitioned by `right`,
    so put high-degree nodes in `left` to avoid skew.
    """
    edges = checkpoint(edges.select("left", "right"))
    shard = pmod(xxhash64("right"), lit(edges.count() // shard_links + 1))
    shards = edges.withColumn("shard", shard).groupBy("shard")
    contracted_edges = shards.applyInArrow(_contract_edges, "left long, right long")
    return connected_components(contracted_edges, "left", "right")
