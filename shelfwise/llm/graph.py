"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import written


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each (node, near) with ``low``, the smallest of the node and all that are near it."""
    low = edges.groupBy("node").agg(F.min("near").alias("near_low"))
    return edges.join(low, "node").select("node", "near", F.least("node", "near_low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph.

    ``edges`` has two columns of one orderable type, without nulls; repeated
    edges and loops do no harm. Returns (node, component) for every node that
    has an edge to another one, component being the smallest node it can reach.

    Each pass hangs nodes onto the smallest node near them, first for larger
    neighbours, then for smaller ones, so the trees become stars after a number
    of passes that grows with the logarithm of the longest path. Minima are
    combined before the shuffle, and a hub's edges join in split partitions.
    """
    a, b = edges.columns
    state = written(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "components")
    before = None
    while True:
        both = state.union(state.select("near", "node"))
        large = _with_smallest(both).where("near > node and near != low").select(
            F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        small = _with_smallest(large)
        state = written(
            small.select("node", F.col("low").alias("near"))
            .union(small.where("near != low").select("near", "low"))
            .distinct(),
            "components",
        )
        now = state.agg(F.count("*"), F.sum(F.hash("node", "near").cast("long"))).first()
        if now == before:
            return state.select("node", F.col("near").alias("component")).union(
                state.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
        before = now
