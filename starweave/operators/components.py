"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.sources.store import shared_folder


def _starred(edges: DataFrame, lows: DataFrame) -> DataFrame:
    """Link each edge's far end, and the node itself, to the node's smallest neighbour."""
    linked = edges.join(lows, "a")
    return linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; component is its smallest reachable node.

    Each step links all neighbours of a node to the smallest of them, first
    over all neighbours, then over the smaller ones, until only stars remain.
    Smallest neighbours come from partial aggregates and an ordinary join, so
    a node with very many edges is not gathered in one task.  Edges with a
    NULL end are ignored, and a node linked only to itself is not returned.
    """
    shared_folder(edges.sparkSession)
    edges = edges.where("a is not null and b is not null and a <> b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = edges.union(edges.select("b", "a"))
        lows = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.where("b > a").join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = wide.distinct().checkpoint()
        edges = _starred(wide, wide.groupBy("a").agg(F.min("b").alias("low"))).checkpoint()
