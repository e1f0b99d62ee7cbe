"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.session import staged


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")


def _to_smallest(near: DataFrame) -> DataFrame:
    """Replace the links of each ``a`` by links to the smallest node among them and itself."""
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return near.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (columns ``a, b``, any order).

    ``component`` is the smallest id that can be reached.  Each round hangs every node below
    the smallest node it knows, until the graph is a set of stars; the number of rounds grows
    with the logarithm of the longest chain.  Only minima are gathered for a node, never its
    list of neighbours, and links to null are ignored.
    """
    edges = staged(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        # Large star: neighbours above a node move to the smallest node of its neighbourhood.
        large = _to_smallest(_both_ways(edges)).where("b > a").select(F.col("low").alias("a"), "b")
        large = large.where("a <> b").distinct()
        # Small star: neighbours below a node, and the node itself, do the same.
        down = _to_smallest(large.select(F.col("b").alias("a"), F.col("a").alias("b")))
        small = down.select(F.explode(F.array(F.struct("low", F.col("a").alias("b")), F.struct("low", "b"))).alias("e"))
        edges = staged(small.select(F.col("e.low").alias("a"), "e.b").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(edges.select("a", "a").distinct())
