"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.tables import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_smallest(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of every node ``a``, and ``a`` itself, to the smallest among them."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    linked = neighbours.join(smallest, "a")
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = smallest.select("a", F.col("least").alias("b"))
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Two steps alternate until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then its smaller ones.  Each
    keeps the components and at most the number of links, and the number of
    rounds grows with the logarithm of the longest path.  The driver only
    compares a count and a checksum.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        before = now
        large = _towards_smallest(_both_ways(edges), larger_only=True)
        edges = saved(_towards_smallest(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), larger_only=False), "links")
