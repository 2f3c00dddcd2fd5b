"""Connected components of a large graph, by rounds of joins that shrink every component to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagscope.sources.workspace import cut_lineage


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or else smaller) neighbours to the least node next to it."""
    both = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = both.join(least, "a")
    if larger:
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b"))).filter("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); a component is named by its least node.

    The number of rounds grows with the logarithm of the graph, and each leaves its edges in the
    checkpoint folder.  Nothing but two sums reaches the driver.
    """
    edges = cut_lineage(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = cut_lineage(_towards_least(_towards_least(edges, True), False).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
