"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkspark.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hangs its larger neighbours, then its
    smaller ones, on the smallest node it knows. Each step moves about one row per edge, and the number of
    steps grows with the logarithm of the graph's size.
    """
    def hang(e: DataFrame, larger: bool) -> DataFrame:
        both = e.select(F.col("a").alias("v"), F.col("b").alias("u"))
        if larger:
            both = both.union(e.select(F.col("b").alias("v"), F.col("a").alias("u")))
        low = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        linked = both.join(low, "v")
        if larger:
            return linked.where("u > v").select(F.col("u").alias("a"), F.col("m").alias("b")).distinct()
        return (linked.select(F.col("u").alias("a"), F.col("m").alias("b"))
                .union(low.select(F.col("v").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct())

    # a is the larger node of each edge from here on.
    now = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        now = saved(hang(hang(now, True), False), "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
