"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.stored import stored


def _hook(neighbors: DataFrame, large: bool) -> DataFrame:
    """Tie neighbors to the smallest node around: the larger neighbors of each node
    (``large``), or the node itself and its smaller neighbors."""
    least = neighbors.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = neighbors.join(least, "a")
    moved = moved.where("b > a") if large else moved.where("b <> m")
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved if large else moved.union(least.select("a", F.col("m").alias("b")))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by
    its smallest node. Direction, loops and repeated edges don't matter.

    Each round hooks nodes to ever smaller neighbors until all hang on their
    smallest one. Rounds grow with the logarithm of a component's extent.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "edges"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_hook(_hook(around, large=True), large=False), "edges")
    named = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return named.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))
