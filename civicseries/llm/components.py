"""Connected components of a graph given as links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicseries.session import checkpointed


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = checkpointed(edges)
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is its component's smallest node.

    Neighbours are re-linked to the smallest one in turns, first the larger, then the
    smaller neighbours of each node, until every component is a star.  The rounds grow
    with the logarithm of its size, and no component is gathered in one place.
    """
    edges, mark = _settled(links.filter("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while mark[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("m", "node").alias("m"))
        larger = (both.filter("other > node").join(least, "node")
                  .select(F.col("other").alias("high"), F.col("m").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("m"))
        smaller = (larger.join(least, "high").filter("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
                   .union(least.select("high", F.col("m").alias("low"))).distinct())
        edges, new = _settled(smaller)
        if new == mark:
            break
        mark = new
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
