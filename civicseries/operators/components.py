"""What belongs together when pairs of things are linked: connected components by contraction.

In every round each node is merged into its smallest neighbour and the links are redrawn
between what is left, until no links remain.  All steps are joins and aggregations on
distinct nodes and links; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicseries.session import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (a, b); a root is the smallest node of its component."""
    links = checkpointed(links.select("a", "b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    merged = checkpointed(nodes.withColumn("root", F.col("node")))
    links = links.where("a <> b")
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        # The smallest node of a component never moves, so it is what remains of it.
        into = checkpointed(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("from"), F.least("a", "b").alias("into")))
        merged = checkpointed(merged.join(into, F.col("root") == F.col("from"), "left")
                              .select("node", F.coalesce("into", "root").alias("root")))
        links = checkpointed(links.join(into, F.col("a") == F.col("from")).select(F.col("into").alias("a"), "b")
                             .join(into, F.col("b") == F.col("from")).select("a", F.col("into").alias("b"))
                             .where("a <> b").distinct())
    return merged
