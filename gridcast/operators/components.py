"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is linked to through any chain of ``links``.

    ``links`` has columns ``a`` and ``b`` of one comparable type, structs included. Each round hangs every node's
    neighbours under the least of them, so chains shorten by half and the number of rounds grows with the
    logarithm of the longest. A node with many links is a group of an aggregation, never a list.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        # Larger neighbours of a node move under the least one; then smaller ones do, and the node with them.
        up = both.join(least, "node").where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("least").alias("root"))
        up = up.distinct().checkpoint()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = down.where("node <> root").distinct().checkpoint()
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20)"))).first()
        if before == state:
            return edges
