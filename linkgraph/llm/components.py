"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.tables import saved


def _hook(edges: DataFrame, toward_smaller: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    With ``toward_smaller`` only smaller neighbours move, else only larger ones.
    """
    both = edges if toward_smaller else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if toward_smaller:
        linked = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        linked = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Give every linked node the smallest node it can reach: ``node, root``.

    ``edges`` has two columns of one ordered type; direction, repeats and
    self-links don't matter. Each pass halves the distances roughly, hot nodes
    are summed before they are shuffled, and no neighbour list is ever built.
    Roots themselves are returned with ``root = node``. No edges, no rows.
    """
    first, second = edges.columns
    current = saved(
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct(), name
    )
    while True:
        # Stars are left alone by a pass: every node then has one link, to a node without one.
        tails = current.groupBy("a").agg(F.count("*").alias("links"))
        unfinished = tails.where("links > 1").select("a").union(
            current.select(F.col("b").alias("a")).join(tails, "a", "left_semi")
        )
        if unfinished.isEmpty():
            break
        current = saved(_hook(_hook(current, False), True), name)
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root"))
    )
