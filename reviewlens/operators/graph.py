"""Groups of connected nodes in a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import checkpointed


def _climb(tree: DataFrame) -> DataFrame:
    """``tree`` (node, root) with each node tied to the top of its tree. Every pass halves the way."""
    while True:
        above = tree.select(F.col("node").alias("root"), F.col("root").alias("top"))
        jumped = checkpointed(tree.join(above, "root"))
        tree = jumped.select("node", F.col("top").alias("root"))
        if jumped.where("root != top").isEmpty():
            return tree


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node with an edge to another one.

    ``edges`` has two columns of ids in any direction; loops and repeats do no harm. Every node is tied to
    its smallest neighbour, which gives trees; each tree then shrinks to one node, and so on until no edge
    is left. A node's neighbours are only reduced to their minimum, never gathered.
    """
    one, other = edges.columns
    edges = checkpointed(edges.select(F.col(one).alias("a"), F.col(other).alias("b")).where("a != b").distinct())
    found = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        least = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
        tree = _climb(least.select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        moved = tree.select(F.col("node").alias("component"), "root")
        found = checkpointed(found.join(moved, "component", "left").select("node", F.coalesce("root", "component").alias("component")))
        for end in ("a", "b"):
            edges = edges.join(tree.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        edges = checkpointed(edges.select("a", "b").where("a != b").distinct())
    return found
