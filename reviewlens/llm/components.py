"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import stored


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are tied to the smallest node next to it, or to itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
    moved = edges.join(least, F.col("a") == F.col("n")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("n", "m")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node that has an edge to another.

    ``edges`` has two long columns, in any order and direction; repeats and loops do no harm. The two
    steps alternate until every node hangs on its component's smallest node, in a number of passes
    that grows with the logarithm of the longest path. Hubs cost no more than their edges: neighbours
    are reduced to a minimum and never gathered.
    """
    a, b = edges.columns
    edges = stored(edges.where(F.col(a) != F.col(b))
                         .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        # Equal counts and sums of hashes mean that the pass has changed nothing.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
        edges = stored(_hang_smaller(_hang_larger(edges)))
