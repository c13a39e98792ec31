"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.session import ensure_checkpoint_dir, free_shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for each node of the edges (``a``, ``b``).

    Large-star and small-star steps in turn hang every node under smaller neighbours until only stars
    are left, which takes about the logarithm of the longest path. Each step is a minimum per node and
    a join, both of which Spark can split for hot nodes; each turn is checkpointed, so a lost executor
    costs no earlier one, and its shuffle files are deleted then.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    with free_shuffles(edges.sparkSession):
        current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        current = current.distinct().checkpoint()
        while not _only_stars(current):
            # Each node's larger neighbours go under the smallest one, then its smaller ones and itself do.
            larger = _with_least(_both_ways(current)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            moved = _with_least(larger).select(F.stack(F.lit(2), F.col("a"), F.col("least"), F.col("b"), F.col("least")).alias("a", "b"))
            current = moved.where("a <> b").distinct().checkpoint()
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.stack(F.lit(2), F.col("a"), F.col("b"), F.col("b"), F.col("a")).alias("a", "b"))


def _with_least(neighbours: DataFrame) -> DataFrame:
    """Each node ``a`` and neighbour ``b`` with the smallest of the node and all its neighbours."""
    return neighbours.join(neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "a")


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node hangs under one other at most, which hangs under none."""
    ends = edges.select(F.stack(F.lit(2), F.col("a"), F.lit(1), F.col("b"), F.lit(0)).alias("node", "below"))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("over"), F.min("below").alias("leaf"))
    return nodes.agg(F.count_if(F.expr("over > 1 or over = 1 and leaf = 0"))).first()[0] == 0
