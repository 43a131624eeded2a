"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, by: str, other: str) -> DataFrame:
    """Each edge with ``least``: the smallest neighbour of its node ``by``, or that node itself."""
    least = edges.groupBy(by).agg(F.min(other).alias("least")).withColumn("least", F.least("least", by))
    return edges.join(least, by)


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (``a``, ``b``) can reach, as ``node`` and ``component``.

    Edges are moved to ever smaller neighbours, first those of larger nodes, then those
    of smaller ones, until every node points at the smallest of its component. That
    takes about as many rounds as the logarithm of the longest path. Joins can split the
    edges of a node that has very many.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(edges, "a", "b")
        edges = small.select("a", F.col("least").alias("b")).union(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
