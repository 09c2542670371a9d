"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that it is linked to) for every id in edges ``a``, ``b``.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest id in its neighbourhood, until all edges point at their component's
    smallest id. The number of rounds grows with the logarithm of the longest chain.
    Smallest neighbours are aggregated before they are shuffled and joined back, so
    no node's neighbours have to meet in one task.
    """
    larger = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = larger.union(larger.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        outer = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outer = outer.union(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        lowest = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = outer.join(lowest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        new = staged(inner.union(lowest.select("a", F.col("least").alias("b"))).distinct())
        pointers = new.agg(F.count("*"), F.countDistinct("a")).first()
        chained = new.join(new.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty()
        if pointers[0] == pointers[1] and chained:
            roots = new.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return new.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        larger = new
