"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; the component is its smallest node.

    Each round hangs every node's neighbours on the smallest of them, first for larger
    neighbours, then for smaller ones, until all links point at their component's smallest
    node. Rounds grow with the logarithm of the longest chain. Every round is written to the
    shared folder, so a lost executor costs no more than the round it was lost in.
    """
    both = lambda e: e.union(e.select("b", "a"))
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        near = both(edges).groupBy("a").agg(F.min("b").alias("low"))
        low = F.least("a", "low")
        large = (both(edges).join(near.select("a", low.alias("low")), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(down, "a").select(F.when(F.col("b") == F.col("low"), F.col("a"))
                                              .otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        after = stored(small, "links")
        same = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        if after.agg(same).first() == edges.agg(same).first():
            break
        edges = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
