"""Connected components of a graph given as links, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.session import cut_lineage


def _hang(links: DataFrame) -> DataFrame:
    """Tie each node and its neighbours (a > b, b the smaller end) to their smallest."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    up = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return up.union(least.select("a", F.col("m").alias("b"))).distinct()


def _star(links: DataFrame) -> DataFrame:
    """Tie all larger neighbours of each node to the smallest of it and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it reaches, for each node of the pairs (a, b).

    Links are rehung in turns, larger neighbours first, until every node hangs on its root;
    the number of turns grows with the logarithm of the longest path. Each turn is
    checkpointed, and a node with many links is reduced before the shuffle.
    """
    links = cut_lineage(pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        links = cut_lineage(_hang(_star(links)))
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select(F.col("b"), F.col("b")).distinct())
        before = now
