"""Connected components of a graph of links, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for the nodes of ``links`` (``a``, ``b``).

    Each round hangs all neighbours of a node on the smallest of them, first the
    larger neighbours, then the smaller ones, until every node hangs on its root.
    Rounds grow with the logarithm of the longest chain; links never outgrow the input.
    """
    edges = settled(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = settled(small.union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
