"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """For each node of ``links`` but the least of its component: ``node`` and ``root``, that least node.

    Alternating stars: each node hangs its greater neighbours, then its smaller ones, on the least of them, until
    nothing moves. The rows never exceed twice the links, and a node with many neighbours is one partial
    minimum in each task.
    """
    x, y = F.col(a), F.col(b)
    edges = stored(links.where(x != y).select(F.greatest(x, y).alias("node"), F.least(x, y).alias("root")).distinct(), "components")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        moved = large.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(moved.unionByName(least.select("node", F.col("low").alias("root"))).distinct(), "components")
    return edges
