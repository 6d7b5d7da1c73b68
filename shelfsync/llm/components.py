"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges(a, b)`` but the roots.

    Every round links each node's larger neighbours to its smallest one, then its smaller neighbours
    (large-star and small-star), until every component is a star around its smallest node. Nothing is
    gathered per node but a minimum, so a node may have any number of neighbours. Each round is
    checkpointed, which keeps plans short and survives lost executors.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(low, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
                 .select("link.*").filter("a > b").distinct().checkpoint())
