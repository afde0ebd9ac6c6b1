"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from docketlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), each linked node and the smallest node it is connected with, as (node, component).

    Every round points the neighbours of a node to the smallest of them, first those above the node, then those below;
    the links turn into stars after a number of rounds that grows with the logarithm of the longest path. A node with
    very many links is reduced by partial aggregation and, in the joins, split by adaptive execution.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        pairs = links.join(low, "a")
        # The node itself and its other smaller neighbours all point to the smallest.
        links = pairs.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
