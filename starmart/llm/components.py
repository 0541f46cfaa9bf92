"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each ``a`` with its smallest ``b``; sums up before the shuffle, so hubs stay cheap."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; the component is its smallest node.

    ``links`` has two columns of node ids.  A round joins each node's larger
    neighbours to its smallest neighbour, then its smaller ones, which halves
    long chains; it ends when every component is a star around its smallest
    node.  Links are stored after each round, so lineage stays short.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        large = (both.where("b > a").join(_lowest(both), "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = large.join(_lowest(large), "a")
        links = stored(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                    .alias("link")).select("link.*").where("a > b").distinct(), "links")
