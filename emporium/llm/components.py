"""Connected components of a graph of any size, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links(a, b)``: rows ``(node, root)``, roots themselves left out.

    Every round hangs each node's larger neighbours, then its smaller ones, under the smallest node it knows, until the
    graph is a set of stars. Only minima per node are aggregated, so a node with very many links costs no memory, and
    the number of rounds grows with the logarithm of the longest path. Null ends and loops are ignored.
    """
    stars = stored(_ordered(links))
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        stars = stored(_ordered(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                .unionByName(least.select("a", F.col("low").alias("b")))))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _ordered(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
