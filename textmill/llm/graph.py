"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has the columns ``a`` and ``b``.  Every round first hangs each
    node's larger neighbours, then its smaller ones, on the smallest node it
    knows; the number of rounds grows with the logarithm of the longest path.
    The links of a node are never gathered: its smallest neighbour is an
    aggregate that is joined back.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("low"))
        larger = both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(larger.distinct(), "links-larger")
        lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, F.col("a") == F.col("node")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lowest.select("node", "low").toDF("a", "b")).distinct(), "links-smaller")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
