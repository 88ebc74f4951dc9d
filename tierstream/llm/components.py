"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of an edge but those smallest ones.

    ``edges`` has long columns ``a`` and ``b`` without nulls. Rounds alternate
    between linking each node's larger neighbours and its smaller neighbours to
    the smallest of all, until every component is a star. Each round is written
    to the checkpoint folder; only a row count and a checksum reach the driver.
    """
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))))
        stars = smaller.select(F.col("col.a"), F.col("col.least").alias("b")).where("a != b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
