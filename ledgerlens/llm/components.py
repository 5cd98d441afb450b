"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for each node of links ``a``, ``b``.

    Every pass hangs each node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones, until all links point at roots.
    A node's minimum is combined within tasks before rows move. Links from a
    node to itself count as no links.
    """
    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        stars = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Every link now goes from a node to a smaller one; hang those ends on their least.
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        joined = stars.join(least, "a")
        stars = written(joined.select("a", F.col("m").alias("b"))
                         .union(joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                         .distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct())
