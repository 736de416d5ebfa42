"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_audit.llm.frames import written


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node reachable from each linked node other than the root itself.

    ``links`` has integer columns ``a`` and ``b``.  Every round points neighbours at the smallest node around them, first
    larger ones and then smaller ones, until only stars around the roots are left; that takes about log(n) rounds, and
    each holds at most as many links as the one before.
    """
    stars = written(_ordered(links, "a", "b"), "links")
    state = _state(stars)
    while state[0]:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        near = both.join(least, "a").filter("b > a").select("b", F.least("a", "least").alias("least"))
        large = _ordered(near, "b", "least")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = _ordered(joined.select("b", "least").unionAll(least.select(F.col("a").alias("b"), "least")), "b", "least")
        stars = written(small, "links")
        last, state = state, _state(stars)
        if last == state:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    return pairs.filter("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    mixed = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), mixed).first())
