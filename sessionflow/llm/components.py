"""Connected components of links between rows, by the smallest id that can be reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.session import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``), component the smallest node it reaches.

    Each round hangs the neighbours of every node on the smallest of them: first the larger
    neighbours, then the smaller ones. The links become stars after a number of rounds that
    follows the logarithm of the longest chain. Minima are aggregated and joined back, so no
    node's neighbours are gathered in one place.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = staged(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "least-neighbours")
        outward = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        outward = staged(outward, "links")
        least = staged(outward.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours")
        inward = outward.join(least, "high")
        links = inward.select("high", F.col("least").alias("low")).union(inward.select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = staged(links.where("high <> low").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(links.select("low", "low").distinct())
