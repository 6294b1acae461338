"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every end of a link in ``a``, ``b`` (long).

    Large-star and small-star steps alternate until every link points at its
    root. Each step is two joins' worth of shuffling, whatever a node's number
    of links, and its result is checkpointed, so a lost executor never repeats
    earlier steps.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    pairs = pairs.where("node != root").distinct().checkpoint()
    state = None
    while True:
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where(F.col("root") > F.col("node"))
        large = large.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pairs = small.union(least.select("node", F.col("least").alias("root"))).where("node != root").distinct().checkpoint()
        size = F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        now = pairs.agg(*size).first()
        if now == state:
            break
        state = now
    return pairs.union(pairs.select("root", "root")).distinct()
