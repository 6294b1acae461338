"""Visits: a visitor's hits split wherever 30 idle minutes pass.

A hit joins the current visit when it comes less than ``gap_ms`` after the
visitor's previous hit, else it starts a new one. Time is cut into buckets one
gap wide, so all hits of a bucket are in one visit. Hits are summed up by
visitor and bucket where they lie, and only these sums are moved and joined to
visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Idle time that closes a visit.
DEFAULT_GAP_MS = 1_800_000


def sessionize(hits: DataFrame, gap_ms: int = DEFAULT_GAP_MS, key: str = "ClientID") -> DataFrame:
    """One row per visit: key, start_ms, last_ms, hits (repeats counted)."""
    ts = F.col("HitTimeStamp")
    timed = hits.where(F.col(key).isNotNull() & ts.isNotNull())
    buckets = timed.groupBy(key, F.floor(ts / F.lit(gap_ms)).alias("_bucket")).agg(
        F.min(ts).alias("start_ms"), F.max(ts).alias("last_ms"), F.count(F.lit(1)).alias("hits")
    )
    return join_visits(buckets.drop("_bucket"), gap_ms, key)


def join_visits(visits: DataFrame, gap_ms: int = DEFAULT_GAP_MS, key: str = "ClientID") -> DataFrame:
    """Visits put together where less than ``gap_ms`` lies between them; their hits add up."""
    ordered = Window.partitionBy(key).orderBy("start_ms", "last_ms")
    so_far = F.max("last_ms").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("start_ms") - so_far < F.lit(gap_ms), 0).otherwise(1)
    numbered = visits.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_visit").agg(
        F.min("start_ms").alias("start_ms"), F.max("last_ms").alias("last_ms"), F.sum("hits").alias("hits")
    ).drop("_visit")
