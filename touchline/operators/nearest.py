"""For moments of one table, the closest earlier and later events of another.

Equality on the keys alone would pair every moment of a busy visitor id with
all its events. Here both sides are reduced to distinct instants and summed up
by time bucket. A window over the bucket rows carries the closest event across
buckets, and a second one, over a single bucket, finishes the search inside it.
No pair of rows is ever formed and no visitor is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.journeys import DEFAULT_BUCKET_MS


def nearest_events(moments: DataFrame, events: DataFrame, keys: Sequence[str], bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Distinct ``keys`` and ``at`` of ``moments`` with the times ``before`` and ``after`` of the closest events.

    Both tables hold the keys and a time ``at`` in milliseconds. An event at
    the very moment is both ``before`` and ``after``; without any event they are
    null. Rows with a null key or time match nothing and are left out.
    """
    keys = list(keys)
    filled = " AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, "at"])
    asked = moments.where(filled).select(*keys, "at")
    known = events.where(filled).select(*keys, "at").join(asked.select(*keys).distinct(), keys, "left_semi")
    both = asked.withColumn("_event", F.lit(False)).unionByName(known.withColumn("_event", F.lit(True)))
    both = both.withColumn("_bucket", F.floor(F.col("at") / F.lit(bucket_ms))).repartition(*keys, "_bucket")
    instants = both.groupBy(*keys, "_bucket", "at").agg(F.max("_event").alias("_event"), F.max(~F.col("_event")).alias("_asked"))
    event_at = F.when(F.col("_event"), F.col("at"))

    buckets = instants.groupBy(*keys, "_bucket").agg(F.min(event_at).alias("_first"), F.max(event_at).alias("_last"), F.max("_asked").alias("_asked"))
    # Later events are the preceding ones in the reverse order. A frame up to the last row
    # would be gone through anew for each row, the square of a visitor's buckets.
    by_bucket, reverse = (Window.partitionBy(*keys).orderBy(order) for order in (F.asc("_bucket"), F.desc("_bucket")))
    buckets = buckets.select(
        *keys,
        "_bucket",
        F.max("_last").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.min("_first").over(reverse.rowsBetween(Window.unboundedPreceding, -1)).alias("_later"),
        F.col("_asked").alias("_wanted"),
    ).where("_wanted")
    inside, backwards = (Window.partitionBy(*keys, "_bucket").orderBy(order) for order in (F.asc("at"), F.desc("at")))
    return (
        instants.join(buckets, [*keys, "_bucket"])
        .select(
            *keys,
            "at",
            "_asked",
            F.coalesce(F.max(event_at).over(inside.rowsBetween(Window.unboundedPreceding, 0)), F.col("_earlier")).alias("before"),
            F.coalesce(F.min(event_at).over(backwards.rowsBetween(Window.unboundedPreceding, 0)), F.col("_later")).alias("after"),
        )
        .where("_asked")
        .drop("_asked")
    )
