"""Journey order, step numbers and path numbers, without one task per client.

A journey is a client's touches ordered by time, transit before conversion at
the same instant, then channel text (binary order). Two numbers describe a
touch's place in it:

* ``step``: its 1-based position in the journey;
* ``path_no``: how many conversions come before it, so every touch with the
  same ``path_no`` belongs to one path, closed by its last (converting) touch.

Both are running counts over the journey. A plain window partitioned by
``ClientID`` would put a whole client in one task, and a single cookieless
visitor id can hold a large share of all rows. The counts are therefore taken
in two levels:

1. per (client, time bucket) the rows and conversions are aggregated (partial
   aggregation keeps the shuffle small), and a window over these bucket rows
   gives each bucket the counts of all earlier buckets of the client. A
   client has at most one row per bucket of its time span, however many hits
   it has;
2. touches are joined to their bucket row on (client, bucket) and numbered by
   a window partitioned by (client, bucket), which reuses the join's hash
   partitioning, so a heavy client is spread over many tasks.

The same bucket pass also yields each client's cohort flag (a conversion
inside the report window) and the number of conversions before the window,
which is all the trimming rules need; no per-client join is required.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets used to split journeys, in milliseconds. One
# minute bounds a client's bucket rows by the minutes of its time span.
DEFAULT_BUCKET_MS = 60_000

ORDER_COLUMNS = ["HitTimeStamp", "is_conversion", "channel"]
JOURNEY_STRUCT = ["HitTimeStamp", "is_conversion", "channel"]


def _conv() -> Column:
    return F.col("is_conversion").cast("long")


def _bound(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def number_journeys(
    touches: DataFrame,
    start_ms,
    finish_ms,
    *,
    keys: tuple[str, ...] = ("ClientID",),
    cohort_only: bool = True,
    clients: DataFrame | None = None,
    spread: bool = False,
    order: Sequence[str] = ORDER_COLUMNS,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Attach journey positions to touches.

    Input: touches with non-null ``ClientID`` and ``HitTimeStamp``, plus
    ``is_conversion`` and ``channel`` (other columns are carried along).
    ``keys`` names the journey: a client alone, or a client within a project,
    a month or a report run, so many runs can be numbered in one plan. The
    window bounds are literals or columns that are constant per journey key.
    With ``cohort_only`` only journeys with a conversion in
    ``[start_ms, finish_ms)`` are kept, which is the cohort semi-join. Where the
    cohort is known beforehand, ``clients`` (the journey keys) keeps all other
    touches out of the shuffle. ``spread`` deals out touches that an earlier
    join may have gathered by visitor. ``order`` replaces the order columns.

    Adds ``step`` (1-based position), ``path_no`` (conversions before the touch)
    and ``carried`` (the journey's conversions before ``start_ms``).
    """
    keys = tuple(keys)
    ts = F.col("HitTimeStamp")
    start, finish = _bound(start_ms), _bound(finish_ms)
    t = touches.withColumn("_bucket", F.floor(ts / F.lit(bucket_ms)))
    if clients is not None:
        t = t.join(clients, list(keys), "left_semi")
    if clients is not None or spread:
        # A join may leave a visitor's rows in one task; dealing them out by bucket parts them again.
        t = t.repartition(*keys, "_bucket")
    in_window = F.col("is_conversion") & (ts >= start) & (ts < finish)
    buckets = t.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(_conv()).alias("_convs"),
        F.sum(F.when(ts < start, _conv()).otherwise(F.lit(0))).alias("_pre"),
        F.max(in_window).alias("_in_window"),
    )
    client = Window.partitionBy(*keys)
    earlier = client.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_row_offset"),
        F.coalesce(F.sum("_convs").over(earlier), F.lit(0)).alias("_conv_offset"),
        F.sum("_pre").over(client).alias("carried"),
        F.max("_in_window").over(client).alias("_cohort"),
    )
    if cohort_only:
        buckets = buckets.where(F.col("_cohort"))
    numbered = t.join(buckets, [*keys, "_bucket"])
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    extra = [c for c in touches.columns if c not in (*keys, *ORDER_COLUMNS)]
    return numbered.select(
        *keys,
        (F.col("_row_offset") + F.row_number().over(local)).alias("step"),
        *ORDER_COLUMNS,
        *extra,
        (F.col("_conv_offset") + F.coalesce(F.sum(_conv()).over(before), F.lit(0))).alias("path_no"),
        "carried",
    )


def number_short_journeys(touches: DataFrame, keys: tuple[str, ...] = ("ClientID",), order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Add ``step`` and ``path_no`` as :func:`number_journeys` does, each journey in one task.

    Only for journeys known to be short. Touches that already lie together by
    some of ``keys`` aren't moved again.
    """
    journey = Window.partitionBy(*keys).orderBy(*order)
    before = journey.rowsBetween(Window.unboundedPreceding, -1)
    return touches.select(
        "*", F.row_number().over(journey).cast("long").alias("step"), F.coalesce(F.sum(_conv()).over(before), F.lit(0)).alias("path_no")
    )


def pack_touches(touches: DataFrame) -> DataFrame:
    """Add ``touch``: time, conversion flag and channel as one struct, in journey order of fields."""
    return touches.withColumn("touch", F.struct(*JOURNEY_STRUCT))


def trim_to_window_start(touches: DataFrame, start_ms: int) -> DataFrame:
    """The outcome job's trim: every touch before the window start is dropped."""
    return touches.where(F.col("HitTimeStamp") >= F.lit(start_ms))


def order_touches(numbered: DataFrame) -> DataFrame:
    """Cohort touches with their 1-based journey step."""
    return numbered.select("ClientID", "step", *ORDER_COLUMNS)


def trim_to_open_journey(numbered: DataFrame) -> DataFrame:
    """Drop what closed before the window.

    Touches ordered at or before a client's last conversion before the window
    start belong to paths that closed before the window; they are exactly the
    touches whose ``path_no`` is below the number of pre-window conversions.
    """
    return numbered.where(F.col("path_no") >= F.col("carried"))


# Touches per chunk when a whole journey is gathered into one array.
JOURNEY_CHUNK = 10_000


def client_journeys(numbered: DataFrame, chunk: int = JOURNEY_CHUNK) -> DataFrame:
    """One row per client with its whole journey as an ordered array.

    The output is one value per client by definition, so it is meant for
    inspection and for clients of bounded size; the reports never build it.
    The ordering work is still spread out: touches are sorted in chunks of
    ``chunk`` consecutive steps, each chunk its own group, and a client's row
    only concatenates its already sorted chunks.
    """
    packed = pack_touches(numbered).withColumn("_chunk", F.floor((F.col("step") - 1) / F.lit(chunk)))
    chunks = packed.groupBy("ClientID", "_chunk").agg(
        F.sort_array(F.collect_list(F.struct("step", "touch"))).alias("_c")
    )
    whole = chunks.groupBy("ClientID").agg(F.sort_array(F.collect_list(F.struct("_chunk", "_c"))).alias("_j"))
    return whole.select(
        "ClientID", F.transform(F.flatten(F.transform("_j", lambda c: c["_c"])), lambda e: e["touch"]).alias("journey")
    )


def journey_channels(journeys: DataFrame) -> DataFrame:
    """Each journey's channel sequence and conversion marks, in order."""
    return journeys.select(
        "ClientID",
        F.col("journey.channel").alias("channels"),
        F.col("journey.is_conversion").alias("conversions"),
    )


def journey_timestamps(journeys: DataFrame) -> DataFrame:
    """Each journey's hit times as base-10 text, in order."""
    return journeys.select(
        "ClientID",
        F.transform("journey.HitTimeStamp", lambda x: x.cast("string")).alias("times"),
    )
