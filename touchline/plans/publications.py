"""The path report as it was published every morning, kept as one table of changes.

A report published on day D counts the paths over the hits loaded before D
began. Late hits split or lengthen paths, so earlier counts can fall too. The
history holds one row per path text and unbroken run of days with the same
count, from which every earlier report can be read back.

Each publication is a folder ``published=<day>`` with the rows that it closed
and those that it left open. It is moved into place when complete, so a stop
leaves the publication before it as the latest. A publication reads the
journeys of only those visitors who have new hits.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.time import utc_day
from touchline.operators import journeys, paths, touches
from touchline.params import PathParams, chain_params
from touchline.session import state_dir
from touchline.sources import hits as hit_io
from touchline.sources.fs import child_names, move

_NEVER = date(9999, 12, 31)
_STORED = "user_path string, valid_from date, valid_to date, count bigint, published date, is_open boolean"
_FOLDER = "published="


def latest_publication(spark: SparkSession, store: str) -> date | None:
    """The last day published to ``store``."""
    days = [date.fromisoformat(n[len(_FOLDER) :]) for n in child_names(spark, store) if n.startswith(_FOLDER)]
    return max(days, default=None)


def read_publications(spark: SparkSession, store: str) -> DataFrame:
    """The whole history: user_path, valid_from, valid_to (null while the count still holds), count."""
    latest = latest_publication(spark, store)
    if latest is None:
        return spark.createDataFrame([], _STORED).drop("published", "is_open")
    rows = spark.read.schema(_STORED).parquet(store)
    return rows.where(~F.col("is_open") | (F.col("published") == F.lit(latest))).drop("published", "is_open")


def report_of_day(history: DataFrame, day: date) -> DataFrame:
    """The report as published on ``day``: user_path, count."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(valid).select("user_path", "count")


def count_changes(hits: DataFrame, params: PathParams, after: date | None, until: date) -> DataFrame:
    """How each path's count changes on the publication days later than ``after``, up to ``until``.

    ``hits`` has ``shown_on``, the first day whose report includes a hit. A
    visitor's journey is rebuilt for each day on which it has new touches; its
    paths count from then to the next such day. What was known by ``after`` is
    one earlier version, whose paths are only taken away.
    """
    known = hits.where(F.col("shown_on") <= F.lit(until))
    t = touches.select_touches(known, params, carry=("shown_on",))
    if after is not None:
        t = t.withColumn("shown_on", F.greatest("shown_on", F.lit(after)))
    versions = t.select("ClientID", "shown_on").distinct().join(touches.converting_clients(known, params), "ClientID", "left_semi")
    following = F.lead("shown_on").over(Window.partitionBy("ClientID").orderBy("shown_on"))
    versions = versions.select("ClientID", F.col("shown_on").alias("since"), F.coalesce(following, F.lit(_NEVER)).alias("until"))
    if after is not None:
        versions = versions.where((F.col("since") > F.lit(after)) | (F.col("until") < F.lit(_NEVER)))

    keys = ("ClientID", "since", "until")
    rebuilt = t.join(versions, "ClientID").where("shown_on <= since").drop("shown_on")
    numbered = journeys.number_journeys(rebuilt, params.start_ms, params.finish_ms, keys=keys, spread=True)
    found = paths.converting_paths(journeys.trim_to_open_journey(numbered), keys=keys).where("converted")
    counts = found.groupBy(paths.render_path().alias("user_path"), "since", "until").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct(F.col("since").alias("day"), F.col("n").alias("n")), F.struct(F.col("until").alias("day"), (-F.col("n")).alias("n")))
    changes = counts.select("user_path", F.inline(both)).where(F.col("day") < F.lit(_NEVER))
    if after is not None:
        changes = changes.where(F.col("day") > F.lit(after))
    return changes.groupBy("user_path", "day").agg(F.sum("n").alias("change")).where("change <> 0")


def publish(hits: DataFrame, params: PathParams, store: str, day: date) -> None:
    """Publish the report of ``day``, and of the days since the last publication, to ``store``.

    ``hits`` are conformed hits with ``loaded_at``. Open rows whose count still
    holds stay as they are, changed ones are closed, and new ones are added. A
    day that was published before changes nothing. Hits must not turn up with a
    ``loaded_at`` before the last published day.
    """
    spark = hits.sparkSession
    latest = latest_publication(spark, store)
    if latest is not None and latest >= day:
        return
    shown_on = F.date_add(utc_day(F.unix_millis("loaded_at")), 1)
    changes = count_changes(hits.withColumn("shown_on", shown_on), params, latest, day)
    still_open = read_publications(spark, store).where("valid_to IS NULL")
    events = still_open.select("user_path", F.col("valid_from").alias("day"), F.col("count").alias("change")).unionByName(changes)
    path = Window.partitionBy("user_path").orderBy("day")
    rows = events.select(
        "user_path",
        F.col("day").alias("valid_from"),
        F.lead("day").over(path).alias("valid_to"),
        F.sum("change").over(path.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
    ).where("count > 0")
    staged = f"{store}/_staged/{uuid.uuid4().hex}"
    rows.withColumn("is_open", F.col("valid_to").isNull()).write.partitionBy("is_open").parquet(staged)
    move(spark, staged, f"{store}/{_FOLDER}{day.isoformat()}")


def published_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the usual run's report for every day of the feed: the past in one go, then the last morning."""
    raw = spark.read.parquet(hit_io.table_path(data_dir, "hits"))
    hits = raw.select(*hit_io.conformed_columns(raw), "loaded_at")
    store = state_dir(spark, "published-reports")
    last = raw.agg(F.date_add(utc_day(F.unix_millis(F.max("loaded_at"))), 1)).first()[0]
    if last is not None:
        for day in (last - timedelta(days=1), last):
            publish(hits, chain_params(), store, day)
    return read_publications(spark, store)
