"""One clean hit history from both exports, and the daily channel credit built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.channels import channel_col
from touchline.functions.time import utc_day
from touchline.operators import journeys
from touchline.operators.quality import OVERLAP_KEYS, quarantine_reasons
from touchline.params import DEFAULT_LOOKBACK, TRANSIT_GOAL, day_start_ms
from touchline.session import state_dir
from touchline.sources import hits as hit_io

HIT_COLUMNS = hit_io.HIT_SCHEMA.fieldNames()
FAR_FUTURE_MS = 253402300800000  # 10000-01-01, after every hit
# Visitors with more hits than this in a project have their journeys spread over many tasks.
LONG_JOURNEY = 20_000


def split_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(usable rows, rows set aside with their reasons) of both exports, in the hit schema with their origin."""
    tagged = []
    for origin in ("hits", "hit_archive"):
        raw = hit_io.read_hit_period(spark, hit_io.table_path(data_dir, origin))
        extra = ["hit_id", "loaded_at"] if origin == "hits" else []
        missing = [] if extra else [F.lit(None).cast("long").alias("hit_id"), F.lit(None).cast("timestamp").alias("loaded_at")]
        tagged.append(raw.select(*hit_io.conformed_columns(raw), *extra, *missing, F.lit(origin).alias("origin")))
    both = tagged[0].unionByName(tagged[1]).withColumn("reasons", quarantine_reasons())
    return both.where(F.size("reasons") == 0).drop("reasons"), both.where(F.size("reasons") > 0)


def first_deliveries(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each ``hit_id`` once, with the given columns as they were first delivered."""
    return rows.groupBy("hit_id").agg(F.min_by(F.struct(*columns), "loaded_at").alias("_hit")).select("hit_id", "_hit.*")


def merge_exports(usable: DataFrame) -> DataFrame:
    """Every usable hit once: current hits by id, then archived ones that no current hit equals."""
    current = first_deliveries(usable.where("origin = 'hits'"), HIT_COLUMNS).withColumn("origin", F.lit("hits"))
    archived = usable.where("origin = 'hit_archive'").select(*HIT_COLUMNS)
    # Equal hits have equal times, so only current hits of the archive's period can be in it.
    first, last = (archived.agg(end("HitTimeStamp")).scalar() for end in (F.min, F.max))
    known = current.where(F.col("HitTimeStamp").between(first, last)).select(*OVERLAP_KEYS)
    others = [c for c in HIT_COLUMNS if c not in OVERLAP_KEYS]
    both = archived.select(*OVERLAP_KEYS, F.struct(*others).alias("_rest")).unionByName(known, allowMissingColumns=True)
    # One grouping drops the known hits and the archive's own repeats.
    found = both.groupBy(*OVERLAP_KEYS).agg(F.collect_set("_rest").alias("_rests"), F.count_if(F.col("_rest").isNull()).alias("_known"))
    archived = found.where("_known = 0").select(*OVERLAP_KEYS, F.explode("_rests").alias("_rest")).select(*OVERLAP_KEYS, "_rest.*")
    return current.unionByName(archived.select(F.lit(None).cast("long").alias("hit_id"), *HIT_COLUMNS, F.lit("hit_archive").alias("origin")))


def write_history(spark: SparkSession, data_dir: str, history_path: str, set_aside_path: str) -> None:
    """Write the history and the rows set aside as Parquet tables, replacing earlier ones."""
    usable, set_aside = split_exports(spark, data_dir)
    set_aside.write.mode("overwrite").parquet(set_aside_path)
    merge_exports(usable).write.mode("overwrite").parquet(history_path)


def hit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hit history in a fresh folder and return it as written."""
    base = state_dir(spark, "hit-history")
    write_history(spark, data_dir, f"{base}/history", f"{base}/set_aside")
    return spark.read.parquet(f"{base}/history")


def daily_credit(history: DataFrame, lookback: str = DEFAULT_LOOKBACK) -> DataFrame:
    """Conversions credited to each channel per project, goal and UTC day of the conversion.

    Every goal is a target of its own: its journeys hold its conversions and
    the visitor's transit touches.
    """
    hits = history.where(F.col("HitTimeStamp") >= F.lit(day_start_ms(lookback))).select(
        "ProjectID", "ClientID", "HitTimeStamp", channel_col(strict=True).alias("channel"), F.coalesce("goal", F.lit(TRANSIT_GOAL)).alias("target")
    )
    # Visitors are counted by a hash. Should a short journey share that of a long one, it is only spread as well.
    visitor = F.xxhash64("ProjectID", "ClientID").alias("_visitor")
    long = F.broadcast(hits.groupBy(visitor).agg(F.count(F.lit(1)).alias("_hits")).where(F.col("_hits") > LONG_JOURNEY).select("_visitor"))
    hits = hits.select("*", visitor)
    short, spread = (hits.join(long, "_visitor", how).drop("_visitor") for how in ("left_anti", "left_semi"))
    shares = _path_shares(_numbered_together(short)).unionByName(_path_shares(_numbered_apart(spread, day_start_ms(lookback))))
    return shares.groupBy("ProjectID", "goal", utc_day(F.col("closed_at")).alias("day"), "channel").agg(
        F.count_if("opens").alias("first_touch"),
        F.count_if("closes").alias("last_touch"),
        F.sum(F.col("own") / F.col("size")).alias("linear"),
        F.count_if(F.col("own") > F.col("closes").cast("int")).alias("assisted"),
    )


JOURNEY_KEYS = ("ProjectID", "target", "ClientID")


def _numbered_together(hits: DataFrame) -> DataFrame:
    """Journeys per goal of visitors whose hits fit one task: they are moved once and copied for each goal only there."""
    target, transit = F.col("target"), F.col("target") == TRANSIT_GOAL
    reached = F.collect_set(F.when(~transit, target)).over(Window.partitionBy("ProjectID", "ClientID"))
    touches = hits.withColumn("_reached", reached).select(
        "ProjectID",
        "ClientID",
        "HitTimeStamp",
        "channel",
        (~transit).alias("is_conversion"),
        F.explode(F.when(transit, F.col("_reached")).otherwise(F.array(target))).alias("target"),
    )
    return journeys.number_short_journeys(touches, JOURNEY_KEYS)


def _numbered_apart(hits: DataFrame, start_ms: int) -> DataFrame:
    """The same for visitors with so many hits that their journeys are spread over tasks."""
    conversions = hits.where(F.col("target") != TRANSIT_GOAL).withColumn("is_conversion", F.lit(True))
    reached = conversions.select("ProjectID", "ClientID", "target").distinct()
    transit = hits.where(F.col("target") == TRANSIT_GOAL).drop("target").join(reached, ["ProjectID", "ClientID"])
    touches = conversions.unionByName(transit.withColumn("is_conversion", F.lit(False)))
    return journeys.number_journeys(touches, start_ms, FAR_FUTURE_MS, keys=JOURNEY_KEYS, spread=True)


def _path_shares(numbered: DataFrame) -> DataFrame:
    """One row per converting path and channel: a path's steps are never copied for each of its channels."""
    parts = numbered.groupBy(*JOURNEY_KEYS, "path_no", "channel").agg(
        F.count(F.lit(1)).alias("own"),
        F.min("step").alias("first"),
        F.max("step").alias("last"),
        F.max("is_conversion").alias("converts"),
        F.max("HitTimeStamp").alias("at"),
    )
    path = Window.partitionBy(*JOURNEY_KEYS, "path_no")
    return parts.select(
        "ProjectID",
        F.col("target").alias("goal"),
        "channel",
        "own",
        F.sum("own").over(path).alias("size"),
        (F.col("first") == F.min("first").over(path)).alias("opens"),
        (F.col("last") == F.max("last").over(path)).alias("closes"),
        F.max("converts").over(path).alias("converted"),
        F.max("at").over(path).alias("closed_at"),
    ).where("converted")


def channel_credit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily channel credit over the hit history as a table and return it as written."""
    out = state_dir(spark, "channel-credit")
    daily_credit(hit_history(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
