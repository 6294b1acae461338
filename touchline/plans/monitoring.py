"""Feed monitoring reports with their usual parameters, as functions of (spark, data_dir).

They read the raw tables of ``data_dir`` and profile them: rows the path jobs
would set aside, repeated deliveries, late arrivals, heavy visitor ids, the
platform and goal mix, daily conversions and cohort sizes, and hits exported
twice. The period of the current export is 2025-01-01 to 2025-05-01 (UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.time import utc_day
from touchline.operators import quality, touches
from touchline.params import chain_params, day_start_ms, next_day
from touchline.plans.standard import hits_conformed, read_current
from touchline.session import state_dir
from touchline.sources import hits as hit_io

# The period covered by the current hit export.
PERIOD_START = "2025-01-01"
PERIOD_END = "2025-05-01"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(hit_io.table_path(data_dir, "hits"))


def hit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the set-aside rows and the clean hit table; return the set-aside rows as written."""
    base = state_dir(spark, "quarantine")
    quality.write_quarantine(_raw(spark, data_dir), f"{base}/quarantine", f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine")


def duplicate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_hits(_raw(spark, data_dir))


def late_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_hits(_raw(spark, data_dir), day_start_ms(PERIOD_START), day_start_ms(PERIOD_END))


def heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.heavy_clients(_raw(spark, data_dir), top=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_mix(_raw(spark, data_dir))


def goal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.goal_mix(hits_conformed(spark, data_dir))


def conversions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conversions_by_day(read_current(spark, data_dir), day_start_ms(PERIOD_START), day_start_ms(PERIOD_END))


def archive_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    current = hit_io.conform_hits(hit_io.read_hit_period(spark, hit_io.table_path(data_dir, "hits")))
    archive = hit_io.conform_hits(hit_io.read_hit_period(spark, hit_io.table_path(data_dir, "hit_archive")))
    return quality.archive_overlap(current, archive)


def daily_cohort_sizes(spark: SparkSession, data_dir: str, first: str = "2025-03-01", last: str = "2025-03-31") -> DataFrame:
    """Cohort size of each one-day report window from ``first`` to ``last``.

    One pass: every in-range conversion is keyed by its UTC day and distinct
    clients are counted per day; a spine of the days supplies the zeros.
    """
    p = chain_params(start=first, finish=next_day(last))
    t = touches.filter_project(read_current(spark, data_dir), p.project_id)
    t = touches.filter_sources(t, p.sources)
    t = touches.filter_time(t, p.start_ms, p.finish_ms)
    conv = t.where(F.col("goal").isin(*p.goals) & F.col("ClientID").isNotNull())
    per_day = conv.groupBy(utc_day(F.col("HitTimeStamp")).alias("day")).agg(F.count_distinct("ClientID").alias("clients"))
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    )
    return spine.join(per_day, "day", "left").select("day", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"))
