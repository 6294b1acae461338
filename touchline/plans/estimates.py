"""Estimates with the usual parameters, as functions of (spark, data_dir).

Cheap answers where exact ones cost a full distinct count or sort: distinct
visitors per channel, the monthly converting cohort per project, quantiles
of time to conversion and the most frequent converting paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.channels import KNOWN_SOURCES, channel_col
from touchline.functions.time import utc_month
from touchline.operators import approx, paths
from touchline.params import chain_params, day_start_ms
from touchline.plans import chain
from touchline.plans.standard import read_current
from touchline.sources import hits as hit_io

# The months of the current export.
MONTHS_FROM, MONTHS_TO = "2025-01-01", "2025-05-01"


def approx_clients_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per channel over all labelled hits (about 0.8 % error)."""
    raw = spark.read.parquet(hit_io.table_path(data_dir, "hits"))
    labelled = raw.where(F.col("src").isin(*KNOWN_SOURCES) & F.col("ClientID").isNotNull()).select(
        channel_col(strict=True).alias("channel"), "ClientID"
    )
    return labelled.groupBy("channel").agg(approx.distinct_estimate("ClientID", 14).alias("clients_estimate"))


def approx_cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated converting clients per project and UTC month (about 0.4 % error)."""
    p = chain_params()
    hits = read_current(spark, data_dir)
    ts = F.col("HitTimeStamp")
    conv = hits.where(
        F.col("ProjectID").isNotNull()
        & F.col("ClientID").isNotNull()
        & F.col("src").isin(*p.sources)
        & F.col("goal").isin(*p.goals)
        & (ts >= F.lit(day_start_ms(MONTHS_FROM)))
        & (ts < F.lit(day_start_ms(MONTHS_TO)))
    )
    return conv.groupBy("ProjectID", utc_month(ts).alias("month")).agg(
        approx.distinct_estimate("ClientID", 16).alias("clients_estimate")
    )


def _converting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.chain_paths(read_current(spark, data_dir), chain_params()).where("converted")


def approx_time_to_conversion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of first touch to conversion, in ms."""
    took = F.element_at("times", -1) - F.element_at("times", 1)
    return approx.quantiles(_converting_paths(spark, data_dir).select(took.alias("duration_ms")), "duration_ms")


def approx_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent converting paths from a one-pass Misra-Gries summary."""
    found = _converting_paths(spark, data_dir).select(paths.render_path().alias("user_path"))
    return approx.heavy_hitters(found, "user_path", top=20, k=2_000)
