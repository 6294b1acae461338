"""Keeping a stored path-details table current as late hits arrive.

Rebuilding the chain job's details after every delivery would redo every
journey. A new touch only changes the paths between the conversions around it,
so a refresh rebuilds just these stretches and replaces the stored paths that
close in them. All other rows keep their content, also those of the same
visitor. The table is partitioned by the day of a path's conversion, and only
days with a replaced path are rewritten (dynamic partition overwrite). The path
counts are then taken anew from the stored details, which is cheap beside
rebuilding journeys.

Every refresh first stages its new day contents as a written table, so the
overwrite never reads the folder it replaces and a lost executor only repeats a
stage. A refresh that was stopped can be repeated: it replaces the same paths.
Each rewritten day also holds one marker row with a null client, so a day that
loses all its paths is still rewritten rather than left with stale rows;
readers skip the markers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.time import MS_PER_DAY
from touchline.operators import paths, stretches, touches
from touchline.params import PathParams, chain_params, day_start_ms
from touchline.plans import chain
from touchline.session import state_dir
from touchline.sources import hits as hit_io
from touchline.sources.fs import delete_own, exists

DETAILS = "details"
COUNTS = "counts"
STAGE = "_stage"
DETAIL_SCHEMA = "ClientID string, user_path string, timeline string, closed_at long, day int"
COUNT_SCHEMA = "user_path string, count bigint"


def _stored_rows(closed: DataFrame) -> DataFrame:
    day = F.floor(F.col("closed_at") / MS_PER_DAY).cast("int")
    return closed.select("ClientID", paths.render_path().alias("user_path"), paths.render_timeline().alias("timeline"), "closed_at", day.alias("day"))


def read_details(spark: SparkSession, store: str) -> DataFrame:
    """The stored detail rows (markers skipped), with the time and day of their conversion."""
    path = f"{store}/{DETAILS}"
    if not exists(spark, path):
        return spark.createDataFrame([], DETAIL_SCHEMA)
    return spark.read.schema(DETAIL_SCHEMA).parquet(path).where(F.col("ClientID").isNotNull())


def read_counts(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/{COUNTS}"
    if not exists(spark, path):
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(path)


def build_store(spark: SparkSession, hits: DataFrame, params: PathParams, store: str) -> None:
    """Write the details of ``hits`` and their counts as a fresh store."""
    closed = chain.chain_paths(hits, params).where("converted").withColumn("closed_at", F.element_at("times", -1))
    _stored_rows(closed).repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{store}/{DETAILS}")
    _write_counts(spark, store)


def _write_counts(spark: SparkSession, store: str) -> None:
    """Count the stored details, so that a rerun after a stop between the two writes mends the counts."""
    paths.path_counts(read_details(spark, store)).write.mode("overwrite").parquet(f"{store}/{COUNTS}")


def refresh_store(spark: SparkSession, earlier_hits: DataFrame, new_hits: DataFrame, params: PathParams, store: str) -> int:
    """Merge the effect of ``new_hits`` into a store built from ``earlier_hits``.

    Returns the number of days rewritten. Running it with no new hits rewrites nothing.
    """
    flagged = [touches.select_touches(h, params, "lookback").withColumn("is_new", F.lit(new)) for h, new in ((earlier_hits, False), (new_hits, True))]
    stage = f"{store}/{STAGE}/{uuid.uuid4().hex}"
    stretches.around_new(flagged[0].unionByName(flagged[1])).write.parquet(f"{stage}/touches")
    near = spark.read.parquet(f"{stage}/touches")

    # A conversion of a stretch may have closed another path before, so whatever closed then is replaced.
    at = F.col("HitTimeStamp")
    inside = F.col("is_conversion") & (at >= F.lit(params.start_ms)) & (at < F.lit(params.finish_ms))
    closings = near.where(inside).select("ClientID", at.alias("closed_at"), F.floor(at / MS_PER_DAY).cast("int").alias("day")).distinct()
    days = sorted(r["day"] for r in closings.select("day").distinct().collect())
    if days:
        fresh = _stored_rows(stretches.closed_paths(near, params.start_ms, params.finish_ms))
        kept = read_details(spark, store).where(F.col("day").isin(days)).join(closings, ["ClientID", "closed_at", "day"], "left_anti")
        markers = spark.createDataFrame([(None, None, None, None, d) for d in days], DETAIL_SCHEMA)
        kept.unionByName(fresh).unionByName(markers).repartition("day").write.partitionBy("day").parquet(f"{stage}/details")
        staged = spark.read.schema(DETAIL_SCHEMA).parquet(f"{stage}/details")
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{store}/{DETAILS}")
        _write_counts(spark, store)
    delete_own(spark, stage)
    return len(days)


def incremental_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2025-04-02") -> DataFrame:
    """Details stored from the hits loaded before ``cutoff``, then refreshed with the rest.

    The result equals the chain job's details over all hits.
    """
    raw = spark.read.parquet(hit_io.table_path(data_dir, "hits"))
    cut = F.timestamp_millis(F.lit(day_start_ms(cutoff)))
    params = chain_params()
    store = state_dir(spark, "details-store")
    earlier, new = (hit_io.conform_hits(raw.where(when)) for when in (F.col("loaded_at") < cut, F.col("loaded_at") >= cut))
    build_store(spark, earlier, params, store)
    refresh_store(spark, earlier, new, params, store)
    return read_details(spark, store).select("ClientID", "user_path", "timeline")
