"""Checks and profiles of the raw hit feeds.

These tables tell a data team whether the path jobs can trust a feed: which
rows they would have to set aside, which hits were delivered twice, how late
hits land, which visitor ids dominate the data, and how two exports overlap.
All are grouped aggregates with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.channels import AD_SOURCE, KNOWN_SOURCES, WEB_SOURCES
from touchline.functions.time import MS_PER_DAY, delay_ms, later_than, utc_day

def quarantine_checks() -> dict[str, Column]:
    """Names of the row checks, in sorted order, with the condition that fails each."""
    return {
        "no_client": F.col("ClientID").isNull(),
        "no_profile": (F.col("src") == AD_SOURCE) & F.col("adr_profile").isNull(),
        "no_project": F.col("ProjectID").isNull(),
        "no_sourcemedium": F.col("src").isin(*WEB_SOURCES) & F.col("ga_sourcemedium").isNull(),
        "no_time": F.col("HitTimeStamp").isNull(),
        "unknown_src": F.col("src").isNull() | ~F.col("src").isin(*KNOWN_SOURCES),
    }


def quarantine_reasons() -> Column:
    """Sorted list of every failed check of a row; empty when the row is usable."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in quarantine_checks().items()])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, clean rows) of a raw hit table."""
    tagged = raw.withColumn("reasons", quarantine_reasons())
    bad = tagged.where(F.size("reasons") > 0).select("hit_id", "loaded_at", "reasons")
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, clean


def write_quarantine(raw: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write the set-aside rows and the clean hit table as Parquet."""
    bad, clean = split_quarantine(raw)
    bad.write.mode("overwrite").parquet(quarantine_path)
    clean.write.mode("overwrite").parquet(clean_path)


def duplicate_hits(raw: DataFrame) -> DataFrame:
    """Hit ids stored on more than one row, with their deliveries.

    Counted in two grouping steps, (hit_id, loaded_at) then hit_id, so the
    distinct deliveries need no distinct aggregate.
    """
    per_delivery = raw.groupBy("hit_id", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    per_hit = per_delivery.groupBy("hit_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return per_hit.where(F.col("rows") > 1)


def late_hits(raw: DataFrame, lower_ms: int, upper_ms: int, late_after_ms: int = MS_PER_DAY) -> DataFrame:
    """Per UTC event day: rows, rows landing more than a day late, the largest delay."""
    ts = F.col("HitTimeStamp")
    t = raw.where((ts >= F.lit(lower_ms)) & (ts < F.lit(upper_ms)))
    return t.groupBy(utc_day(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(later_than(F.col("loaded_at"), ts, late_after_ms)).alias("late_rows"),
        F.max(delay_ms(F.col("loaded_at"), ts)).alias("max_delay_ms"),
    )


def heavy_clients(raw: DataFrame, top: int = 20) -> DataFrame:
    """The visitor ids with the most rows, and their share of all rows.

    The top-k is a ``TakeOrderedAndProject`` (a bounded heap per partition,
    merged), so only ``top`` rows per task move; ranks are numbered on those.
    """
    counts = raw.where(F.col("ClientID").isNotNull()).groupBy("ClientID").agg(F.count(F.lit(1)).alias("rows"))
    best = counts.orderBy(F.desc("rows"), F.asc("ClientID")).limit(top)
    total = raw.agg(F.count(F.lit(1)).cast("double")).scalar()
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("ClientID"))).cast("int").alias("rank"),
        "ClientID",
        "rows",
        (F.col("rows").cast("double") / total).alias("share"),
    )


def source_mix(raw: DataFrame) -> DataFrame:
    """Rows per project, platform (as stored) and UTC day."""
    return raw.groupBy("ProjectID", "src", utc_day(F.col("HitTimeStamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("hits")
    )


def goal_mix(stacked: DataFrame) -> DataFrame:
    """Rows per origin, project and goal after type conversion."""
    return stacked.groupBy("origin", "ProjectID", "goal").agg(F.count(F.lit(1)).alias("rows"))


def conversions_by_day(hits: DataFrame, lower_ms: int, upper_ms: int) -> DataFrame:
    """Goal completions per project, goal and UTC day: rows and distinct clients."""
    ts = F.col("HitTimeStamp")
    t = hits.where(
        F.col("ProjectID").isNotNull()
        & F.col("goal").isNotNull()
        & (F.col("goal") != F.lit(-1))
        & (ts >= F.lit(lower_ms))
        & (ts < F.lit(upper_ms))
    )
    return t.groupBy("ProjectID", "goal", utc_day(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("ClientID").alias("clients"),
    )


OVERLAP_KEYS = ["ProjectID", "ClientID", "HitTimeStamp", "ga_sourcemedium", "ga_location", "goal", "src"]


def archive_overlap(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Hit contents present in both exports, with their row counts on each side.

    Each side is first reduced to one row per distinct content, then the two
    are joined with null-safe equality, so nulls match nulls.
    """
    a = current.groupBy(*OVERLAP_KEYS).agg(F.count(F.lit(1)).alias("rows_hits"))
    b = archive.groupBy(*OVERLAP_KEYS).agg(F.count(F.lit(1)).alias("rows_archive"))
    b = b.select(*[F.col(k).alias(f"_b_{k}") for k in OVERLAP_KEYS], "rows_archive")
    cond = None
    for k in OVERLAP_KEYS:
        c = F.col(k).eqNullSafe(F.col(f"_b_{k}"))
        cond = c if cond is None else cond & c
    return a.join(b, cond, "inner").select(*OVERLAP_KEYS, "rows_hits", "rows_archive")
