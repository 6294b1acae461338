"""From conformed hits to touches, and the cohort of converting clients.

A touch is a hit of the run's project and platforms, inside the run's time
range, whose goal is either a target goal (a conversion) or none (transit).
Hits on other goals are dropped rather than turned into transit touches.
Every filter here is a comparison with a literal, so it reaches the Parquet
scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.channels import channel_col
from touchline.params import TRANSIT_GOAL, PathParams

TOUCH_COLUMNS = ["ClientID", "HitTimeStamp", "goal", "is_conversion", "channel"]


def filter_project(hits: DataFrame, project_id: int) -> DataFrame:
    return hits.where(F.col("ProjectID") == F.lit(project_id))


def filter_time(hits: DataFrame, lower_ms: int | None, upper_ms: int | None) -> DataFrame:
    """Keep ``lower_ms <= HitTimeStamp < upper_ms``; a missing bound is open."""
    cond = F.col("HitTimeStamp").isNotNull()
    if lower_ms is not None:
        cond = cond & (F.col("HitTimeStamp") >= F.lit(lower_ms))
    if upper_ms is not None:
        cond = cond & (F.col("HitTimeStamp") < F.lit(upper_ms))
    return hits.where(cond)


def filter_sources(hits: DataFrame, sources) -> DataFrame:
    """Keep the listed platforms, compared as exact text."""
    return hits.where(F.col("src").isin(*sources))


def filter_product(hits: DataFrame, product: str | None) -> DataFrame:
    """Keep one product section (exact text); ``None`` keeps everything."""
    if product is None:
        return hits
    return hits.where(F.col("ga_location") == F.lit(product))


def filter_report_window(hits: DataFrame, params: PathParams) -> DataFrame:
    """Keep ``start <= HitTimeStamp < finish`` (both local midnights of the run's zone)."""
    return filter_time(hits, params.start_ms, params.finish_ms)


def filter_lookback_window(hits: DataFrame, params: PathParams) -> DataFrame:
    """Keep ``lookback <= HitTimeStamp < finish``; the report window when the lookback is off."""
    return filter_time(hits, *run_bounds(params, "lookback"))


def goal_or_transit() -> Column:
    return F.coalesce(F.col("goal"), F.lit(TRANSIT_GOAL)).alias("goal")


def fill_transit_goal(hits: DataFrame) -> DataFrame:
    """Show a missing goal as -1, the transit goal."""
    return hits.withColumn("goal", goal_or_transit())


def filter_goals(hits: DataFrame, goals) -> DataFrame:
    """Keep target-goal and transit hits; a null goal counts as transit."""
    return hits.where(F.col("goal").isNull() | F.col("goal").isin(*goals, TRANSIT_GOAL))


def flag_conversions(hits: DataFrame) -> DataFrame:
    """Mark every remaining hit with a goal other than transit as a conversion."""
    return hits.withColumn("is_conversion", F.coalesce(F.col("goal"), F.lit(TRANSIT_GOAL)) != F.lit(TRANSIT_GOAL))


def run_bounds(params: PathParams, mode: str) -> tuple[int | None, int | None]:
    """Time range of the touches a run uses.

    * ``lookback``: from the lookback day (or the window start when the
      lookback is off) to the window end; the chain job.
    * ``window``: the report window only.
    * ``from_start``: from the window start with no end; the outcome job.
    * ``from_start_clipped``: the report window, reached through the outcome
      job's rules.
    * ``any_time``: no time bound at all (live tracking of open paths).
    """
    if mode == "lookback":
        lower = params.lookback_ms if params.lookback_ms is not None else params.start_ms
        return lower, params.finish_ms
    if mode in ("window", "from_start_clipped"):
        return params.start_ms, params.finish_ms
    if mode == "from_start":
        return params.start_ms, None
    if mode == "any_time":
        return None, None
    raise ValueError(f"unknown touch range: {mode}")


def select_touches(
    hits: DataFrame, params: PathParams, mode: str = "lookback", *, keep_null_clients: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The touch table of a run: filtered, goal-normalised, labelled hits.

    Columns: ClientID, HitTimeStamp, goal (null shown as -1), is_conversion,
    channel, and those of the hits named in ``carry``. Repeated hits stay
    separate touches.
    """
    lower, upper = run_bounds(params, mode)
    t = filter_project(hits, params.project_id)
    t = filter_sources(t, params.sources)
    t = filter_time(t, lower, upper)
    t = filter_product(t, params.product)
    t = filter_goals(t, params.goals)
    if not keep_null_clients:
        t = t.where(F.col("ClientID").isNotNull())
    t = flag_conversions(fill_transit_goal(t))
    return t.select("ClientID", "HitTimeStamp", "goal", "is_conversion", channel_col(strict=True).alias("channel"), *carry)


def converting_clients(hits: DataFrame, params: PathParams) -> DataFrame:
    """The cohort: distinct non-null clients with a target goal inside the window.

    The product filter applies here as it does to every hit of the run.
    """
    t = filter_project(hits, params.project_id)
    t = filter_sources(t, params.sources)
    t = filter_report_window(t, params)
    t = filter_product(t, params.product)
    return t.where(F.col("goal").isin(*params.goals) & F.col("ClientID").isNotNull()).select("ClientID").distinct()


def cohort_size(hits: DataFrame, params: PathParams) -> DataFrame:
    """One row: the number of cohort clients and of their in-window conversion hits."""
    t = filter_project(hits, params.project_id)
    t = filter_sources(t, params.sources)
    t = filter_report_window(t, params)
    t = filter_product(t, params.product)
    t = t.where(F.col("goal").isin(*params.goals) & F.col("ClientID").isNotNull())
    return t.agg(F.count_distinct("ClientID").alias("clients"), F.count(F.lit(1)).alias("conversions"))


def cohort_hits(touches: DataFrame, clients: DataFrame) -> DataFrame:
    """Touches of cohort clients only: a left semi join on ClientID.

    No broadcast hint: the cohort grows with the data, so adaptive execution
    decides from its measured size, and splits a hot client's partition.
    """
    return touches.join(clients, on="ClientID", how="left_semi")
