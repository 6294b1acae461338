"""Cutting journeys into paths, and the path tables built on them.

Each conversion closes a path made of the touches since the previous
conversion and itself; the touches after a client's last conversion form one
non-converting path. Paths are grouped by (client, path number), so a heavy
client's journey is spread over as many groups as it has paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.params import STEP_SEPARATOR
from touchline.session import checkpoint_ready


def converting_paths(numbered: DataFrame, *, keys: tuple[str, ...] = ("ClientID",), renumber: bool = True) -> DataFrame:
    """One row per path: ``steps`` (channels), ``times`` and ``converted``.

    ``path_no`` counts the journey's paths from 0; with ``renumber`` the count
    starts after the conversions carried in from before the window.
    """
    key = F.col("path_no") - F.col("carried") if renumber else F.col("path_no")
    g = numbered.groupBy(*keys, key.alias("path_no")).agg(
        F.sort_array(F.collect_list(F.struct("step", "HitTimeStamp", "channel"))).alias("_s"),
        F.max("is_conversion").alias("converted"),
    )
    return g.select(
        *keys,
        "path_no",
        F.col("_s.channel").alias("steps"),
        F.col("_s.HitTimeStamp").alias("times"),
        "converted",
    )


def render_path(steps_col: str = "steps") -> F.Column:
    return F.array_join(F.col(steps_col), STEP_SEPARATOR)


def render_timeline(times_col: str = "times") -> F.Column:
    return F.array_join(F.transform(times_col, lambda x: x.cast("string")), STEP_SEPARATOR)


def path_timelines(paths: DataFrame) -> DataFrame:
    """Each path's hit times joined with ``=>``, step for step with its channels."""
    return paths.withColumn("timeline", render_timeline())


def outcome_rows(paths: DataFrame) -> DataFrame:
    """One row per path: ``status`` (converting or not) and the path text, as the outcome tables count them."""
    return paths.select(F.col("converted").alias("status"), render_path().alias("paths"))


def path_details(paths: DataFrame, keys: tuple[str, ...] = ("ClientID",)) -> DataFrame:
    """Converting paths as text: the journey key, user_path, timeline."""
    return path_timelines(paths.where(F.col("converted"))).select(*keys, render_path().alias("user_path"), "timeline")


def non_converting_paths(paths: DataFrame) -> DataFrame:
    """Each client's open tail after its last conversion, as text."""
    return paths.where(~F.col("converted")).select(
        "ClientID", render_path().alias("user_path"), render_timeline().alias("timeline")
    )


def path_counts(details: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Conversions per path text; a client repeating a path counts each time."""
    return details.groupBy(*by, "user_path").agg(F.count(F.lit(1)).alias("count"))


def rank_path_counts(counts: DataFrame) -> DataFrame:
    """Most frequent path first, ties by path text."""
    return counts.orderBy(F.desc("count"), F.asc("user_path"))


def path_outcome_pivot(paths: DataFrame) -> DataFrame:
    """Converting and non-converting occurrences per path text.

    Written as two conditional sums in one grouping, which equals a pivot on
    the flag without the extra job that discovers pivot values. A count that
    would be 0 stays null, as in a pivot table.
    """
    return outcome_rows(paths).groupBy("paths").agg(
        F.sum(F.when(F.col("status"), F.lit(1))).cast("bigint").alias("true"),
        F.sum(F.when(~F.col("status"), F.lit(1))).cast("bigint").alias("false"),
    )


def total_conversions(paths: DataFrame) -> DataFrame:
    """One row: converting paths and all paths."""
    return paths.agg(
        F.count_if(F.col("converted")).alias("conversions"),
        F.count(F.lit(1)).alias("paths"),
    )


def path_share(pivot: DataFrame) -> DataFrame:
    """Add each path's share of all converting paths.

    The pivot has one row per distinct path text and is used twice (its rows
    and its total), so it is checkpointed once to the session's checkpoint
    folder; otherwise Spark would rebuild every journey for the total. The
    denominator is the sum of ``true``, a scalar subquery evaluated once.
    """
    checkpoint_ready(pivot.sparkSession)
    stable = pivot.checkpoint(eager=True)
    total = stable.agg(F.sum("true").cast("double")).scalar()
    return stable.select(
        "paths",
        "true",
        "false",
        F.try_divide(F.col("true").cast("double"), total).alias("share"),
    )


def rank_outcomes(outcomes: DataFrame) -> DataFrame:
    """Most conversions first (nulls last), ties by path text."""
    return outcomes.orderBy(F.desc_nulls_last("true"), F.asc("paths"))


def open_paths(numbered_all: DataFrame) -> DataFrame:
    """Each client's touches after its last conversion, when its last touch is not one.

    ``numbered_all`` is journeys numbered with the window start past every
    touch, so ``carried`` is the client's total of conversions and the open
    tail is the touches whose ``path_no`` reaches it.
    """
    return _open_rows(numbered_all.where(F.col("path_no") >= F.col("carried")), "step")


def _open_rows(tail: DataFrame, place: str) -> DataFrame:
    """One row per client from the touches of its open path, ordered by ``place``, then channel."""
    g = tail.groupBy("ClientID").agg(
        F.sort_array(F.collect_list(F.struct(place, "channel"))).alias("_s"),
        F.min("HitTimeStamp").alias("open_since_ms"),
        F.count(F.lit(1)).alias("touches"),
    )
    return g.select("ClientID", F.array_join(F.col("_s.channel"), STEP_SEPARATOR).alias("open_path"), "open_since_ms", "touches")


def last_conversions(touches: DataFrame, *more: Column) -> DataFrame:
    """Each client with the time of its last conversion as ``ended_at`` (null without one) and ``more`` aggregates."""
    return touches.groupBy("ClientID").agg(F.max(F.when(F.col("is_conversion"), F.col("HitTimeStamp"))).alias("ended_at"), *more)


def paths_since(touches: DataFrame, ends: DataFrame) -> DataFrame:
    """The open paths of the clients in ``ends``, as :func:`open_paths` gives them, from unnumbered touches.

    Transit touches at the instant of the last conversion come before it, so
    the open path is whatever is later.
    """
    transit = touches.where(~F.col("is_conversion")).select("ClientID", "HitTimeStamp", "channel")
    tail = transit.join(ends.select("ClientID", "ended_at"), "ClientID").where("ended_at IS NULL OR HitTimeStamp > ended_at")
    return _open_rows(tail, "HitTimeStamp")
