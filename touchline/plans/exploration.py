"""Reports that explain the path counts: where journeys branch, and what a run's parameters change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.time import MS_PER_DAY
from touchline.operators import journeys, paths, touches
from touchline.params import STEP_SEPARATOR, PathParams, chain_params
from touchline.plans import chain
from touchline.plans.history import hit_history
from touchline.plans.standard import read_current
from touchline.session import checkpoint_ready


def beginnings(found: DataFrame) -> DataFrame:
    """How many paths reach each beginning, and how many of those convert, there or later.

    ``found`` has one row per path with ``steps`` and ``converted``. A path of n
    steps has n beginnings, whose texts together grow with the square of n.
    Beginnings are therefore counted by a 128-bit digest, and each text is
    written out once at the end, from one path that has it.
    """
    checkpoint_ready(found.sparkSession)
    whole = found.groupBy("steps").agg(F.count(F.lit(1)).alias("n"), F.count_if("converted").alias("won"))
    whole = whole.withColumn("path", F.unhex(F.md5(F.to_json("steps")))).checkpoint()

    text = F.array_join(F.slice("steps", 1, F.col("length")), STEP_SEPARATOR)
    reached = whole.select("*", F.explode(F.sequence(F.lit(1), F.size("steps"))).alias("length"))
    reached = reached.select("path", "length", "n", "won", F.when(F.col("length") == F.size("steps"), F.col("won")).otherwise(0).alias("closed"), F.unhex(F.md5(text)).alias("key"))
    counts = reached.groupBy("key").agg(
        F.min(F.struct("path", "length")).alias("_from"), F.sum("n").alias("reached"), F.sum("won").alias("converting"), F.sum("closed").alias("conversions")
    )
    named = counts.select("_from.*", "reached", "converting", "conversions").join(whole.select("path", "steps"), "path")
    return named.select(text.alias("beginning"), "reached", "converting", "conversions", (F.col("converting") / F.col("reached")).alias("rate"))


def journey_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beginnings of the paths of every visitor seen in the usual report window."""
    p = chain_params()
    t = touches.select_touches(read_current(spark, data_dir), p)
    seen = touches.filter_report_window(t, p).select("ClientID").distinct()
    numbered = journeys.number_journeys(t, p.start_ms, p.finish_ms, clients=seen, cohort_only=False)
    return beginnings(paths.converting_paths(journeys.trim_to_open_journey(numbered)))


def coverage_by_lookback(hits: DataFrame, params: PathParams) -> DataFrame:
    """For each number of days searched before the window: converting paths that stay whole, and touches lost.

    A touch needs the days from the window's start back to it, rounded up, and
    a path as many as its earliest touch. Both are counted per number of days,
    so the running totals work on one row a day of the lookback.
    """
    numbered = journeys.trim_to_open_journey(chain.chain_numbered(hits, params))
    need = F.greatest(F.lit(0), F.ceil((F.lit(params.start_ms) - F.col("HitTimeStamp")) / F.lit(MS_PER_DAY)))
    parts = numbered.groupBy("ClientID", "path_no", need.alias("need")).agg(F.count(F.lit(1)).alias("touches"), F.max("is_conversion").alias("converts"))
    path = Window.partitionBy("ClientID", "path_no")
    parts = parts.select("need", "touches", F.max("converts").over(path).alias("converted"), (F.max("need").over(path) == F.col("need")).alias("longest"))
    days = parts.where("converted").groupBy("need").agg(F.sum("touches").alias("touches"), F.count_if("longest").alias("paths"))

    all_days = Window.orderBy("need")
    so_far, later = all_days.rowsBetween(Window.unboundedPreceding, 0), all_days.rowsBetween(1, Window.unboundedFollowing)
    totals = days.select(
        "need",
        F.coalesce(F.lead("need").over(all_days) - 1, F.col("need")).alias("_until"),
        F.sum("paths").over(so_far).alias("whole_paths"),
        F.sum("paths").over(all_days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
        F.coalesce(F.sum("touches").over(later), F.lit(0)).alias("lost_touches"),
    )
    # Days that no touch needs give the same figures as the day before them.
    every_day = F.explode(F.sequence("need", "_until")).alias("lookback_days")
    return totals.select(every_day, "whole_paths", (F.col("whole_paths") / F.col("_all")).alias("share"), "lost_touches")


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far back the usual run has to search, over the clean hit history."""
    return coverage_by_lookback(hit_history(spark, data_dir), chain_params())


def paths_with_and_without(hits: DataFrame, params: PathParams, product: str) -> DataFrame:
    """Pairs of a conversion's path over all hits and its path over one product section's, with their count.

    Touches are numbered once over all hits. The section's journeys keep that
    order, and the closing touch's number tells which two paths belong together.
    """
    checkpoint_ready(hits.sparkSession)
    t = touches.select_touches(hits, params, carry=("ga_location",))
    order = [*journeys.ORDER_COLUMNS, "ga_location"]
    numbered = journeys.number_journeys(t, params.start_ms, params.finish_ms, clients=touches.converting_clients(hits, params), order=order)
    numbered = numbered.checkpoint()

    def closed(rows: DataFrame, place: str, name: str) -> DataFrame:
        steps = F.sort_array(F.collect_list(F.struct(place, "channel")))
        found = journeys.trim_to_open_journey(rows).groupBy("ClientID", "path_no").agg(steps.alias("_s"), F.max("is_conversion").alias("converted"))
        return found.where("converted").select("ClientID", F.element_at("_s", -1)[place].alias("closed_by"), F.array_join("_s.channel", STEP_SEPARATOR).alias(name))

    section = touches.filter_product(numbered, product).select("ClientID", *journeys.ORDER_COLUMNS, F.col("step").alias("place"))
    section = journeys.number_journeys(section, params.start_ms, params.finish_ms, order=["place"], spread=True)
    pairs = closed(numbered, "step", "user_path").join(closed(section, "place", "product_path"), ["ClientID", "closed_by"], "left")
    return pairs.groupBy("user_path", "product_path").agg(F.count(F.lit(1)).alias("count"))


def product_path_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the usual run's paths change when only the cards section's hits are kept."""
    return paths_with_and_without(read_current(spark, data_dir), chain_params(), "cards")
