"""Path analytics and attribution with the usual chain parameters, as (spark, data_dir) functions.

These build on the chain job's converting paths: their lengths and
durations, per-client summaries, channel activity, moves between channels
and several ways to credit conversions to channels. Reports covering many
runs (every project, every month, before and after late data) number all
journeys of all runs in one plan, keyed by run, rather than looping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.channels import AD_SOURCE
from touchline.operators import attribution, journeys, paths, touches
from touchline.params import TRANSIT_GOAL, chain_params, day_start_ms, month_bounds
from touchline.plans import chain
from touchline.plans.standard import converting_paths, read_current
from touchline.session import checkpoint_ready
from touchline.sources import hits as hit_io

# Months of the current export, for the monthly reporting run.
REPORT_MONTHS = ("2025-01", "2025-02", "2025-03", "2025-04")

# Load time before which hits count as on time for the restatement report.
FIRST_CUTOFF = "2025-04-02"


def _converted_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return converting_paths(spark, data_dir).where(F.col("converted"))


def path_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting paths and distinct clients per path length."""
    p = _converted_paths(spark, data_dir)
    return p.groupBy(F.size("steps").cast("bigint").alias("steps")).agg(
        F.count(F.lit(1)).alias("paths"), F.count_distinct("ClientID").alias("clients")
    )


def time_to_conversion_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path text: conversions and min, max and mean time from first touch to conversion."""
    p = _converted_paths(spark, data_dir).select(
        paths.render_path().alias("user_path"),
        (F.element_at("times", -1) - F.element_at("times", 1)).alias("_d"),
    )
    g = p.groupBy("user_path").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.min("_d").alias("min_ms"),
        F.max("_d").alias("max_ms"),
        F.sum("_d").alias("_sum"),
    )
    return g.select(
        "user_path", "conversions", "min_ms", "max_ms",
        (F.col("_sum").cast("double") / F.col("conversions").cast("double")).alias("avg_ms"),
    )


def client_path_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort client: converting paths, touches, open-tail length, first touch, last conversion."""
    p = converting_paths(spark, data_dir)
    n = F.size("steps").cast("bigint")
    return p.groupBy("ClientID").agg(
        F.count_if("converted").alias("conversions"),
        F.sum(n).alias("touches"),
        F.coalesce(F.sum(F.when(~F.col("converted"), n)), F.lit(0)).cast("bigint").alias("tail_touches"),
        F.min(F.element_at("times", 1)).alias("first_ms"),
        F.max(F.when(F.col("converted"), F.element_at("times", -1))).alias("last_conversion_ms"),
    )


def channel_touch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel over the trimmed journeys: touches, conversions, clients."""
    t = journeys.trim_to_open_journey(chain.chain_numbered(read_current(spark, data_dir), chain_params()))
    return t.groupBy("channel").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if("is_conversion").alias("conversions"),
        F.count_distinct("ClientID").alias("clients"),
    )


def channel_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.transition_counts(converting_paths(spark, data_dir))


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.first_touch(converting_paths(spark, data_dir))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.last_touch(converting_paths(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.linear(converting_paths(spark, data_dir))


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.markov_removal(converting_paths(spark, data_dir))


# -- many runs in one plan ---------------------------------------------------


def _all_projects_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting paths and open tails of every project's cohort, journeys keyed by (project, client)."""
    hits = read_current(spark, data_dir)
    p = chain_params()
    lower, upper = touches.run_bounds(p, "lookback")
    t = hits.where(F.col("ProjectID").isNotNull())
    t = touches.filter_sources(t, p.sources)
    t = touches.filter_time(t, lower, upper)
    t = touches.filter_goals(t, p.goals).where(F.col("ClientID").isNotNull())
    t = t.select(
        "ProjectID", "ClientID", "HitTimeStamp",
        (F.coalesce("goal", F.lit(TRANSIT_GOAL)) != F.lit(TRANSIT_GOAL)).alias("is_conversion"),
        touches.channel_col(strict=True).alias("channel"),
    )
    keys = ("ProjectID", "ClientID")
    cohort = t.where(F.col("is_conversion") & (F.col("HitTimeStamp") >= F.lit(p.start_ms))).select(*keys).distinct()
    numbered = journeys.number_journeys(t, p.start_ms, p.finish_ms, keys=keys, clients=cohort)
    return paths.converting_paths(journeys.trim_to_open_journey(numbered), keys=keys)


def all_projects_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain report of every project at once: journeys keyed by (project, client)."""
    ps = _all_projects_paths(spark, data_dir)
    return paths.path_counts(paths.path_details(ps, keys=("ProjectID", "ClientID")), by=("ProjectID",))


def all_projects_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome table over the chain job's journeys for every project at once.

    Per project and path text: converting and non-converting occurrences
    (null instead of 0) and the share of that project's converting paths. The
    per-path table is checkpointed once; the per-project totals (one row per
    project) are joined back by project.
    """
    ps = _all_projects_paths(spark, data_dir)
    pivot = ps.groupBy("ProjectID", paths.render_path().alias("paths")).agg(
        F.sum(F.when(F.col("converted"), F.lit(1))).cast("bigint").alias("true"),
        F.sum(F.when(~F.col("converted"), F.lit(1))).cast("bigint").alias("false"),
    )
    checkpoint_ready(spark)
    stable = pivot.checkpoint(eager=True)
    totals = stable.groupBy("ProjectID").agg(F.sum("true").cast("double").alias("_total"))
    return stable.join(totals, "ProjectID").select(
        "ProjectID", "paths", "true", "false", F.try_divide(F.col("true").cast("double"), F.col("_total")).alias("share")
    )


def top_paths_per_project(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent converting paths of each project.

    ``row_number() <= top`` lets Spark cut each project to ``top`` rows per
    partition before the shuffle (a window group limit), so a large project
    does not move all its paths to one task.
    """
    counts = all_projects_path_counts(spark, data_dir)
    w = Window.partitionBy("ProjectID").orderBy(F.desc("count"), F.asc("user_path"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("ProjectID", "rank", "user_path", "count")


def monthly_path_counts(spark: SparkSession, data_dir: str, months=REPORT_MONTHS) -> DataFrame:
    """The chain report for each month, each with its own window and carry-in.

    A converting path holds the touches since the conversion before it, in
    whatever month they lie, so journeys are numbered once and every path
    belongs to the month of its closing conversion.
    """
    p = chain_params(start=month_bounds(months[0])[0], finish=month_bounds(months[-1])[1])
    closed = chain.chain_paths(read_current(spark, data_dir), p).where("converted")
    at, month = F.element_at("times", -1), F.lit(None)
    for name in months:
        start, finish = (day_start_ms(d) for d in month_bounds(name))
        month = F.when((at >= start) & (at < finish), F.lit(name)).otherwise(month)
    dated = closed.withColumn("month", month).where(F.col("month").isNotNull())
    return paths.path_counts(dated.select("month", paths.render_path().alias("user_path")), by=("month",))


def late_data_restatement(spark: SparkSession, data_dir: str, cutoff: str = FIRST_CUTOFF) -> DataFrame:
    """How the chain report changes once hits loaded after ``cutoff`` are included."""
    raw = spark.read.parquet(hit_io.table_path(data_dir, "hits"))
    early = raw.where(F.col("loaded_at") < F.timestamp_millis(F.lit(day_start_ms(cutoff))))
    p = chain_params()
    first = chain.chain_report(hit_io.conform_hits(early), p).withColumnRenamed("count", "count_first")
    final = chain.chain_report(hit_io.conform_hits(raw), p).withColumnRenamed("count", "count_final")
    j = first.join(final, "user_path", "full_outer")
    a = F.coalesce("count_first", F.lit(0))
    b = F.coalesce("count_final", F.lit(0))
    return j.select("user_path", a.alias("count_first"), b.alias("count_final"), (b - a).alias("change"))


def path_dedup_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain report as stored, without exact repeats, and without re-deliveries too."""
    p = chain_params()
    raw = touches.filter_sources(touches.filter_project(spark.read.parquet(hit_io.table_path(data_dir, "hits")), p.project_id), p.sources)
    raw = touches.filter_goals(touches.filter_lookback_window(raw, p), p.goals)
    # Rows with one id carry the same hit, so it doesn't matter which of them stays.
    tables = {
        "count_stored": raw,
        "count_no_repeats": raw.dropDuplicates(["hit_id", "loaded_at"]),
        "count_no_duplicates": raw.dropDuplicates(["hit_id"]),
    }
    stacked = None
    for name, rows in tables.items():
        counts = chain.chain_report(hit_io.conform_hits(rows), p).withColumn("version", F.lit(name))
        stacked = counts if stacked is None else stacked.unionByName(counts)
    sums = [F.coalesce(F.sum(F.when(F.col("version") == name, F.col("count"))), F.lit(0)).alias(name) for name in tables]
    return stacked.groupBy("user_path").agg(*sums).select(
        "*",
        (F.col("count_stored") - F.col("count_no_repeats")).alias("repeat_effect"),
        (F.col("count_no_repeats") - F.col("count_no_duplicates")).alias("redelivery_effect"),
    )


def channel_path_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting paths per platform of the closing touch, over site hits and the platforms' own conversions."""
    p = chain_params()
    tables = [hit_io.read_hits(spark, hit_io.table_path(data_dir, name)) for name in ("hits", "ad_conversions")]
    hits = hit_io.stack_hits(tables).where(F.col("ClientID").isNotNull())
    t = touches.filter_sources(touches.filter_project(hits, p.project_id), p.sources)
    t = touches.flag_conversions(touches.filter_goals(touches.filter_lookback_window(t, p), p.goals))
    t = t.select("ClientID", "HitTimeStamp", "is_conversion", touches.channel_col(strict=True).alias("channel"), "src")
    numbered = journeys.number_journeys(
        t, p.start_ms, p.finish_ms, clients=touches.converting_clients(hits, p), order=[*journeys.ORDER_COLUMNS, "src"]
    )
    steps = F.sort_array(F.collect_list(F.struct("step", "channel", "src")))
    closed = journeys.trim_to_open_journey(numbered).groupBy("ClientID", "path_no").agg(steps.alias("_s"), F.max("is_conversion").alias("converted"))
    closed = closed.where("converted").select("ClientID", F.element_at("_s", -1)["src"].alias("src"), F.col("_s.channel").alias("steps"))
    return closed.groupBy("src", paths.render_path().alias("user_path")).agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("ClientID").alias("clients")
    )


def cohort_retention(spark: SparkSession, data_dir: str, months=REPORT_MONTHS) -> DataFrame:
    """Per project and pair of months: how many of the earlier month's converters convert in the later one.

    A client's months are bits of one number, so no client is joined with itself.
    """
    p = chain_params(start=month_bounds(months[0])[0], finish=month_bounds(months[-1])[1])
    hits = touches.filter_report_window(touches.filter_sources(read_current(spark, data_dir), p.sources), p)
    hits = hits.where(F.col("goal").isin(*p.goals) & F.col("ClientID").isNotNull() & F.col("ProjectID").isNotNull())
    month = F.lit(0)
    for k, name in enumerate(months):
        month = F.when(F.col("HitTimeStamp") >= day_start_ms(month_bounds(name)[0]), F.lit(1 << k)).otherwise(month)
    clients = hits.groupBy("ProjectID", "ClientID").agg(F.bit_or(month).alias("_months"))
    pairs = [(a, b) for b in range(len(months)) for a in range(b)]
    pair = F.explode(F.array(*[F.struct(F.lit(months[a]).alias("a"), F.lit(months[b]).alias("b"), F.lit(1 << a).alias("was"), F.lit(1 << b).alias("again")) for a, b in pairs]))
    held = clients.select("ProjectID", "_months", pair.alias("_p")).where(F.col("_months").bitwiseAND(F.col("_p.was")) > 0)
    returned = F.count_if(F.col("_months").bitwiseAND(F.col("_p.again")) > 0)
    found = held.groupBy("ProjectID", F.col("_p.a").alias("cohort_month"), F.col("_p.b").alias("later_month")).agg(
        F.count(F.lit(1)).alias("clients"), returned.alias("returning")
    )
    return found.withColumn("share", F.col("returning") / F.col("clients"))


def ad_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and converters per project and number of ad contacts before the first conversion."""
    p = chain_params()
    hits = touches.filter_goals(touches.filter_sources(read_current(spark, data_dir), p.sources), p.goals)
    hits = touches.flag_conversions(touches.filter_report_window(hits, p)).where(F.col("ClientID").isNotNull() & F.col("ProjectID").isNotNull())
    client = ["ProjectID", "ClientID"]
    # Contacts of one instant are counted first; only the counts meet the client's first conversion.
    contact = (F.col("src") == AD_SOURCE) & ~F.col("is_conversion")
    moments = hits.groupBy(*client, "HitTimeStamp").agg(F.count_if(contact).alias("n"))
    first = hits.where("is_conversion").groupBy(*client).agg(F.min("HitTimeStamp").alias("first"))
    before = F.col("first").isNull() | (F.col("HitTimeStamp") <= F.col("first"))
    per_client = moments.join(first, client, "left").groupBy(*client).agg(
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("contacts"), F.max(F.col("first").isNotNull()).alias("converted")
    )
    found = per_client.groupBy("ProjectID", "contacts").agg(F.count(F.lit(1)).alias("clients"), F.count_if("converted").alias("converters"))
    return found.withColumn("rate", F.col("converters") / F.col("clients"))
