"""The path jobs with their usual parameters, as functions of (spark, data_dir).

``data_dir`` is a folder holding the hit tables as ``hits.parquet``,
``hit_archive.parquet`` and ``run_requests.parquet``. Each function returns a
lazy DataFrame; nothing is collected. The chain family uses project 2,
goal 5, platforms ``adriver``, ``bq`` and ``seizmik``, the report window
March 2025 (UTC) and the lookback from 2019-07-01; the outcome family uses
the ``adriver`` and ``bq`` platforms and follows journeys from the window
start on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.channels import KNOWN_SOURCES, channel_col
from touchline.operators import journeys, paths, touches
from touchline.params import PathParams, chain_params, outcome_params
from touchline.plans import chain, outcome
from touchline.session import state_dir
from touchline.sources import hits as hit_io
from touchline.sources import sinks


def read_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current hit table, conformed."""
    return hit_io.conform_hits(hit_io.read_hits(spark, hit_io.table_path(data_dir, "hits")))


def read_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and archived hits, each conformed, stacked with repeats kept."""
    return outcome.read_current_and_archive(
        spark, hit_io.table_path(data_dir, "hits"), hit_io.table_path(data_dir, "hit_archive")
    )


# -- conforming and labelling ------------------------------------------------


def hits_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both hit exports in the one 11-column schema, stacked, with their origin."""
    return hit_io.stack_hits(
        [
            hit_io.read_hit_period(spark, hit_io.table_path(data_dir, "hits")),
            hit_io.read_hit_period(spark, hit_io.table_path(data_dir, "hit_archive")),
        ],
        origins=["hits", "hit_archive"],
    )


def label_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel of every hit of a known platform."""
    raw = spark.read.parquet(hit_io.table_path(data_dir, "hits"))
    return raw.where(F.col("src").isin(*KNOWN_SOURCES)).select(
        "hit_id", "loaded_at", "src", channel_col(strict=True).alias("channel")
    )


# -- the chain job and its parts --------------------------------------------


def touches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain job's touch table, null clients kept."""
    return touches.select_touches(read_current(spark, data_dir), chain_params(), "lookback", keep_null_clients=True)


def converting_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return touches.converting_clients(read_current(spark, data_dir), chain_params())


def cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return touches.cohort_size(read_current(spark, data_dir), chain_params())


def cohort_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = read_current(spark, data_dir)
    p = chain_params()
    return touches.cohort_hits(touches.select_touches(hits, p, "lookback"), touches.converting_clients(hits, p))


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.chain_numbered(read_current(spark, data_dir), chain_params())


def order_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.order_touches(_numbered(spark, data_dir))


def trim_to_open_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.order_touches(journeys.trim_to_open_journey(_numbered(spark, data_dir)))


def client_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.client_journeys(_numbered(spark, data_dir))


def journey_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_channels(client_journeys(spark, data_dir))


def journey_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_timestamps(client_journeys(spark, data_dir))


def converting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.chain_paths(read_current(spark, data_dir), chain_params())


def non_converting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.non_converting_paths(converting_paths(spark, data_dir))


def path_outcome_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.path_outcome_pivot(converting_paths(spark, data_dir))


def total_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.total_conversions(converting_paths(spark, data_dir))


def chain_path_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the path details of the usual run as one CSV with header and return what it holds."""
    out = state_dir(spark, "chain-details")
    sinks.write_details_csv(chain.chain_path_details(read_current(spark, data_dir), chain_params()), out)
    return sinks.read_report_csv(spark, out, "ClientID string, user_path string, timeline string")


def run_and_read_chain_report(spark: SparkSession, data_dir: str, params: PathParams) -> DataFrame:
    """Run the whole chain job into a fresh folder and return the counts it wrote.

    Reads the hit files with merged schemas, conforms them, writes the details
    and the ranked counts under the run name, and reads the counts back.
    """
    base = state_dir(spark, "chain-job")
    out = chain.run_chain_job(spark, hit_io.table_path(data_dir, "hits"), params, f"{base}/reports", f"{base}/details")
    return sinks.read_report_csv(spark, out, "user_path string, count bigint")


def chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_and_read_chain_report(spark, data_dir, chain_params())


def chain_report_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_and_read_chain_report(spark, data_dir, chain_params(product="cards"))


def multi_goal_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_and_read_chain_report(spark, data_dir, chain_params(goals=(5, 7)))


def deduplicated_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain report after keeping one row per delivered hit id.

    Rows with the same ``hit_id`` carry the same hit, so they pass or fail the
    run's filters together: the filters are applied first (and reach the
    scan), and only the remaining rows are reduced to one per id, with
    partial aggregation before the shuffle.
    """
    p = chain_params()
    raw = spark.read.parquet(hit_io.table_path(data_dir, "hits"))
    t = touches.filter_project(raw, p.project_id)
    t = touches.filter_sources(t, p.sources)
    t = touches.filter_lookback_window(t, p)
    t = touches.filter_goals(t, p.goals)
    return chain.chain_report(hit_io.conform_hits(t.dropDuplicates(["hit_id"])), p)


# -- the outcome job and its variants ---------------------------------------


def trim_to_window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome job's touches of cohort clients, from the window start with no end."""
    hits = read_stacked(spark, data_dir)
    p = outcome_params()
    t = touches.select_touches(hits, p, "from_start")
    return touches.cohort_hits(t, touches.converting_clients(hits, p)).select(
        "ClientID", "HitTimeStamp", "is_conversion", "channel"
    )


def outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outcome job into a fresh folder and return the table it wrote."""
    out = state_dir(spark, "outcome-job")
    outcome.run_outcome_job(
        spark, hit_io.table_path(data_dir, "hits"), hit_io.table_path(data_dir, "hit_archive"), outcome_params(), out
    )
    return sinks.read_report_csv(spark, out, "paths string, true bigint, false bigint, share double")


def outcome_report_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome.outcome_report(read_stacked(spark, data_dir), outcome_params(), clipped=True)


def outcome_report_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.chain_outcomes(read_current(spark, data_dir), chain_params())


def outcome_report_window_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.chain_outcomes(read_current(spark, data_dir), chain_params(), lookback=False)


def mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain and outcome conversion counts per path on the same parameters.

    Both runs use project 2, goal 5, platforms ``adriver`` and ``bq`` and the
    current hits only; a path missing from one side counts 0 there.
    """
    hits = read_current(spark, data_dir)
    p: PathParams = chain_params(sources=("adriver", "bq"))
    chain_counts = chain.chain_report(hits, p).withColumnRenamed("count", "chain_count")
    out_paths = outcome.outcome_paths(hits, p)
    outcome_counts = paths.path_counts(paths.path_details(out_paths)).withColumnRenamed("count", "outcome_count")
    joined = chain_counts.join(outcome_counts, "user_path", "full_outer")
    c = F.coalesce(F.col("chain_count"), F.lit(0))
    o = F.coalesce(F.col("outcome_count"), F.lit(0))
    return joined.select("user_path", c.alias("chain_count"), o.alias("outcome_count"), (o - c).alias("diff"))
