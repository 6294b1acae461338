"""The chain job: converting paths of the cohort with timelines, and path counts.

For one project and report window it finds the clients who reached a target
goal inside the window, rebuilds their journeys from the lookback day on,
drops what closed before the window, cuts the rest after each conversion and
reports every converting path with its hit times, plus how often each channel
sequence ended in a conversion.

The whole job is one lazy plan per output: filters reach the Parquet scan,
the cohort comes from the same bucket pass that numbers the journeys, and no
rows pass through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import journeys, paths, touches
from touchline.operators.journeys import DEFAULT_BUCKET_MS
from touchline.params import PathParams
from touchline.sources import hits as hit_io
from touchline.session import checkpoint_dir, checkpoint_ready
from touchline.sources import sinks


def chain_touches(hits: DataFrame, params: PathParams, *, lookback: bool = True) -> DataFrame:
    """Touches of the chain job: from the lookback day (or the window start) to the window end."""
    return touches.select_touches(hits, params, "lookback" if lookback else "window")


def chain_numbered(hits: DataFrame, params: PathParams, *, lookback: bool = True, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Cohort touches with journey step and path numbers."""
    return journeys.number_journeys(
        chain_touches(hits, params, lookback=lookback),
        params.start_ms,
        params.finish_ms,
        clients=touches.converting_clients(hits, params),
        bucket_ms=bucket_ms,
    )


def chain_paths(hits: DataFrame, params: PathParams, *, lookback: bool = True, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Converting paths and open tails after the carry-in trim, as arrays."""
    numbered = chain_numbered(hits, params, lookback=lookback, bucket_ms=bucket_ms)
    return paths.converting_paths(journeys.trim_to_open_journey(numbered))


def chain_path_details(hits: DataFrame, params: PathParams, **kw) -> DataFrame:
    """One row per conversion of the cohort in the window: ClientID, user_path, timeline."""
    return paths.path_details(chain_paths(hits, params, **kw))


def chain_report(hits: DataFrame, params: PathParams, **kw) -> DataFrame:
    """How often each channel sequence ended in a target goal: user_path, count."""
    return paths.path_counts(chain_path_details(hits, params, **kw))


def chain_outcomes(hits: DataFrame, params: PathParams, **kw) -> DataFrame:
    """Outcome table over the chain job's journeys: paths, true, false, share."""
    p = chain_paths(hits, params, **kw)
    return paths.path_share(paths.path_outcome_pivot(p))


def run_chain_job(
    spark: SparkSession,
    hit_paths: str | Sequence[str],
    params: PathParams,
    output_prefix: str,
    details_path: str,
    *,
    single_details_file: bool = True,
) -> str:
    """Run the chain job end to end and return the folder of the path counts.

    Reads the hit files (merging their schemas), conforms them, writes the
    path details to ``details_path`` and the ranked counts to
    ``<output_prefix>/<run name>``; a rerun replaces both. Parameters are
    validated when ``params`` is built, before any data is read.
    """
    hits = hit_io.conform_hits(hit_io.read_hits(spark, hit_paths))
    details = chain_path_details(hits, params)
    return write_chain_outputs(details, params, output_prefix, details_path, single_details_file=single_details_file)


def write_chain_outputs(
    details: DataFrame,
    params: PathParams,
    output_prefix: str,
    details_path: str | None,
    *,
    single_details_file: bool = True,
) -> str:
    """Write path details and ranked counts of one run; the details are computed once.

    With a checkpoint folder set on the session the details are checkpointed
    there first, otherwise they are persisted for the two writes.
    """
    out = sinks.run_output_path(output_prefix, params.run_name)
    if details_path is None:
        sinks.write_ranked_csv(paths.rank_path_counts(paths.path_counts(details)), out)
        return out
    spark = details.sparkSession
    if checkpoint_dir(spark) is not None or spark.sparkContext.getCheckpointDir():
        checkpoint_ready(spark)
        # A reliable checkpoint in the shared folder: both outputs read it, and a
        # lost executor does not send the journeys back to be rebuilt.
        stable = details.checkpoint(eager=True)
        sinks.write_details_csv(stable, details_path, single_file=single_details_file)
        sinks.write_ranked_csv(paths.rank_path_counts(paths.path_counts(stable)), out)
        return out
    details = details.persist()
    try:
        sinks.write_details_csv(details, details_path, single_file=single_details_file)
        sinks.write_ranked_csv(paths.rank_path_counts(paths.path_counts(details)), out)
    finally:
        details.unpersist()
    return out
