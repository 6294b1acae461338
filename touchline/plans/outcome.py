"""The outcome job: converting and non-converting occurrences and share per path.

It stacks the current hit export with the archived one, takes the clients who
reached a target goal inside the report window, and follows their touches
from the window start on, with no end (later conversions count too) unless
``clipped``. Each conversion closes a converting path; what follows a
client's last conversion is its one non-converting path. Per path text it
reports both counts (null instead of 0) and the share of all conversions.

Note that only converting clients are followed, so ``false`` counts the open
tails of converters: ``true / (true + false)`` is not a conversion rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import journeys, paths, touches
from touchline.operators.journeys import DEFAULT_BUCKET_MS
from touchline.params import PathParams
from touchline.sources import hits as hit_io
from touchline.sources import sinks


def outcome_touches(hits: DataFrame, params: PathParams, *, clipped: bool = False) -> DataFrame:
    """Touches from the window start on; ``clipped`` also stops them at the window end.

    The outcome job takes a product name but applies no product filter, so
    ad and mobile hits (which carry no product section) stay in its paths.
    """
    t = journeys.trim_to_window_start(touches.select_touches(hits, params.with_(product=None), "any_time"), params.start_ms)
    return touches.filter_time(t, None, params.finish_ms) if clipped else t


def outcome_paths(hits: DataFrame, params: PathParams, *, clipped: bool = False, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    numbered = journeys.number_journeys(
        outcome_touches(hits, params, clipped=clipped),
        params.start_ms,
        params.finish_ms,
        clients=touches.converting_clients(hits, params.with_(product=None)),
        bucket_ms=bucket_ms,
    )
    return paths.converting_paths(numbered)


def outcome_report(hits: DataFrame, params: PathParams, *, clipped: bool = False, **kw) -> DataFrame:
    """paths, true, false, share over conformed (and stacked) hits."""
    p = outcome_paths(hits, params, clipped=clipped, **kw)
    return paths.path_share(paths.path_outcome_pivot(p))


def read_current_and_archive(spark: SparkSession, current_path: str, archive_path: str) -> DataFrame:
    """Read the two periods separately and stack them after conforming each."""
    return hit_io.stack_hits([hit_io.read_hit_period(spark, current_path), hit_io.read_hit_period(spark, archive_path)])


def run_outcome_job(spark: SparkSession, current_path: str, archive_path: str, params: PathParams, output_path: str, *, clipped: bool = False) -> str:
    """Run the outcome job and write one ranked CSV with header to ``output_path``."""
    hits = read_current_and_archive(spark, current_path, archive_path)
    sinks.write_ranked_csv(paths.rank_outcomes(outcome_report(hits, params, clipped=clipped)), output_path)
    return output_path
