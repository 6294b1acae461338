"""Running the chain job for every valid submitted request, resumably.

All runs are computed in one plan. Runs that select the same hits (project,
platforms, tables, product, goals) share their journeys, and every converting
path goes to the runs whose window holds its conversion.

Writing is resumable. Each run's counts go to ``<base>/<output_path>/<run
name>`` and its details to ``<base>/<output_path>/_details/<run name>``. The
paths of all pending runs are staged once as a table, and the folders of all
runs are written from it together. Complete folders are then moved to their
places run by run, and each run is noted in a ledger. A restart skips runs that
the ledger last saw with the same parameters and redoes the rest, so a stop at
any point leaves every run's last complete output in place.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.channels import channel_col
from touchline.operators import journeys, paths
from touchline.session import state_dir
from touchline.params import DEFAULT_LOOKBACK, TRANSIT_GOAL, day_start_ms
from touchline.sources import hits as hit_io
from touchline.sources import sinks
from touchline.sources.fs import delete_own, exists, write_text
from touchline.sources.requests import parse_requests, validate_requests

LEDGER_DIR = "_completed_runs"
REJECTED_DIR = "_rejected_requests"
DETAILS_DIR = "_details"
STAGING_DIR = "_staging"
RUN_KEYS = ("run_name", "ClientID")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(hit_io.table_path(data_dir, "run_requests"))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per submitted request: valid or not, why, and its checked parameters."""
    return validate_requests(read_requests(spark, data_dir))


def batch_runs(requests: DataFrame, lookback: str = DEFAULT_LOOKBACK) -> DataFrame:
    """One row per distinct run name of the valid requests, with epoch bounds.

    Requests sharing a run name write to the same folder, so the latest
    submission (then the highest request id) is the one that stands.
    """
    valid = parse_requests(requests).where("valid")
    w = Window.partitionBy("run_name").orderBy(F.desc("submitted_at"), F.desc("request_id"))
    latest = valid.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    day_ms = F.lit(86_400_000)
    return latest.select(
        "run_name",
        "project_id",
        "goals",
        "sources",
        "product",
        "tables",
        "output_path",
        (F.unix_date("date_start").cast("bigint") * day_ms).alias("start_ms"),
        (F.unix_date("date_finish").cast("bigint") * day_ms).alias("finish_ms"),
        F.lit(day_start_ms(lookback)).alias("lookback_ms"),
    ).withColumn("run_key", F.xxhash64(F.to_json(F.struct("*"))))


# What decides the touches of a run; runs that agree in all of it share their journeys.
SELECTION = ("project_id", "goals", "sources", "product", "tables", "lookback_ms")


def _selection_id() -> F.Column:
    return F.xxhash64(*[F.to_json(F.struct(c)) for c in SELECTION])


def batch_touches(hits_by_origin: DataFrame, selections: DataFrame) -> DataFrame:
    """Touches of every selection: hits matched to the runs they can feed."""
    h = hits_by_origin.where(F.col("ClientID").isNotNull() & F.col("HitTimeStamp").isNotNull())
    r = selections
    goal = F.coalesce(F.col("goal"), F.lit(TRANSIT_GOAL))
    cond = (
        (h["ProjectID"] == r["project_id"])
        & F.array_contains(r["sources"], h["src"])
        & F.array_contains(r["tables"], h["origin"])
        & (h["HitTimeStamp"] >= r["lookback_ms"])
        & (h["HitTimeStamp"] < r["finish_ms"])
        & (r["product"].isNull() | (h["ga_location"] == r["product"]))
        & ((goal == F.lit(TRANSIT_GOAL)) | F.array_contains(r["goals"], goal))
    )
    return h.join(r, cond, "inner").select(
        "selection",
        "ClientID",
        "HitTimeStamp",
        (goal != F.lit(TRANSIT_GOAL)).alias("is_conversion"),
        channel_col(strict=True).alias("channel"),
        "start_ms",
        "finish_ms",
    )


def batch_paths(hits_by_origin: DataFrame, runs: DataFrame) -> DataFrame:
    """Converting paths of every run.

    A path depends on the touches since the conversion before it, not on a
    run's window, so the journeys of a selection are numbered once over all
    of its runs' windows and each path goes to the runs whose window holds
    its conversion.
    """
    runs = runs.withColumn("selection", _selection_id())
    first = [F.first(c).alias(c) for c in SELECTION]
    selections = runs.groupBy("selection").agg(*first, F.min("start_ms").alias("start_ms"), F.max("finish_ms").alias("finish_ms"))
    t = batch_touches(hits_by_origin, selections)
    keys = ("selection", "ClientID")
    cohort = t.where(F.col("is_conversion") & (F.col("HitTimeStamp") >= F.col("start_ms"))).select(*keys).distinct()
    numbered = journeys.number_journeys(t, F.col("start_ms"), F.col("finish_ms"), keys=keys, clients=cohort)
    closed = paths.converting_paths(journeys.trim_to_open_journey(numbered), keys=keys).where("converted")
    closed = closed.withColumn("_at", F.element_at("times", -1))
    windows = runs.select("run_name", F.col("selection").alias("_selection"), "start_ms", "finish_ms")
    inside = (F.col("selection") == F.col("_selection")) & (F.col("_at") >= F.col("start_ms")) & (F.col("_at") < F.col("finish_ms"))
    return closed.join(windows, inside).drop("selection", "_selection", "_at", "start_ms", "finish_ms")


def batch_details(hits_by_origin: DataFrame, runs: DataFrame) -> DataFrame:
    return paths.path_details(batch_paths(hits_by_origin, runs), keys=RUN_KEYS)


def batch_counts(hits_by_origin: DataFrame, runs: DataFrame) -> DataFrame:
    """run_name, user_path, count for every run in one plan."""
    return paths.path_counts(batch_details(hits_by_origin, runs), by=("run_name",))


def hits_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both hit tables, conformed and tagged with the table name requests use."""
    return hit_io.stack_hits(
        [
            hit_io.read_hit_period(spark, hit_io.table_path(data_dir, "hits")),
            hit_io.read_hit_period(spark, hit_io.table_path(data_dir, "hit_archive")),
        ],
        origins=["hits", "hit_archive"],
    )


def request_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path counts of every valid request's run, computed together (nothing written)."""
    runs = batch_runs(read_requests(spark, data_dir))
    return batch_counts(hits_with_origin(spark, data_dir), runs)


# -- resumable writing ---------------------------------------------------------


@dataclass
class BatchResult:
    completed: list[str]
    skipped: list[str]
    remaining: list[str]


LEDGER_SCHEMA = T.StructType([T.StructField("run_name", T.StringType()), T.StructField("run_key", T.LongType()), T.StructField("completed_at", T.TimestampType())])


def completed_runs(spark: SparkSession, base: str) -> DataFrame:
    """The last completion of every run name, with a key made of all parameters it ran with."""
    ledger = f"{base.rstrip('/')}/{LEDGER_DIR}"
    if not exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    entries = spark.read.schema(LEDGER_SCHEMA).json(ledger)
    return entries.groupBy("run_name").agg(F.max_by("run_key", "completed_at").alias("run_key"), F.max("completed_at").alias("completed_at"))


def _write_all_runs(staged: DataFrame, names: list[str], folder: str) -> None:
    """Details and ranked counts of all runs in two jobs, one sub-folder ``run=<place in names>`` for each run."""
    numbers = staged.sparkSession.createDataFrame(list(enumerate(names)), "run int, run_name string")
    rows = staged.join(numbers, "run_name").drop("run_name")
    # Rebalancing gives small runs one file each and parts the rows of large ones.
    details = rows.select("run", "ClientID", "user_path", "timeline").hint("rebalance", "run")
    details.write.partitionBy("run").options(**sinks.CSV_OPTIONS).csv(f"{folder}/details")
    ranked = paths.path_counts(rows, by=("run",)).repartition("run").sortWithinPartitions("run", F.desc("count"), "user_path")
    ranked.write.partitionBy("run").options(**sinks.CSV_OPTIONS).csv(f"{folder}/counts")


def run_batch(spark: SparkSession, data_dir: str, base: str, *, max_runs: int | None = None) -> BatchResult:
    """Run every valid request not yet completed, writing counts and details per run.

    Rejected requests are written with their reasons to ``<base>/_rejected_requests``.

    The paths of all chosen runs are computed in one plan and staged once as
    a Parquet table (a written table cuts the lineage, so a lost executor costs
    a stage, not the batch). The number of Spark jobs doesn't depend on the number
    of runs. ``max_runs`` bounds how many runs this invocation takes on; a
    later call continues with the rest, in run-name order.
    """
    base = base.rstrip("/")
    requests = read_requests(spark, data_dir)
    validate_requests(requests).where(~F.col("valid")).select("request_id", "error").write.mode("overwrite").parquet(
        f"{base}/{REJECTED_DIR}"
    )
    runs = batch_runs(requests)
    # A later request may use a run's name with other parameters; its output replaces the earlier one.
    done = completed_runs(spark, base).select("run_name", "run_key", F.lit(True).alias("done"))
    known = runs.join(done, ["run_name", "run_key"], "left").select("run_name", "run_key", "output_path", "done").collect()
    skipped = sorted(r["run_name"] for r in known if r["done"])
    todo = sorted((r for r in known if not r["done"]), key=lambda r: r["run_name"])
    take = todo if max_runs is None else todo[:max_runs]
    left = [r["run_name"] for r in todo[len(take) :]]
    if not take:
        return BatchResult([], skipped, left)
    names = [r["run_name"] for r in take]

    staging = f"{base}/{STAGING_DIR}/{uuid.uuid4().hex}"
    batch_details(hits_with_origin(spark, data_dir), runs.where(F.col("run_name").isin(names))).write.parquet(f"{staging}/paths")
    _write_all_runs(spark.read.parquet(f"{staging}/paths"), names, staging)
    headers = {"details": "ClientID,user_path,timeline", "counts": "user_path,count"}
    for number, run in enumerate(take):
        out_dir = f"{base}/{run['output_path'].strip('/')}"
        for kind, target in (("details", f"{out_dir}/{DETAILS_DIR}/{run['run_name']}"), ("counts", f"{out_dir}/{run['run_name']}")):
            folder = f"{staging}/{kind}/run={number}"
            if not exists(spark, folder):  # a run without any path
                write_text(spark, f"{folder}/part-00000.csv", headers[kind] + "\n")
            write_text(spark, f"{folder}/_SUCCESS", "")
            sinks.publish_folder(spark, folder, target)
        now = dt.datetime.now(dt.timezone.utc)
        entry = {"run_name": run["run_name"], "run_key": run["run_key"], "completed_at": now.isoformat()}
        write_text(spark, f"{base}/{LEDGER_DIR}/{uuid.uuid4().hex}.json", json.dumps(entry))
    delete_own(spark, staging)
    return BatchResult(names, skipped, left)


def read_batch_output(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """The counts of every run completed with its present parameters, read back from their folders in one scan."""
    base = base.rstrip("/")
    runs = batch_runs(read_requests(spark, data_dir)).join(completed_runs(spark, base), ["run_name", "run_key"])
    folders = [f"{base}/{r['output_path'].strip('/')}/{r['run_name']}" for r in runs.select("run_name", "output_path").collect()]
    if not folders:
        return spark.createDataFrame([], "run_name string, user_path string, count bigint")
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    name = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return sinks.read_report_csv(spark, folders, "user_path string, count bigint").select(name.alias("run_name"), "user_path", "count")


def resumed_request_batch(spark: SparkSession, data_dir: str, first_runs: int = 3) -> DataFrame:
    """The request batch stopped after ``first_runs`` runs and restarted until done.

    Both invocations write to one fresh folder under the session's state
    folder; the result is what the run folders hold at the end, which equals
    :func:`request_batch_counts` however the work was split.
    """
    base = state_dir(spark, "request-batch")
    run_batch(spark, data_dir, base, max_runs=first_runs)
    while run_batch(spark, data_dir, base).remaining:
        pass
    return read_batch_output(spark, data_dir, base)


def request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole request batch into a fresh folder and return the counts its runs wrote."""
    base = state_dir(spark, "request-batch")
    run_batch(spark, data_dir, base)
    return read_batch_output(spark, data_dir, base)


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested run, its goal hits: reported as conversions, or lost to which filter."""
    runs = batch_runs(read_requests(spark, data_dir))
    h = hits_with_origin(spark, data_dir).where(F.col("goal").isNotNull())
    of_run = (
        (F.col("ProjectID") == F.col("project_id"))
        & F.array_contains("tables", F.col("origin"))
        & F.array_contains("goals", F.col("goal"))
        & (F.col("HitTimeStamp") >= F.col("start_ms"))
        & (F.col("HitTimeStamp") < F.col("finish_ms"))
    )
    fate = (
        F.when(~F.coalesce(F.array_contains("sources", F.col("src")), F.lit(False)), "other_source")
        .when(F.col("product").isNotNull() & ~F.col("ga_location").eqNullSafe(F.col("product")), "other_product")
        .when(F.col("ClientID").isNull(), "no_client")
        .otherwise("reported")
    )
    counted = h.join(runs, of_run).groupBy("run_name").agg(
        F.count(F.lit(1)).alias("goal_rows"),
        *[F.count_if(fate == name).alias(name) for name in ("other_source", "other_product", "no_client", "reported")],
    )
    return runs.select("run_name").join(counted, "run_name", "left").fillna(0)
