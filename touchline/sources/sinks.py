"""Writers for the report tables.

Reports are written as CSV with a header, replacing earlier output of the
same run. A report is first written beside its place and moved there when it
is complete. The output it replaces is moved to ``_replaced`` in the same parent
folder, where readers find it should a stop fall between the two moves. Summary tables (path counts, outcomes) have one row per distinct
path and go to part files in rank order; the detail table has one row per
conversion. Either is one file by default, through a last one-partition step
so that everything upstream still runs in parallel, or many when it is large.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.fs import child_names, exists, move

REPLACED = "_replaced"
STAGED = "_staged"

# CSV options that keep text exact: Spark's writer trims leading and trailing
# spaces by default, which would merge channels such as "google / cpc " and
# "google / cpc", and doubled quotes are safe beside backslashes.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}

# The writer leaves a null cell empty and quotes an empty text. Readers tell them
# apart when null is written as something no report holds.
_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00", "multiLine": "true"}


def publish_folder(spark: SparkSession, complete: str, target: str) -> None:
    """Put a complete folder in the place of ``target``, which is set aside if it exists."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    if exists(spark, target):
        number = 1 + max((int(n) for n in child_names(spark, f"{parent}/{REPLACED}")), default=0)
        move(spark, target, f"{parent}/{REPLACED}/{number:08d}/{name}")
    move(spark, complete, target)


def latest_output(spark: SparkSession, path: str) -> str:
    """The folder that holds the last complete output of ``path``."""
    if exists(spark, path):
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    for number in sorted(child_names(spark, f"{parent}/{REPLACED}"), reverse=True):
        if exists(spark, f"{parent}/{REPLACED}/{number}/{name}"):
            return f"{parent}/{REPLACED}/{number}/{name}"
    return path


def _csv(df: DataFrame, path: str) -> None:
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staged = f"{parent}/{STAGED}/{uuid.uuid4().hex}"
    df.write.options(**CSV_OPTIONS).csv(staged)
    publish_folder(df.sparkSession, staged, path)


def read_report_csv(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """Read reports written by these writers, text kept exact: empty text and line breaks included."""
    paths = [latest_output(spark, p) for p in ([path] if isinstance(path, str) else path)]
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(paths)


def write_ranked_csv(ranked: DataFrame, path: str, single_file: bool = True) -> None:
    """An already ordered table as CSV: one part file in that order, or ordered parts."""
    _csv(ranked.coalesce(1) if single_file else ranked, path)


def write_details_csv(details: DataFrame, path: str, single_file: bool = True) -> None:
    """Path details as CSV; one file through a final exchange, or one per partition."""
    _csv(details.repartition(1) if single_file else details, path)


def run_output_path(output_prefix: str, run_name: str) -> str:
    """Folder of one run's counts: the run name as a sub-folder of the prefix."""
    return f"{output_prefix.rstrip('/')}/{run_name}"
