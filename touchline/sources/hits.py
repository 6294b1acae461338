"""Reading hit exports and forcing them to the one hit schema.

Hit files come from several collectors and periods. Their layouts drift: a
column can be missing, carry another type (a text ``goal``), or there can be
extra columns. Every job therefore reads its input and passes it through
:func:`conform_hits`, which keeps exactly the eleven columns the path jobs
use, by name, with fixed types. Periods with incompatible layouts are read
separately, conformed one by one and stacked with :func:`stack_hits`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The hit schema the path jobs work on: name and Spark type, in output order.
HIT_SCHEMA = T.StructType(
    [
        T.StructField("ProjectID", T.LongType()),
        T.StructField("ClientID", T.StringType()),
        T.StructField("HitTimeStamp", T.LongType()),
        T.StructField("ga_sourcemedium", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("adr_typenum", T.StringType()),
        T.StructField("adr_profile", T.StringType()),
        T.StructField("ga_location", T.StringType()),
        T.StructField("goal", T.LongType()),
        T.StructField("src", T.StringType()),
    ]
)
HIT_COLUMNS = [f.name for f in HIT_SCHEMA.fields]


def read_hits(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or more Parquet paths or globs, merging their footers.

    A column that only some files have is null in the others. Files whose
    column types conflict cannot be merged; read those with
    :func:`read_hit_period` and stack the conformed frames instead.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def read_hit_period(spark: SparkSession, path: str) -> DataFrame:
    """Read a single period's Parquet export (any file name, e.g. ``.parquet.gzip``)."""
    return spark.read.format("parquet").load(path)


def to_long(c: Column, dtype: T.DataType) -> Column:
    """Cast a column to bigint without failing on bad values.

    Integral types cast directly. Text and fractional values go through a wide
    decimal, so ``"5"`` and ``"5.0"`` give 5, while ``"5.5"``, ``""`` and
    ``"x"`` give null instead of failing the job or silently truncating.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("bigint")
    d = c.try_cast(T.DecimalType(38, 18))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def to_string(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    return c.try_cast("string")


def conform_hits(raw: DataFrame) -> DataFrame:
    """Keep the eleven hit columns by name, with their fixed types.

    Missing columns become null, unknown columns are dropped and text values
    are passed on unchanged (no trimming or case folding).
    """
    return raw.select(*conformed_columns(raw))


def conformed_columns(raw: DataFrame) -> list[Column]:
    """The eleven hit columns of ``raw`` as expressions with their fixed types."""
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in HIT_SCHEMA.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        dtype = present[field.name]
        conv = to_long(src, dtype) if isinstance(field.dataType, T.LongType) else to_string(src, dtype)
        cols.append(conv.alias(field.name))
    return cols


def stack_hits(frames: Iterable[DataFrame], origins: Iterable[str] | None = None) -> DataFrame:
    """Stack separately conformed hit frames, keeping repeats (UNION ALL).

    With ``origins`` each row is tagged with the name of the frame it came from.
    """
    frames = [conform_hits(f) for f in frames]
    if origins is not None:
        frames = [f.withColumn("origin", F.lit(o)) for f, o in zip(frames, origins, strict=True)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_path(base_dir: str, name: str) -> str:
    """Location of a named hit table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_named_tables(spark: SparkSession, base_dir: str, names: Sequence[str]) -> DataFrame:
    """Read the named tables of a folder, conform each and stack them."""
    return stack_hits(read_hit_period(spark, table_path(base_dir, n)) for n in names)
