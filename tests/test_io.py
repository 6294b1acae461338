"""Reading drifting hit files and writing reports, in fresh temporary folders."""

import csv
import glob
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from touchline.params import PathParams
from touchline.plans import chain, outcome
from touchline.sources import hits as hit_io
from touchline.sources import sinks

PARAMS = PathParams(project_id=2, start="2019-10-01", finish="2019-11-01", goals=(5,), sources=("adriver", "bq"))
OCT = 1569888000000


def _rows(n_clients=3):
    out = []
    for c in range(n_clients):
        out.append((2, f"c{c}", OCT + 1000 * c, "A", None, None, None, "p", None, None, "bq"))
        out.append((2, f"c{c}", OCT + 1000 * c + 10, "B", None, None, None, "p", None, 5, "bq"))
    return out


def test_merged_read_fills_missing_columns(spark, tmp_path):
    a = spark.createDataFrame(_rows(), hit_io.HIT_SCHEMA).drop("adr_profile")
    b = spark.createDataFrame(_rows(), hit_io.HIT_SCHEMA).withColumn("extra", F.lit(1))
    a.write.parquet(str(tmp_path / "p1"))
    b.write.parquet(str(tmp_path / "p2"))
    merged = hit_io.conform_hits(hit_io.read_hits(spark, [str(tmp_path / "p1"), str(tmp_path / "p2")]))
    assert merged.columns == hit_io.HIT_COLUMNS
    assert merged.count() == 12
    assert merged.where(F.col("adr_profile").isNull()).count() == 6


def test_gzip_named_files_read_as_parquet(spark, tmp_path):
    df = spark.createDataFrame(_rows(), hit_io.HIT_SCHEMA)
    df.coalesce(1).write.parquet(str(tmp_path / "out"))
    part = glob.glob(str(tmp_path / "out" / "part-*.parquet"))[0]
    target = tmp_path / "test_2019_10.parquet.gzip"
    os.link(part, target)
    assert hit_io.read_hit_period(spark, str(target)).count() == 6
    assert hit_io.read_hits(spark, str(tmp_path / "*.parquet.gzip")).count() == 6


def test_conflicting_types_need_separate_conforming(spark, tmp_path):
    long_goal = spark.createDataFrame(_rows(), hit_io.HIT_SCHEMA)
    double_goal = long_goal.withColumn("goal", F.col("goal").cast("double"))
    long_goal.write.parquet(str(tmp_path / "a"))
    double_goal.write.parquet(str(tmp_path / "b"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        hit_io.read_hits(spark, [str(tmp_path / "a"), str(tmp_path / "b")]).collect()
    stacked = hit_io.stack_hits([spark.read.parquet(str(tmp_path / "a")), spark.read.parquet(str(tmp_path / "b"))])
    assert stacked.where(F.col("goal") == 5).count() == 6


def _read_csv(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    assert len(parts) == 1
    with open(parts[0], newline="") as fh:
        return list(csv.reader(fh))


def test_chain_job_writes_and_rerun_replaces(spark, tmp_path):
    src = tmp_path / "hits"
    spark.createDataFrame(_rows(3), hit_io.HIT_SCHEMA).write.parquet(str(src))
    out = chain.run_chain_job(spark, str(src), PARAMS, str(tmp_path / "reports"), str(tmp_path / "details"))
    assert out.endswith("/2_2019-10-01_2019-11-01_null_5")
    assert _read_csv(out) == [["user_path", "count"], ["A=>B", "3"]]
    assert len(_read_csv(str(tmp_path / "details"))) == 4

    spark.createDataFrame(_rows(1), hit_io.HIT_SCHEMA).write.mode("overwrite").parquet(str(src))
    chain.run_chain_job(spark, str(src), PARAMS, str(tmp_path / "reports"), str(tmp_path / "details"))
    assert _read_csv(out) == [["user_path", "count"], ["A=>B", "1"]]
    assert len(_read_csv(str(tmp_path / "details"))) == 2


def test_outcome_job_writes_ranked_csv(spark, tmp_path):
    rows = _rows(2) + [(2, "c0", OCT + 99999, "C", None, None, None, "p", None, None, "bq")]
    current = tmp_path / "current"
    archive = tmp_path / "archive"
    spark.createDataFrame(rows, hit_io.HIT_SCHEMA).write.parquet(str(current))
    spark.createDataFrame(_rows(1), hit_io.HIT_SCHEMA).withColumn("goal", F.col("goal").cast("string")).drop(
        "adr_typenum", "adr_profile"
    ).write.parquet(str(archive))
    out = outcome.run_outcome_job(spark, str(current), str(archive), PARAMS, str(tmp_path / "outcomes"))
    got = _read_csv(out)
    assert got[0] == ["paths", "true", "false", "share"]
    # c0 is in both exports, so its hits repeat: A, A, B*, B*, then C.
    assert [r[:3] for r in got[1:]] == [["A=>A=>B", "1", ""], ["A=>B", "1", ""], ["B", "1", ""], ["C", "", "1"]]
    assert float(got[1][3]) == pytest.approx(1 / 3)


def test_ranked_writer_keeps_order(spark, tmp_path):
    df = spark.createDataFrame([("b", 1), ("a", 3), ("c", 3), ("d", 2)], "user_path string, count long")
    from touchline.operators.paths import rank_path_counts

    sinks.write_ranked_csv(rank_path_counts(df.repartition(3)), str(tmp_path / "r"))
    assert _read_csv(str(tmp_path / "r"))[1:] == [["a", "3"], ["c", "3"], ["d", "2"], ["b", "1"]]


def test_reports_keep_text_exactly(spark, tmp_path):
    texts = ["", " ", "a\nb", "a\r\nb", 'say "x", y', "back\\slash\\", "\\", '"', "ends =>", "канал"]
    rows = [(t, k, None) for k, t in enumerate(texts)]
    sinks.write_ranked_csv(spark.createDataFrame(rows, "user_path string, count long, other long"), str(tmp_path / "r"))
    got = sinks.read_report_csv(spark, str(tmp_path / "r"), "user_path string, count long, other long")
    assert sorted((r.count_, r.user_path, r.other) for r in got.withColumnRenamed("count", "count_").collect()) == [(k, t, None) for t, k, _ in rows]
