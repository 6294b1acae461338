"""The incremental details store against a full rebuild."""

import random

from compare import assert_same, duck, norm
from pyspark.sql import functions as F
from touchline.params import chain_params, day_start_ms
from touchline.plans import incremental, standard_sql
from touchline.plans.chain import chain_path_details, chain_report
from touchline.sources import hits as hit_io

DETAIL = ("ClientID", "user_path", "timeline")


def rows(df, *columns):
    return sorted(norm(tuple(r)) for r in df.select(*columns or df.columns).collect())


def test_refresh_equals_rebuild(spark, sample_dir, tmp_path):
    raw = spark.read.parquet(hit_io.table_path(sample_dir, "hits"))
    cut = F.timestamp_millis(F.lit(day_start_ms("2025-03-20")))
    p = chain_params()
    store = str(tmp_path / "store")
    earlier, new = (hit_io.conform_hits(raw.where(c)) for c in (F.col("loaded_at") < cut, F.col("loaded_at") >= cut))
    incremental.build_store(spark, earlier, p, store)
    before = set(rows(incremental.read_details(spark, store)))
    assert incremental.refresh_store(spark, earlier, new, p, store) > 0
    assert rows(incremental.read_details(spark, store), *DETAIL) == rows(chain_path_details(hit_io.conform_hits(raw), p))
    assert rows(incremental.read_counts(spark, store)) == rows(chain_report(hit_io.conform_hits(raw), p))
    after = rows(incremental.read_details(spark, store))
    assert len(before & set(after)) > len(before) / 2

    # Repeating a refresh, as after a stop, changes nothing; neither does one without hits.
    assert incremental.refresh_store(spark, earlier, new, p, store) > 0
    assert rows(incremental.read_details(spark, store)) == after
    assert incremental.refresh_store(spark, hit_io.conform_hits(raw), new.where(F.lit(False)), p, store) == 0
    assert rows(incremental.read_details(spark, store)) == after


def test_one_late_hit_of_a_heavy_visitor_rewrites_one_path(spark, sample_dir, tmp_path):
    p = chain_params()
    hits = hit_io.conform_hits(spark.read.parquet(hit_io.table_path(sample_dir, "hits")))
    store = str(tmp_path / "store")
    incremental.build_store(spark, hits, p, store)
    before = set(rows(incremental.read_details(spark, store)))
    heavy = incremental.read_details(spark, store).where("ClientID = 'undefined' AND timeline LIKE '%=>%'").orderBy("closed_at").first()
    late = hits.where("ClientID = 'undefined' AND src = 'bq' AND ProjectID = 2").limit(1)
    late = late.withColumn("HitTimeStamp", F.lit(heavy["closed_at"] - 1)).withColumn("goal", F.lit(None).cast("long"))
    late = spark.createDataFrame(late.collect(), late.schema)
    assert incremental.refresh_store(spark, hits, late, p, store) == 1
    after = set(rows(incremental.read_details(spark, store)))
    assert len(after - before) == len(before - after) == 1
    assert rows(incremental.read_details(spark, store), *DETAIL) == rows(chain_path_details(hits.unionByName(late), p))


def test_refresh_query_equals_details_sql(spark, sample_dir):
    assert_same(incremental.incremental_refresh(spark, sample_dir), duck(sample_dir), standard_sql.CHAIN_PATH_DETAILS_SQL)
