"""Totals that must agree between reports: runs and their goal hits, credit and conversions."""

from datetime import datetime

from pyspark.sql import functions as F

from touchline.plans import analytics, batch, history


def test_reported_goal_hits_are_the_runs_conversions(spark, sample_dir):
    found = {r.run_name: r for r in batch.run_reconciliation(spark, sample_dir).collect()}
    counts = batch.request_batch_counts(spark, sample_dir).groupBy("run_name").agg(F.sum("count").alias("n"))
    counts = {r.run_name: r.n for r in counts.collect()}
    assert {k: r.reported for k, r in found.items() if r.reported} == counts and counts
    assert all(r.goal_rows == r.other_source + r.other_product + r.no_client + r.reported for r in found.values())


def test_each_credit_sums_to_the_days_conversions(spark, sample_dir):
    hits = history.hit_history(spark, sample_dir)
    want = hits.where("goal > -1 AND HitTimeStamp >= 1561939200000").groupBy("ProjectID", "goal").count()
    want = {(r.ProjectID, r.goal): r["count"] for r in want.collect()}
    sums = history.channel_credit_daily(spark, sample_dir).groupBy("ProjectID", "goal").agg(
        F.sum("first_touch").alias("first"), F.sum("last_touch").alias("last"), F.round(F.sum("linear"), 6).alias("linear"), F.sum("assisted").alias("assisted")
    )
    found = {(r.ProjectID, r.goal): r for r in sums.collect()}
    assert {k: r.first for k, r in found.items()} == {k: r["last"] for k, r in found.items()} == {k: r.linear for k, r in found.items()} == want
    assert any(r.assisted for r in found.values())


def test_credit_of_a_hand_traced_journey(spark):
    rows = [(1, "c", 1, "x", None), (1, "c", 2, "y", None), (1, "c", 3, "x", 5), (1, "c", 4, "y", 7), (1, "d", 5, "x", None)]
    base = 1_740_787_200_000
    hits = spark.createDataFrame([(p, c, base + t, s, g, "bq") for p, c, t, s, g in rows], "ProjectID long, ClientID string, HitTimeStamp long, ga_sourcemedium string, goal long, src string")
    for name in ("utm_source", "utm_medium", "adr_typenum", "adr_profile"):
        hits = hits.withColumn(name, F.lit(None).cast("string"))
    got = {(r.goal, r.channel): (r.first_touch, r.last_touch, round(r.linear, 9), r.assisted) for r in history.daily_credit(hits).collect()}
    assert got == {(5, "x"): (1, 1, 0.666666667, 1), (5, "y"): (0, 0, 0.333333333, 1), (7, "x"): (1, 0, 0.333333333, 1), (7, "y"): (0, 1, 0.666666667, 1)}


def test_credit_is_the_same_for_journeys_in_one_task_and_spread_ones(spark, sample_dir, monkeypatch):
    hits = history.hit_history(spark, sample_dir)
    found = []
    for longest in (0, 30, 10**9):
        monkeypatch.setattr(history, "LONG_JOURNEY", longest)
        credit = history.daily_credit(hits).withColumn("linear", F.round("linear", 6))
        found.append(credit.select(F.count(F.lit(1)), F.sum(F.xxhash64(*credit.columns).cast("decimal(38,0)"))).first())
    assert found[0] == found[1] == found[2] and found[0][0] > 1000


def test_short_journeys_are_moved_once_for_all_goals(spark):
    numbered = history._numbered_together(
        spark.createDataFrame([(1, "a", 1, "x", 5)], "ProjectID long, ClientID string, HitTimeStamp long, channel string, target long")
    )
    plan = history._path_shares(numbered)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_archived_hits_are_dropped_only_where_a_current_one_equals_them(spark):
    # Made-up hits: equal content with nulls, one that differs in a key, one outside the archive's period, and repeats.
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in history.hit_io.HIT_SCHEMA.fields)

    def hit(number, at, origin, goal=None, profile=None):
        return (2, "c", at, "x", None, None, None, profile, None, goal, "bq", number, datetime(2025, 1, 1), origin)

    rows = [hit(1, 10, "hits"), hit(2, 90, "hits"), hit(None, 10, "hit_archive", profile="p"), hit(None, 10, "hit_archive", goal=5)]
    rows += [hit(None, 20, "hit_archive"), hit(None, 20, "hit_archive"), hit(None, 20, "hit_archive", profile="p")]
    merged = history.merge_exports(spark.createDataFrame(rows, f"{columns}, hit_id long, loaded_at timestamp, origin string"))
    got = sorted((r.HitTimeStamp, r.origin, r.goal or 0, r.adr_profile or "") for r in merged.collect())
    assert got == [(10, "hit_archive", 5, ""), (10, "hits", 0, ""), (20, "hit_archive", 0, ""), (20, "hit_archive", 0, "p"), (90, "hits", 0, "")]


def test_platform_counts_cover_both_tables(spark, sample_dir):
    found = analytics.channel_path_counts_by_source(spark, sample_dir).groupBy("src").agg(F.sum("count").alias("n"))
    want = None
    for table in ("hits", "ad_conversions"):
        rows = spark.read.parquet(f"{sample_dir}/{table}.parquet").where(
            "ProjectID = 2 AND goal = 5 AND ClientID IS NOT NULL AND src IN ('adriver', 'bq', 'seizmik') AND HitTimeStamp >= 1740787200000 AND HitTimeStamp < 1743465600000"
        ).select("src")
        want = rows if want is None else want.union(rows)
    assert {r.src: r.n for r in found.collect()} == {r.src: r["count"] for r in want.groupBy("src").count().collect()}
