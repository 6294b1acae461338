"""Physical plans: pushdown, pruning, no Python in the path jobs, and a heavy visitor spread over tasks."""

import contextlib
import io
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators import journeys
from touchline.plans import chain, standard
from touchline.params import chain_params


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def window_nodes(plan: str) -> list[str]:
    """The Arguments line of every Window node of a formatted plan."""
    return re.findall(r"\) Window\n(?:.*\n)*?Arguments: (.*)\n", plan)


@pytest.fixture(scope="module")
def chain_plan(spark, sample_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield plan_text(chain.chain_report(standard.read_current(spark, sample_dir), chain_params()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_filters_reach_the_scan(chain_plan):
    assert "PushedFilters: [IsNotNull(ProjectID), EqualTo(ProjectID,2), In(src, [adriver,bq,seizmik])" in chain_plan
    assert "GreaterThanOrEqual(HitTimeStamp,1561939200000), LessThan(HitTimeStamp,1743465600000)" in chain_plan


def test_only_used_columns_are_read(chain_plan):
    for unused in ("page_url", "loaded_at", "hit_id"):
        assert unused not in chain_plan


def test_no_python_in_the_path_plan(chain_plan):
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in chain_plan


def test_touch_windows_are_split_by_bucket(chain_plan):
    numbering = [a for a in window_nodes(chain_plan) if "row_number()" in a]
    assert numbering
    for args in numbering:
        partition_spec = args.rsplit("], [", 2)[1]
        assert "_bucket" in partition_spec and "ClientID" in partition_spec


def test_no_unpartitioned_window(chain_plan):
    nodes = window_nodes(chain_plan)
    assert nodes
    for args in nodes:
        assert "], [], [" not in args and not args.rstrip().endswith("], []")


def made_up_skewed_touches(spark, hot_rows=20_000, clients=300):
    # Made-up touches: one visitor holds most rows, with ties in time.
    rnd = random.Random(5)
    rows = []
    base = 1_740_787_200_000
    for i in range(hot_rows):
        t = base + rnd.randrange(0, 5 * 86_400_000) // 1000 * 1000
        rows.append(("hot", t, rnd.random() < 0.02, rnd.choice(["a", "b", "c"])))
    for c in range(clients):
        for j in range(rnd.randrange(1, 8)):
            rows.append((f"c{c}", base + rnd.randrange(0, 5 * 86_400_000), rnd.random() < 0.2, rnd.choice(["a", "b"])))
    return spark.createDataFrame(rows, "ClientID string, HitTimeStamp long, is_conversion boolean, channel string")


def test_heavy_visitor_is_spread_and_numbered_exactly(spark):
    t = made_up_skewed_touches(spark)
    start, finish = 1_740_787_200_000 + 86_400_000, 1_740_787_200_000 + 4 * 86_400_000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered = journeys.number_journeys(t, start, finish, cohort_only=False)
        parts = numbered.where("ClientID = 'hot'").select(F.spark_partition_id()).distinct().count()
        got = sorted((r["ClientID"], r["step"], r["HitTimeStamp"], r["is_conversion"], r["channel"], r["path_no"], r["carried"]) for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert parts > 1

    w = Window.partitionBy("ClientID").orderBy("HitTimeStamp", "is_conversion", "channel")
    conv = F.col("is_conversion").cast("long")
    plain = t.select(
        "ClientID", F.row_number().over(w).alias("step"), "HitTimeStamp", "is_conversion", "channel",
        F.coalesce(F.sum(conv).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("path_no"),
        F.sum(F.when(F.col("HitTimeStamp") < start, conv).otherwise(0)).over(Window.partitionBy("ClientID")).alias("carried"),
    )
    want = sorted(tuple(r) for r in plain.collect())
    assert got == want


def test_chain_report_is_one_job_plan(spark, sample_dir):
    df = chain.chain_report(standard.read_current(spark, sample_dir), chain_params())
    assert "Exchange" in plan_text(df)


def test_converters_are_chosen_before_the_journeys_are_shuffled(spark, sample_dir):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            chain.chain_report(standard.read_current(spark, sample_dir), chain_params()).explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    plan = out.getvalue()
    # Plans are printed from the last step to the first.
    numbering, dealt, cohort = plan.index("row_number()"), plan.index("REPARTITION_BY_COL"), plan.index("LeftSemi")
    assert numbering < dealt < cohort
    assert re.search(r"hashpartitioning\(ClientID#\d+, _bucket#\d+L?, \d+\), REPARTITION_BY_COL", plan)
