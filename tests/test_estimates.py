"""Estimates against exact answers, within the error each one promises."""

import pandas as pd
import pytest
from compare import duck

from touchline.operators import approx
from touchline.plans import estimates, standard_sql


@pytest.fixture(scope="module")
def con(sample_dir):
    return duck(sample_dir)


def test_clients_per_channel_within_5_percent(spark, sample_dir, con):
    exact = dict(
        con.execute(
            f"SELECT {standard_sql.CHANNEL_SQL} AS channel, count(DISTINCT ClientID) FROM hits "
            "WHERE src IN ('adriver','seizmik','ga','bq') AND ClientID IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["channel"]: r["clients_estimate"] for r in estimates.approx_clients_per_channel(spark, sample_dir).collect()}
    assert set(got) == set(exact)
    for ch, n in exact.items():
        assert abs(got[ch] - n) <= 0.05 * n


def test_cohort_size_within_2_percent(spark, sample_dir, con):
    exact = {
        (p, m): n
        for p, m, n in con.execute(
            "SELECT ProjectID, strftime(make_timestamp(HitTimeStamp * 1000), '%Y-%m'), count(DISTINCT ClientID) FROM hits "
            "WHERE ProjectID IS NOT NULL AND ClientID IS NOT NULL AND src IN ('adriver','bq','seizmik') AND goal = 5 "
            "AND HitTimeStamp >= 1735689600000 AND HitTimeStamp < 1746057600000 GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r["ProjectID"], r["month"]): r["clients_estimate"] for r in estimates.approx_cohort_size(spark, sample_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.02 * n


def test_quantile_ranks(spark, sample_dir, con):
    durations = sorted(
        int(t.split("=>")[-1]) - int(t.split("=>")[0])
        for (t,) in con.execute(f"SELECT timeline FROM ({standard_sql.CHAIN_PATH_DETAILS_SQL})").fetchall()
    )
    n = len(durations)
    got = {r["q"]: r["value_ms"] for r in estimates.approx_time_to_conversion_quantiles(spark, sample_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        lo = sum(d < v for d in durations)
        hi = sum(d <= v for d in durations)
        assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_paths_bounds(spark, sample_dir, con):
    exact = dict(con.execute(standard_sql.CHAIN_REPORT_SQL).fetchall())
    total = sum(exact.values())
    got = {r["user_path"]: r["count_estimate"] for r in estimates.approx_top_paths(spark, sample_dir).collect()}
    assert len(got) <= 20
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for p, c in exact.items():
        if c > twentieth + 0.002 * total:
            assert p in got


def test_misra_gries_error_bound(spark):
    # Skewed made-up stream: one value holds a third of the rows.
    values = ["hot"] * 3000 + [f"v{i % 700}" for i in range(6000)] + [f"rare{i}" for i in range(1000)]
    df = spark.createDataFrame(pd.DataFrame({"user_path": values})).repartition(4)
    got = {r["user_path"]: r["count_estimate"] for r in approx.heavy_hitters(df, "user_path", top=5, k=50).collect()}
    n = len(values)
    assert "hot" in got
    assert 3000 - n / 51 <= got["hot"] <= 3000
