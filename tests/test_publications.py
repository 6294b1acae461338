"""Published reports: late hits, days published in steps, and repeated runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.params import chain_params
from touchline.plans import chain, publications
from touchline.sources import hits as hit_io

MARCH_2 = 1_740_873_600_000


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up hits of two visitors; the second's transit touch and a conversion arrive days late."""
    rows = [
        ("u", 10, "x", None, 2), ("u", 20, "y", 5, 2),
        ("v", 10, "x", None, 4), ("v", 20, "y", 5, 3), ("v", 15, "x", 5, 6), ("w", 9, "z", None, 7),
    ]
    rows = [(2, c, MARCH_2 + t, m, g, "bq", dt.datetime(2025, 3, d, 12)) for c, t, m, g, d in rows]
    raw = spark.createDataFrame(rows, "ProjectID long, ClientID string, HitTimeStamp long, ga_sourcemedium string, goal long, src string, loaded_at timestamp")
    return raw.select(*hit_io.conformed_columns(raw), "loaded_at")


def _rows(df):
    return sorted(tuple(r) for r in df.select("user_path", "valid_from", F.coalesce("valid_to", F.lit(dt.date(9999, 1, 1))), "count").collect())


def test_steps_repeats_and_late_hits(spark, feed, tmp_path):
    def day(d):
        return dt.date(2025, 3, d)

    never = dt.date(9999, 1, 1)
    want = [
        ("x=>x", day(7), never, 1),
        ("x=>y", day(3), day(5), 1),
        ("x=>y", day(5), day(7), 2),
        ("x=>y", day(7), never, 1),
        ("y", day(4), day(5), 1),
        ("y", day(7), never, 1),
    ]
    once, steps = str(tmp_path / "once"), str(tmp_path / "steps")
    publications.publish(feed, chain_params(), once, day(8))
    assert _rows(publications.read_publications(spark, once)) == want
    for d in (4, 5, 7, 7, 8, 5):
        publications.publish(feed, chain_params(), steps, day(d))
    history = publications.read_publications(spark, steps)
    assert _rows(history) == want
    then = feed.where(F.col("loaded_at") < F.lit(dt.datetime(2025, 3, 5)))
    report = {tuple(r) for r in chain.chain_report(then, chain_params()).collect()}
    assert {tuple(r) for r in publications.report_of_day(history, day(5)).collect()} == report == {("x=>y", 2)}


def test_nothing_published(spark, tmp_path):
    assert publications.read_publications(spark, str(tmp_path / "none")).count() == 0
