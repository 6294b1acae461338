"""Hand-traced journeys: trimming, carry-in, cutting, ties and the three window modes.

Each hit below is (client, day in 2019, channel, goal); the channel is the
``ga_sourcemedium`` of a ``bq`` hit of project 2 unless noted. Parameters are
project 2, goal 5, sources adriver and bq, window October 2019, lookback
from 2019-07-01.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from touchline.operators import journeys, paths
from touchline.params import PathParams
from touchline.plans import chain, outcome
from touchline.sources.hits import HIT_SCHEMA


def ms(day: str) -> int:
    return int(datetime.fromisoformat(f"2019-{day}").replace(tzinfo=timezone.utc).timestamp() * 1000)


def hit(client, day, channel, goal=None, project=2, src="bq", location=None, time_ms=None):
    return (project, client, ms(day) if time_ms is None else time_ms, channel, None, None, None, None, location, goal, src)


JOURNEYS = [
    hit("c1", "09-10", "A"), hit("c1", "09-15", "B", 5), hit("c1", "09-20", "C"), hit("c1", "10-05", "D", 5),
    hit("c1", "10-10", "A"), hit("c1", "10-12", "B", 5), hit("c1", "10-20", "E"),
    hit("c2", "06-30", "A"), hit("c2", "07-01", "C"), hit("c2", "10-01", "D", 5),
    hit("c3", "10-03", "A"), hit("c3", "10-04", "C", 7), hit("c3", "10-06", "B", 5), hit("c3", "10-07", "B", 5),
    hit("c3", "10-25", "A"), hit("c3", "11-01", "B", 5),
    hit("c4", "10-02", "A"), hit("c4", "10-03", "B"),
    hit("c5", "09-01", "A", 5), hit("c5", "10-08", "B"), hit("c5", "11-01", "C", 5),
    hit("c6", "10-09", "A", 5, project=1), hit("c6", "10-10", "B", 5, src="ga"),
    hit("c7", "10-11", "D", -1), hit("c7", "10-12", "D", 5), hit("c7", "10-13", "A"), hit("c7", "10-14", "B"),
]

PARAMS = PathParams(project_id=2, start="2019-10-01", finish="2019-11-01", goals=(5,), sources=("adriver", "bq"))


@pytest.fixture(scope="module")
def hits(spark):
    return spark.createDataFrame(JOURNEYS, HIT_SCHEMA)


def outcome_rows(df):
    return {r["paths"]: (r["true"], r["false"]) for r in df.collect()}


def test_chain_details(spark, hits):
    got = sorted(tuple(r) for r in chain.chain_path_details(hits, PARAMS).collect())
    want = sorted(
        [
            ("c1", "C=>D", f"{ms('09-20')}=>{ms('10-05')}"),
            ("c1", "A=>B", f"{ms('10-10')}=>{ms('10-12')}"),
            ("c2", "C=>D", f"{ms('07-01')}=>{ms('10-01')}"),
            ("c3", "A=>B", f"{ms('10-03')}=>{ms('10-06')}"),
            ("c3", "B", f"{ms('10-07')}"),
            ("c7", "D=>D", f"{ms('10-11')}=>{ms('10-12')}"),
        ]
    )
    assert got == want
    assert ms("09-20") == 1568937600000


def test_outcomes_with_lookback(spark, hits):
    got = outcome_rows(chain.chain_outcomes(hits, PARAMS))
    assert got == {"A=>B": (2, 1), "C=>D": (2, None), "B": (1, None), "D=>D": (1, None), "A": (None, 1), "E": (None, 1)}


def test_outcomes_window_only(spark, hits):
    got = outcome_rows(chain.chain_outcomes(hits, PARAMS, lookback=False))
    assert got == {"A=>B": (2, 1), "D": (2, None), "B": (1, None), "D=>D": (1, None), "A": (None, 1), "E": (None, 1)}


def test_outcome_job_from_start_without_end(spark, hits):
    df = outcome.outcome_report(hits, PARAMS)
    got = outcome_rows(df)
    assert got == {"A=>B": (3, 1), "D": (2, None), "B": (1, None), "D=>D": (1, None), "E": (None, 1)}
    shares = {r["paths"]: r["share"] for r in df.collect()}
    assert shares["A=>B"] == pytest.approx(3 / 7)
    assert shares["E"] is None


def test_shares_sum_to_one(spark, hits):
    total = chain.chain_outcomes(hits, PARAMS).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0)


def hits_of(spark, rows):
    return spark.createDataFrame(rows, HIT_SCHEMA)


def details(spark, rows, params=PARAMS):
    return sorted(r["user_path"] for r in chain.chain_path_details(hits_of(spark, rows), params).collect())


def test_transit_before_conversion_at_same_instant(spark):
    assert details(spark, [hit("x", "10-02", "A", 5), hit("x", "10-02", "B")]) == ["B=>A"]


def test_tied_conversions_stay_apart(spark):
    assert details(spark, [hit("x", "10-02", "A", 5), hit("x", "10-02", "B", 5)]) == ["A", "B"]


def test_tie_before_window_is_trimmed(spark):
    rows = [hit("x", "09-20", "A", 5), hit("x", "09-20", "B"), hit("x", "10-02", "C", 5)]
    assert details(spark, rows) == ["C"]


def test_repeated_hits_are_separate_touches(spark):
    rows = [hit("x", "10-02", "A"), hit("x", "10-02", "A"), hit("x", "10-03", "B", 5)]
    assert details(spark, rows) == ["A=>A=>B"]


def test_null_client_and_time_are_dropped(spark):
    rows = [hit(None, "10-02", "A", 5), hit("x", "10-02", "A", 5, time_ms=None), hit("y", "10-03", "B", 5)]
    rows[1] = (2, "x", None, "A", None, None, None, None, None, 5, "bq")
    assert details(spark, rows) == ["B"]


def test_channel_text_with_separator_like_content_is_kept(spark):
    assert details(spark, [hit("x", "10-02", "x::_get@conv", 5)]) == ["x::_get@conv"]


def test_product_filter_applies_to_every_hit(spark):
    rows = [hit("x", "10-02", "A"), hit("x", "10-03", "B", 5, location="cards")]
    assert details(spark, rows, PARAMS.with_(product="cards")) == ["B"]
    got = outcome_rows(outcome.outcome_report(hits_of(spark, rows), PARAMS.with_(product="cards")))
    assert got == {"A=>B": (1, None)}


def test_every_journey_ends_in_conversion(spark):
    rows = [hit("x", "10-02", "A"), hit("x", "10-03", "B", 5)]
    df = chain.chain_outcomes(hits_of(spark, rows), PARAMS)
    assert df.columns == ["paths", "true", "false", "share"]
    assert [tuple(r) for r in df.collect()] == [("A=>B", 1, None, 1.0)]


def test_nobody_converts(spark):
    rows = [hit("x", "10-02", "A"), hit("x", "10-03", "B")]
    df = chain.chain_outcomes(hits_of(spark, rows), PARAMS)
    assert df.columns == ["paths", "true", "false", "share"] and df.count() == 0
    d = chain.chain_path_details(hits_of(spark, rows), PARAMS)
    assert d.columns == ["ClientID", "user_path", "timeline"] and d.count() == 0


def test_steps_and_paths_do_not_depend_on_bucket_width(spark, hits):
    def run(bucket):
        n = chain.chain_numbered(hits, PARAMS, bucket_ms=bucket)
        p = paths.converting_paths(journeys.trim_to_open_journey(n))
        return sorted((r["ClientID"], r["path_no"], tuple(r["steps"]), tuple(r["times"]), r["converted"]) for r in p.collect())

    base = run(60_000)
    assert run(1) == base
    assert run(7 * 86_400_000) == base
    assert run(10**13) == base


def test_steps_are_gapless_per_client(spark, hits):
    n = journeys.order_touches(chain.chain_numbered(hits, PARAMS, bucket_ms=86_400_000))
    per = {}
    for r in n.collect():
        per.setdefault(r["ClientID"], []).append(r["step"])
    for steps in per.values():
        assert sorted(steps) == list(range(1, len(steps) + 1))


def test_journey_arrays_do_not_depend_on_chunk_size(spark, hits):
    n = chain.chain_numbered(hits, PARAMS)

    def run(chunk):
        return sorted((r["ClientID"], [tuple(x) for x in r["journey"]]) for r in journeys.client_journeys(n, chunk=chunk).collect())

    assert run(1) == run(2) == run(10_000)
