"""Random small journeys: the Spark paths equal a direct Python reading of the rules."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.params import PathParams
from touchline.plans import chain
from touchline.sources.hits import HIT_SCHEMA

DAY = 86_400_000
START = 1_569_888_000_000  # 2019-10-01
FINISH = START + 31 * DAY
LOOKBACK = START - 92 * DAY
PARAMS = PathParams(project_id=2, start="2019-10-01", finish="2019-11-01", goals=(5,), sources=("adriver", "bq"),
                    lookback_start="2019-07-01")

hit = st.tuples(
    st.sampled_from(["c1", "c2", "c3"]),
    st.integers(min_value=-100, max_value=140).map(lambda d: START + d * DAY // 2),  # coarse times make ties
    st.sampled_from(["A", "B", "C", "B "]),
    st.sampled_from([None, None, -1, 5, 5, 7]),
    st.sampled_from([2, 2, 2, 1]),
)


def by_hand(rows, lookback=True):
    """Chain details straight from the rules, one client at a time."""
    lower = LOOKBACK if lookback else START
    touches = [r for r in rows if r[4] == 2 and lower <= r[1] < FINISH and r[3] in (None, -1, 5)]
    out = []
    for client in {r[0] for r in touches}:
        mine = sorted(((t, g == 5, ch) for c, t, ch, g, _ in touches if c == client))
        if not any(conv and START <= t < FINISH for t, conv, _ in mine):
            continue
        last_pre = max((i for i, (t, conv, _) in enumerate(mine) if conv and t < START), default=-1)
        current = []
        for t, conv, ch in mine[last_pre + 1:]:
            current.append((t, ch))
            if conv:
                out.append((client, "=>".join(c for _, c in current), "=>".join(str(x) for x, _ in current)))
                current = []
    return Counter(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(hit, min_size=1, max_size=40))
def test_chain_details_follow_the_rules(spark, rows):
    data = [(p, c, t, ch, None, None, None, None, None, g, "bq") for c, t, ch, g, p in rows]
    hits = spark.createDataFrame(data, HIT_SCHEMA)
    got = Counter(tuple(r) for r in chain.chain_path_details(hits, PARAMS).collect())
    assert got == by_hand(rows)
    shuffled = Counter(tuple(r) for r in chain.chain_path_details(hits.repartition(3), PARAMS).collect())
    assert shuffled == got
    window_only = Counter(tuple(r) for r in chain.chain_path_details(hits, PARAMS, lookback=False).collect())
    assert window_only == by_hand(rows, lookback=False)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(hit, min_size=1, max_size=40))
def test_outcome_table_properties(spark, rows):
    data = [(p, c, t, ch, None, None, None, None, None, g, "bq") for c, t, ch, g, p in rows]
    hits = spark.createDataFrame(data, HIT_SCHEMA)
    outcomes = chain.chain_outcomes(hits, PARAMS).collect()
    details = by_hand(rows)
    converting = Counter(d[1] for d in details.elements())
    assert {r["paths"]: r["true"] for r in outcomes if r["true"] is not None} == dict(converting)
    assert all(r["true"] is not None or r["false"] is not None for r in outcomes)
    if converting:
        assert sum(r["share"] or 0 for r in outcomes) == pytest.approx(1.0)
    counts = {r["user_path"]: r["count"] for r in chain.chain_report(hits, PARAMS).collect()}
    assert sum(counts.values()) == sum(details.values())
