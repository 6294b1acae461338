"""The search for the closest events against a comparison of every pair."""

import random

from touchline.operators.nearest import nearest_events


def test_nearest_events_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    moments = [(rng.choice("aab"), rng.choice([1, 2]), rng.randrange(0, 400)) for _ in range(120)]
    events = [(rng.choice("aac"), rng.choice([1, 2]), rng.randrange(0, 400)) for _ in range(60)]
    odd = [(None, 1, 5), ("a", None, 5), ("a", 1, None)]
    schema = "who string, part int, at long"
    found = nearest_events(spark.createDataFrame(moments + odd, schema), spark.createDataFrame(events + odd, schema), ["who", "part"], bucket_ms=10)
    got = sorted((r.who, r.part, r.at, r.before, r.after) for r in found.collect())
    want = []
    for who, part, at in sorted(set(moments)):
        times = [e[2] for e in events if e[:2] == (who, part)]
        want.append((who, part, at, max((t for t in times if t <= at), default=None), min((t for t in times if t >= at), default=None)))
    assert sorted(got, key=str) == sorted(want, key=str)
