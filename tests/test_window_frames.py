"""Searches along a busy visitor's time buckets take time in proportion to them."""

from touchline.operators.nearest import nearest_events
from touchline.operators.sessions import sessionize


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_nearest_events_never_go_through_all_later_events_for_each_bucket(spark):
    moments = spark.createDataFrame([("a", 1)], "ClientID string, at long")
    plan = plan_of(nearest_events(moments, moments, ["ClientID"]))
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_visits_are_made_from_sums_and_no_hit_is_joined_or_moved_alone(spark):
    hits = spark.createDataFrame([("a", 1), ("a", 1_800_000), ("a", 3_600_001)], "ClientID string, HitTimeStamp long")
    visits = sessionize(hits)
    assert "join" not in plan_of(visits)
    assert sorted(map(tuple, visits.collect())) == [("a", 1, 1_800_000, 2), ("a", 3_600_001, 3_600_001, 1)]
