"""Channel labels, conforming of text goals, and parameter validation."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from touchline.functions.channels import label_channels
from touchline.params import PathParams, chain_params, day_start_ms
from touchline.sources.hits import HIT_COLUMNS, HIT_SCHEMA, conform_hits

LABEL_CASES = [
    (("adriver", None, "news", "cpm", "0", "p1"), "view:news / cpm:p1"),
    (("adriver", None, "news", "cpm", "1", "p1"), "click:news / cpm:p1"),
    (("adriver", None, "news", "cpm", None, "p1"), "click:news / cpm:p1"),
    (("adriver", None, "news", "cpm", "2", "p1"), "click:news / cpm:p1"),
    (("adriver", None, None, None, "0", "p1"), "view:null / null:p1"),
    (("seizmik", None, None, None, None, None), "seizmik_channel"),
    (("ga", "google / cpc", None, None, None, None), "google / cpc"),
    (("bq", "Google / CPC ", None, None, None, None), "Google / CPC "),
    (("bq", "", None, None, None, None), ""),
]

FAILING = [
    ("adriver", None, "news", "cpm", "0", None),
    ("bq", None, None, None, None, None),
    ("other", "google / cpc", None, None, None, None),
    (None, "google / cpc", None, None, None, None),
]

LABEL_SCHEMA = "src string, ga_sourcemedium string, utm_source string, utm_medium string, adr_typenum string, adr_profile string"


@pytest.mark.parametrize("row,expected", LABEL_CASES)
def test_labels(spark, row, expected):
    df = label_channels(spark.createDataFrame([row], LABEL_SCHEMA))
    assert df.first()["channel"] == expected


@pytest.mark.parametrize("row", FAILING)
def test_unnamable_hits_fail(spark, row):
    with pytest.raises(PySparkException, match="cannot name the channel"):
        label_channels(spark.createDataFrame([row], LABEL_SCHEMA)).collect()


def test_lenient_labels_give_null(spark):
    df = label_channels(spark.createDataFrame(FAILING, LABEL_SCHEMA), strict=False)
    assert [r["channel"] for r in df.collect()] == [None] * len(FAILING)


def test_conform_text_goals_and_missing_columns(spark):
    raw = spark.createDataFrame(
        [("5", 2, "a", 1, "x"), ("5.0", 2, "a", 2, "y"), ("x", 2, "a", 3, "z"), ("", 2, "a", 4, "w"), ("5.5", 2, "a", 5, "v"), (None, 2, "a", 6, "u")],
        "goal string, ProjectID int, ClientID string, HitTimeStamp long, extra string",
    )
    out = conform_hits(raw)
    assert out.columns == HIT_COLUMNS
    assert out.schema == HIT_SCHEMA
    assert [r["goal"] for r in out.orderBy("HitTimeStamp").collect()] == [5, 5, None, None, None, None]
    assert out.where("adr_profile is not null").count() == 0


def test_conform_double_goal(spark):
    raw = spark.createDataFrame([(5.0,), (7.5,)], T.StructType([T.StructField("goal", T.DoubleType())]))
    assert [r["goal"] for r in conform_hits(raw).collect()] == [5, None]


@pytest.mark.parametrize(
    "changes",
    [
        dict(start="2019-10-01", finish="2019-10-01"),
        dict(start="2019-11-01", finish="2019-10-01"),
        dict(start="2019-02-31"),
        dict(finish="2019-13-01"),
        dict(start="2019/10/01"),
        dict(lookback_start="2025-03-02"),
        dict(goals=(5, -1)),
        dict(goals=()),
        dict(sources=()),
    ],
)
def test_invalid_parameters_fail_before_any_job(changes):
    with pytest.raises(ValueError):
        chain_params(**changes)


def test_run_name_and_bounds():
    p = PathParams(project_id=2, start="2019-10-01", finish="2019-11-01", goals=(5, 7), sources=("adriver", "bq"))
    assert p.run_name == "2_2019-10-01_2019-11-01_null_5;7"
    assert chain_params(product="cards").run_name == "2_2025-03-01_2025-04-01_cards_5"
    assert p.start_ms == 1569888000000
    assert day_start_ms("2019-10-01", "Europe/Moscow") == 1569888000000 - 3 * 3_600_000
    assert chain_params(product="null").product is None
    assert chain_params(product="").product is None


def test_scale_settings_grow_with_input():
    from touchline.session import scale_settings

    small = scale_settings(10 * 1024**2, cores=8)
    big = scale_settings(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
