"""Request checking against a plain-Python parser; the batch against one run at a time."""

import datetime as dt
import os
import re

import pytest
from compare import norm

from touchline.params import PathParams
from touchline.plans import batch, chain
from touchline.sources import hits as hit_io

REQUIRED = ["projectID", "date_start", "date_finish", "target_numbers", "product_name", "source_platform", "flat_path", "output_path"]


def parse_by_hand(args):
    """A direct reading of the request rules, one token at a time."""
    opts = {}
    for tok in args:
        if not tok.startswith("-"):
            continue
        parts = tok.split("=")
        if len(parts) != 2 or parts[1] == "":
            return None
        opts[re.sub(r"^-{1,2}", "", parts[0])] = parts[1]
    if any(n not in opts for n in REQUIRED):
        return None
    if not re.fullmatch(r"[+-]?\d+", opts["projectID"]):
        return None
    goals = [g.strip() for g in opts["target_numbers"].split(",")]
    if not all(re.fullmatch(r"[+-]?\d+", g) for g in goals) or "-1" in [str(int(g)) for g in goals]:
        return None
    try:
        start = dt.date.fromisoformat(opts["date_start"].strip())
        finish = dt.date.fromisoformat(opts["date_finish"].strip())
    except ValueError:
        return None
    if not start < finish:
        return None
    product = opts["product_name"].strip()
    goal_ids = [int(g) for g in goals]
    name = "_".join([str(int(opts["projectID"])), opts["date_start"].strip(), opts["date_finish"].strip(), product, ";".join(map(str, goal_ids))])
    return dict(
        project_id=int(opts["projectID"]), date_start=start, date_finish=finish, goals=goal_ids,
        sources=[s.strip() for s in opts["source_platform"].split(",")], product=None if product == "null" else product,
        run_name=name, tables=[s.strip() for s in opts["flat_path"].split(",")],
    )


def test_validation_matches_hand_parser(spark, sample_dir):
    raw = spark.read.parquet(hit_io.table_path(sample_dir, "run_requests")).collect()
    got = {r["request_id"]: r for r in batch.request_validation(spark, sample_dir).collect()}
    assert len(got) == len(raw)
    valid = 0
    for req in raw:
        want = parse_by_hand(req["args"])
        row = got[req["request_id"]]
        assert row["valid"] == (want is not None), req["args"]
        assert (row["error"] is None) == row["valid"]
        if want is None:
            assert row["run_name"] is None and row["goals"] is None
            continue
        valid += 1
        for k in ("project_id", "date_start", "date_finish", "goals", "sources", "product", "run_name"):
            assert row[k] == want[k], (k, req["args"])
    assert 0 < valid < len(raw)


def test_made_up_requests(spark):
    # Made-up requests exercising each rule.
    base = ["--date_start=2025-03-01", "--date_finish=2025-04-01", "--target_numbers=5", "--product_name=null",
            "--source_platform=adriver,bq", "--flat_path=hits", "--output_path=out/", "--projectID=2"]
    cases = {
        1: (base, True),
        2: (base + ["-projectID=3", "stray"], True),
        3: (base + ["--note=a=b"], False),
        4: (base + ["--projectID=two"], False),
        5: (base + ["--target_numbers=5;7"], False),
        6: (base + ["--target_numbers=5, -1"], False),
        7: (base + ["--date_start=2025-02-30"], False),
        8: (base + ["--date_finish=2025-03-01"], False),
        9: (base[1:], False),
        10: (base + ["--product_name="], False),
        11: (base + ["--target_numbers= 7 , 5 "], True),
    }
    df = spark.createDataFrame(
        [(k, v[0], dt.datetime(2025, 4, 1)) for k, v in cases.items()], "request_id long, args array<string>, submitted_at timestamp"
    )
    from touchline.sources.requests import validate_requests

    got = {r["request_id"]: r for r in validate_requests(df).collect()}
    for k, (args, ok) in cases.items():
        assert got[k]["valid"] == ok, args
        assert (parse_by_hand(args) is not None) == ok
    assert got[2]["project_id"] == 3 and got[2]["run_name"] == "3_2025-03-01_2025-04-01_null_5"
    assert got[11]["goals"] == [7, 5] and got[11]["run_name"] == "2_2025-03-01_2025-04-01_null_7;5"


def test_batch_equals_one_run_at_a_time(spark, sample_dir):
    runs = batch.batch_runs(batch.read_requests(spark, sample_dir)).collect()
    assert runs
    stacked = batch.hits_with_origin(spark, sample_dir)
    want = []
    for r in runs:
        p = PathParams(
            project_id=r["project_id"],
            start=dt.date(1970, 1, 1).fromordinal(dt.date(1970, 1, 1).toordinal() + r["start_ms"] // 86_400_000).isoformat(),
            finish=dt.date(1970, 1, 1).fromordinal(dt.date(1970, 1, 1).toordinal() + r["finish_ms"] // 86_400_000).isoformat(),
            goals=tuple(r["goals"]),
            sources=tuple(r["sources"]),
            product=r["product"],
        )
        one = stacked.where(stacked["origin"].isin(*r["tables"])).drop("origin")
        want += [(r["run_name"], x["user_path"], x["count"]) for x in chain.chain_report(one, p).collect()]
    got = [tuple(x) for x in batch.request_batch_counts(spark, sample_dir).collect()]
    assert sorted(map(norm, got)) == sorted(map(norm, want))


def test_resume_after_stop_and_partial_write(spark, sample_dir, tmp_path):
    expected = sorted(norm(tuple(r)) for r in batch.request_batch_counts(spark, sample_dir).collect())
    base = str(tmp_path / "batch")
    first = batch.run_batch(spark, sample_dir, base, max_runs=2)
    assert len(first.completed) == 2 and first.remaining
    # A run stopped mid-write: its folder holds a stray partial file and it is not in the ledger.
    victim = first.remaining[0]
    out_path = [r["output_path"] for r in batch.batch_runs(batch.read_requests(spark, sample_dir)).collect() if r["run_name"] == victim][0]
    folder = os.path.join(base, out_path.strip("/"), victim)
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000-partial.csv"), "w") as fh:
        fh.write("user_path,count\nX=>Y,999\n")
    second = batch.run_batch(spark, sample_dir, base)
    assert victim in second.completed and not second.remaining
    assert set(second.skipped) == set(first.completed)
    assert batch.run_batch(spark, sample_dir, base).completed == []
    got = sorted(norm(tuple(r)) for r in batch.read_batch_output(spark, sample_dir, base).collect())
    assert got == expected
    rejected = spark.read.parquet(os.path.join(base, batch.REJECTED_DIR))
    invalid = batch.request_validation(spark, sample_dir).where("NOT valid")
    assert rejected.count() == invalid.count() > 0
    assert rejected.where("error IS NULL").count() == 0


def test_resumed_query_equals_batch(spark, sample_dir):
    a = sorted(norm(tuple(r)) for r in batch.request_batch(spark, sample_dir).collect())
    b = sorted(norm(tuple(r)) for r in batch.resumed_request_batch(spark, sample_dir).collect())
    assert a == b


@pytest.mark.parametrize("name", ["2_2025-01-01_2025-02-01_null_5;7;11"])
def test_shared_run_name_takes_latest_request(spark, sample_dir, name):
    runs = {r["run_name"]: r for r in batch.batch_runs(batch.read_requests(spark, sample_dir)).collect()}
    reqs = [r for r in batch.request_validation(spark, sample_dir).collect() if r["run_name"] == name]
    if len(reqs) < 2:
        pytest.skip("sample has no shared run name")
    raw = {r["request_id"]: r["submitted_at"] for r in batch.read_requests(spark, sample_dir).collect()}
    latest = max(reqs, key=lambda r: (raw[r["request_id"]], r["request_id"]))
    assert runs[name]["sources"] == latest["sources"]
