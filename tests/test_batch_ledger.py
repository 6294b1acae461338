"""A later request under a used run name replaces the run's output; finished runs are not repeated."""

import datetime as dt
import os

import pytest

from touchline.plans import batch
from touchline.sources import fs, sinks


def request(number, platforms):
    args = ["projectID=2", "date_start=2025-03-01", "date_finish=2025-04-01", "target_numbers=5", f"source_platform={platforms}", "product_name=null", "flat_path=hits", "output_path=out"]
    return (number, [f"--{a}" for a in args], dt.datetime(2025, 5, number))


def folder_with(spark, tmp_path, sample_dir, name, requests):
    folder = tmp_path / name
    folder.mkdir()
    for table in ("hits", "hit_archive"):
        os.symlink(f"{sample_dir}/{table}.parquet", folder / f"{table}.parquet")
    spark.createDataFrame(requests, "request_id long, args array<string>, submitted_at timestamp").write.parquet(str(folder / "run_requests.parquet"))
    return str(folder)


def test_a_reused_name_with_other_platforms_runs_again(spark, tmp_path, sample_dir):
    base = str(tmp_path / "base")
    first = folder_with(spark, tmp_path, sample_dir, "first", [request(1, "bq")])
    later = folder_with(spark, tmp_path, sample_dir, "later", [request(1, "bq"), request(2, "adriver,bq,seizmik")])
    names = batch.run_batch(spark, first, base).completed
    assert len(names) == 1 and batch.run_batch(spark, first, base).completed == []
    assert batch.run_batch(spark, later, base).completed == names
    got = sorted(map(tuple, batch.read_batch_output(spark, later, base).collect()))
    assert got == sorted(map(tuple, batch.request_batch_counts(spark, later).collect())) and got


def test_returning_to_earlier_parameters_runs_again(spark, tmp_path, sample_dir):
    base = str(tmp_path / "base")
    wanted = [request(1, "bq"), request(2, "adriver,bq"), request(3, "bq")]
    for k in range(3):
        folder = folder_with(spark, tmp_path, sample_dir, f"after{k}", wanted[: k + 1])
        assert len(batch.run_batch(spark, folder, base).completed) == 1
        got = sorted(map(tuple, batch.read_batch_output(spark, folder, base).collect()))
        assert got == sorted(map(tuple, batch.request_batch_counts(spark, folder).collect())) and got


@pytest.mark.parametrize("stop_at", range(2, 7))
def test_a_stop_at_any_move_leaves_the_last_complete_output(spark, tmp_path, sample_dir, monkeypatch, stop_at):
    base = str(tmp_path / "base")
    first = folder_with(spark, tmp_path, sample_dir, "first", [request(1, "bq")])
    later = folder_with(spark, tmp_path, sample_dir, "later", [request(1, "bq"), request(2, "adriver,bq")])
    (name,) = batch.run_batch(spark, first, base).completed
    complete = [sorted(map(tuple, batch.request_batch_counts(spark, f).select("user_path", "count").collect())) for f in (first, later)]

    moves, move = [], fs.move

    def stopping(*args):
        moves.append(args)
        if len(moves) == stop_at:
            raise KeyboardInterrupt
        move(*args)

    with monkeypatch.context() as patch:
        patch.setattr(fs, "move", stopping)
        patch.setattr(sinks, "move", stopping)
        with pytest.raises(KeyboardInterrupt):
            batch.run_batch(spark, later, base)
    held = sinks.read_report_csv(spark, f"{base}/out/{name}", "user_path string, count bigint")
    assert sorted(map(tuple, held.collect())) in complete
    assert batch.run_batch(spark, later, base).completed == [name]
    assert sorted(map(tuple, batch.read_batch_output(spark, later, base).select("user_path", "count").collect())) == complete[1]


def test_jobs_do_not_grow_with_the_requests(spark, tmp_path, sample_dir):
    def jobs_for(name, requests):
        folder = folder_with(spark, tmp_path, sample_dir, name, requests)
        spark.sparkContext.setJobGroup(name, name)
        assert len(batch.run_batch(spark, folder, str(tmp_path / f"{name}-base")).completed) == len(requests)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    many = [(n, [a.replace("03-01", f"03-{n:02d}") for a in args], at) for n, args, at in (request(k, "bq") for k in range(1, 9))]
    assert jobs_for("many", many) <= jobs_for("one", many[:1]) + 2
