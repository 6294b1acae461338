import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from touchline.session import local_session

    s = local_session(cores=4, shuffle_partitions=4, app="touchline-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def odd_clean_dir(odd_dir, tmp_path_factory) -> str:
    """The odd tables without the hits whose channel cannot be named.

    The path jobs stop on such hits by design; the quarantine sets them aside
    first. Every other oddity (null ids and times, repeats, unknown
    platforms) is kept.
    """
    import duckdb

    out = tmp_path_factory.mktemp("odd-clean")
    con = duckdb.connect()
    con.execute(
        f"""COPY (SELECT * FROM read_parquet('{odd_dir}/hits.parquet')
                 WHERE NOT (src = 'adriver' AND adr_profile IS NULL)
                   AND NOT (src IN ('ga', 'bq') AND ga_sourcemedium IS NULL))
            TO '{out}/hits.parquet' (FORMAT parquet)"""
    )
    for t in ("hit_archive", "ad_conversions", "run_requests"):
        con.execute(f"COPY (SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')) TO '{out}/{t}.parquet' (FORMAT parquet)")
    return str(out)
