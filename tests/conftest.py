"""Shared fixtures: one local Spark session, DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from runledger.session import build_session

TABLES = ["workflows", "task_edges", "dag_runs", "task_attempts", "task_results", "log_lines",
          "script_files", "clusters", "cluster_steps", "step_polls", "uploads", "subnets"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "runledger-tests", shuffle_partitions=4)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="runledger-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck_sf(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck(odd_dir)
