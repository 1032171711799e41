"""Shared fixtures: one local Spark session, the test tables, and a DuckDB connection over them."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from parcelkit.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[*]", shuffle_partitions=8,
                        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="parcelkit-test-")})


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_for(sf01)
