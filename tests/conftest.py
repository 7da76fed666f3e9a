"""Shared fixtures: one local Spark session, table folders, DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session
from quarry.sources.schemas import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="quarry-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[*]", app_name="quarry-tests",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    # Checkpoints go where the session's configuration says; a local session
    # without the setting gets a temporary folder from the library itself.
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual, expected, ordered=False, rel=1e-9):
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (int, float)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
