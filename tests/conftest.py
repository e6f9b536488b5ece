"""Shared fixtures: a local Spark session, the table folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from ravel.session import build_session

TABLES = ["purchase_lines", "access_log_lines", "forum_nodes", "forum_users", "forum_user_exports", "snippet_lines"]


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir: str) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "ravel-tests", master="local[4]", conf={"spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def scratch() -> str:
    """A fresh folder for this test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _canon(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1,)
    if isinstance(v, Decimal):
        return (2, v)
    if isinstance(v, (list, tuple)):
        return (3, tuple(_canon(x) + ((x,) if isinstance(x, float) else ()) for x in v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None))
    if isinstance(v, dict):
        return (5, tuple(sorted(v.items())))
    return (6, v)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: list, expected: list, columns: list[str]) -> None:
    """Multiset equality of rows; floats compare with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def key(r):
        return tuple(_canon(v) for v in r)

    a_sorted = sorted((tuple(r) for r in actual), key=key)
    e_sorted = sorted((tuple(r) for r in expected), key=key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e) == len(columns)
        for name, x, y in zip(columns, a, e):
            assert _same(x, y), f"column {name}: {x!r} != {y!r} in row {a!r} vs {e!r}"


def compare_with_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)
