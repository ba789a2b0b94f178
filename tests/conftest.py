"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from immunolytics.schema import TABLES
from immunolytics.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("immunolytics-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (1, f"{value:.6g}" if abs(value) >= 1e6 else f"{round(value, 6):.6f}")
    if isinstance(value, bool):
        return (1, str(int(value)))
    if isinstance(value, (dt.datetime, dt.date)):
        return (1, value.isoformat())
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, int):
        return (1, str(value))
    return (1, str(value))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, folder: str, sql: str):
    """The Spark result and the DuckDB statement give the same multiset of rows."""
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(duckdb_rows(folder, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
