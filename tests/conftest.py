"""Shared fixtures: one local Spark session, the test tables and DuckDB."""

from __future__ import annotations

import collections
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from taskpulse.session import build_session
from taskpulse.sources.tables import DECLARED_COLUMNS


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="taskpulse-tests-")
    session = build_session(
        app_name="taskpulse-tests",
        master="local[4]",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/checkpoint",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="taskpulse-run-")


@pytest.fixture(scope="session")
def small_location() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_location() -> str:
    return str(data_root() / "odd")


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every task table of ``location`` as a view under its own name."""
    con = duckdb.connect()
    for table in DECLARED_COLUMNS:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet')"
        )
    return con


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(cur.fetchall())


def assert_same(df, con, sql: str) -> None:
    """The DataFrame holds exactly the rows (and columns) the SQL returns."""
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
