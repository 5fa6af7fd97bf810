"""Shared fixtures: one local Spark session, the test-data folder and helpers to build small tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from stratiform.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = build_session("local[4]", 8, app_name="stratiform-tests",
                            extra={"spark.checkpoint.dir": str(checkpoint), "spark.driver.memory": "4g"})
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


def d(year: int, month: int = 1, day: int = 1) -> dt.date:
    return dt.date(year, month, day)


def write_tables(spark, folder, tables: dict) -> str:
    """Write {name: (rows, schema)} as <folder>/<name>.parquet and return the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (an order-free multiset)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(folder: str, sql: str, tables) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def plan_text(spark, df) -> str:
    """The formatted physical plan of ``df`` as text."""
    df.createOrReplaceTempView("_plan_probe")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM _plan_probe").first()[0]
