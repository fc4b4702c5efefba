"""Shared fixtures: one local Spark session, the test-data folder, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tillstar-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tillstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as too large to be copied to the executors, unless the code asks for it."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillstar-out-", dir="/tmp")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(sql: str, data_dir: str, tables=("invoice_lines",), views=None):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, path in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    out = []
    for r in rows:
        out.append(tuple(_norm(x) for x in r))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def assert_same_multiset(left, right):
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row: {x} != {y}"
