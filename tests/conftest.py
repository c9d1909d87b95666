"""Shared Spark session, table folders and row comparison for the tests.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("sensorflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="sensorflow-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _norm(v):
    """A comparable form of one value: (kind, value), floats kept exact."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return (7, bytes(v).hex())
    return (8, str(v))


def _coarse(x):
    """Sort key that ignores float noise below four significant digits."""
    kind, value = x
    if kind == 2:
        return (kind, f"{value:.4g}")
    if kind == 6:
        return (kind, tuple(_coarse(y) for y in value))
    return (kind, value)


def _close(x, y) -> bool:
    if x[0] != y[0]:
        return False
    if x[0] == 2:
        return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-12)
    if x[0] == 6:
        return len(x[1]) == len(y[1]) and all(_close(a, b) for a, b in zip(x[1], y[1]))
    return x[1] == y[1]


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: repr(tuple(_coarse(x) for x in r)))


def assert_same_rows(actual_rows, expected_rows, what: str = "") -> None:
    """Equal as multisets; floats equal to a relative 1e-9."""
    a, e = normalized(actual_rows), normalized(expected_rows)
    assert len(a) == len(e), f"{what}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        same = len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
        assert same, f"{what}: first difference\n  got      {x}\n  expected {y}"


def duck(folder: str, sql: str):
    """Run SQL in DuckDB over the Parquet tables of ``folder``, registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("sensor_readings", "input_messages", "room_info", "sensor_kinds"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    return rel.fetchall()
