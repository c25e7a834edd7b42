"""Shared fixtures: one local session per test run, and DuckDB comparison helpers."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from eddy.session import build_session

TABLES = (
    "interactions", "watchlist_lines", "tweets", "filter_rules", "web_links", "follows",
    "requests", "trend_lines", "sparse_examples", "matrix_entries", "device_readings",
    "profile_parts", "host_counters",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="eddy-test-checkpoints-")
    session = build_session(
        "eddy-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _normal(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    if hasattr(v, "tolist"):
        return _normal(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _normal(x)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_normal(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_normal(d[c]) for c in columns))
    return sorted(out, key=repr)


def _sort_key(row):
    return repr(tuple(None if isinstance(v, float) else v for v in row))


def _close(g, w):
    if isinstance(g, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
        return math.isclose(g, float(w), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(g, tuple) and isinstance(w, tuple) and len(g) == len(w):
        return all(_close(a, b) for a, b in zip(g, w))
    return g == w


def assert_same(df, con, sql, columns=None):
    cols = columns or df.columns
    got = sorted(rows_of_spark(df, cols), key=_sort_key)
    want = sorted(rows_of_duck(con, sql, cols), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
