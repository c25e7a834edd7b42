"""The hot-key-safe running aggregates against a direct pandas computation."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from pyspark.sql import functions as F

from eddy.operators.ordered import running, take_first


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 3)
    out = []
    for i in range(n):
        # key 1 is hot: about half of the rows
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 12)
        ts = base + dt.timedelta(seconds=rnd.randint(0, 5000))
        val = None if rnd.random() < 0.05 else rnd.randint(-50, 50)
        out.append((key, ts, i, val))
    return out


@pytest.mark.parametrize("ranges", [1, 5, 60])
def test_running_matches_pandas(spark, ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, ts timestamp, id long, v long")
    got = running(
        df, ["ts", "id"], ["k"],
        sums={"s": F.col("v")},
        max_before={"m": F.col("v")},
        lags={"l3": (F.col("id"), 3), "l1": (F.col("v"), 1)},
        ranges=ranges,
    ).toPandas().set_index("id").sort_index()

    pdf = pd.DataFrame(rows, columns=["k", "ts", "id", "v"]).sort_values(["k", "ts", "id"])
    pdf["rn"] = pdf.groupby("k").cumcount() + 1
    pdf["s"] = pdf["v"].fillna(0).groupby(pdf["k"]).cumsum()
    pdf["m"] = pdf.groupby("k")["v"].transform(lambda s: s.shift(1).expanding().max())
    pdf["l3"] = pdf.groupby("k")["id"].shift(3)
    pdf["l1"] = pdf.groupby("k")["v"].shift(1)
    want = pdf.set_index("id").sort_index()

    assert list(got["rn"]) == list(want["rn"])
    assert list(got["s"]) == list(want["s"].astype(int))
    for col in ("m", "l3", "l1"):
        g = [None if pd.isna(x) else float(x) for x in got[col]]
        w = [None if pd.isna(x) else float(x) for x in want[col]]
        assert g == w, col


def test_running_without_keys(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "k long, ts timestamp, id long, v long")
    got = running(df, ["ts", "id"], ranges=7).toPandas().sort_values("rn")
    want = sorted(rows, key=lambda r: (r[1], r[2]))
    assert list(got["id"]) == [r[2] for r in want]


def test_even_ranges_for_bursts_and_stray_times(spark):
    """Half the rows in one second and one row in 1970: no range may hold much more than its share."""
    burst = [(dt.datetime(2025, 3, 3, 12), i) for i in range(4000)]
    spread = [(dt.datetime(2025, 3, 3) + dt.timedelta(seconds=i), 4000 + i) for i in range(3999)]
    rows = [*burst, *spread, (dt.datetime(1970, 1, 1), 9999)]
    df = spark.createDataFrame(rows, "ts timestamp, id long")
    got = running(df, ["ts", "id"], ranges=16, lags={"before": (F.col("id"), 1)})
    want = [r[1] for r in sorted(rows)]
    assert [(r.id, r.before) for r in got.orderBy("rn").collect()] == list(zip(want, [None, *want]))
    sizes = df.repartitionByRange(16, "ts", "id").groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.max() < 2 * 8000 / 16


def test_take_first(spark):
    rows = [(None, 1, "a"), (3, 1, "b"), (3, 1, "b"), (1, 2, "c"), (1, None, "d"), (7, 0, "e")]
    df = spark.createDataFrame(rows * 3, "a int, b int, text string")
    order = sorted(rows * 3, key=lambda r: [(v is not None, v or 0) for v in r[:2]])
    for n in (0, 1, 4, 10, 17, 18, 50):
        assert sorted(map(repr, map(tuple, take_first(df, ["a", "b"], n).collect()))) == sorted(map(repr, order[:n]))
    assert take_first(df.limit(0), ["a"], 5).count() == 0
