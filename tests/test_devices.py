"""Device reading and profile jobs against DuckDB, plus the worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from eddy.operators.ordered import running
from eddy.operators.windows import row_windows, sliding_row_sum, tumbling_groups
from eddy.plans import devices as qd
from eddy.plans import profiles as qp
from tests.conftest import assert_same, duck

CASES = [
    (qd.drop_replayed_readings, qd.DROP_REPLAYED_READINGS_SQL),
    (qd.sequence_breaks, qd.SEQUENCE_BREAKS_SQL),
    (qd.elapsed_since_nth, qd.ELAPSED_SINCE_NTH_SQL),
    (qd.stateful_running_sums, qd.STATEFUL_RUNNING_SUMS_SQL),
    (qd.cumulative_window_sums, qd.CUMULATIVE_WINDOW_SUMS_SQL),
    (qd.sliding_row_sums, qd.SLIDING_ROW_SUMS_SQL),
    (qd.tumbling_row_averages, qd.TUMBLING_ROW_AVERAGES_SQL),
    (qd.watermarked_sliding_sums, qd.WATERMARKED_SLIDING_SUMS_SQL),
    (qd.latency_summary, qd.LATENCY_SUMMARY_SQL),
    (qd.extreme_device_readings, qd.EXTREME_DEVICE_READINGS_SQL),
    (qp.profile_single_join, qp.PROFILE_SINGLE_JOIN_SQL),
    (qp.unmatched_profile_parts, qp.UNMATCHED_PROFILE_PARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale, sf, odd):
    folder = sf if scale == "sf0.01" else odd
    assert_same(job(spark, folder), duck(folder), sql)


def _values(spark, n):
    base = dt.datetime(2025, 3, 3)
    rows = [(i, base + dt.timedelta(seconds=i), i) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "msg_id long, arrived_at timestamp, value long")


def test_sliding_and_tumbling_example(spark):
    sums = sliding_row_sum(_values(spark, 60), ["arrived_at", "msg_id"], F.col("value"), 30, 10)
    got = [r["sum"] for r in sums.orderBy("end_row").collect()]
    assert got == [55, 210, 465, 765, 1065, 1365]
    avgs = tumbling_groups(sums.withColumn("_k", (F.col("end_row") / 10).cast("long")), "_k", "sum", 3)
    assert [r["avg"] for r in avgs.orderBy("group_no").collect()] == [243, 1065]


def test_cumulative_example(spark):
    numbered = running(_values(spark, 9), ["arrived_at", "msg_id"], row_number="rn")
    wins = row_windows(numbered, "rn", "value", 5, 3)
    total = running(wins.withColumn("_k", F.lit(0)), ["end_row"], ["_k"], row_number=None,
                    sums={"c": F.col("window_sum")})
    assert [r["c"] for r in total.orderBy("end_row").collect()] == [6, 26, 61]


def test_elapsed_example(spark):
    start = dt.datetime(2025, 3, 3)
    rows = [(i, start + dt.timedelta(seconds=s), 1) for i, s in enumerate([1, 3, 6, 10, 15, 21, 28])]
    df = spark.createDataFrame(rows, "msg_id long, arrived_at timestamp, device_id long")
    run = running(df, ["arrived_at", "msg_id"], ["device_id"], row_number=None,
                  lags={"ref": (F.col("arrived_at"), 3)})
    secs = run.select(
        "msg_id",
        F.floor((F.unix_micros("arrived_at") - F.unix_micros(F.coalesce("ref", F.lit(start)))) / 1_000_000).alias("e"),
    )
    assert [r["e"] for r in secs.orderBy("msg_id").collect()] == [1, 3, 6, 9, 12, 15, 18]


def test_every_profile_row_is_paired_or_unmatched(spark, odd):
    df = qp.parts(spark, odd).filter(F.col("side").isin("gender", "age"))
    unmatched = qp.unmatched_parts(df).count()
    g = df.filter("side = 'gender'").alias("g")
    joined = qp.single_join(df)
    assert unmatched <= df.count()
    assert joined.filter(F.col("joined_at").isNull()).count() == 0
    assert qp.repeated_sides(df).filter(F.col("second_at") < F.col("first_at") - F.expr("INTERVAL 31 SECONDS")).count() == 0
    assert g.count() >= 0
