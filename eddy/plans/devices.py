"""Jobs over device readings: replays, sequences, row windows, lag and latency.

Arrival order is ``arrived_at`` then ``msg_id``; redeliveries are rows of their
own.  Device activity is skewed, so every per-device running computation goes
through :func:`eddy.operators.ordered.running`, which splits hot devices.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.times import utc_hour
from eddy.operators.ordered import running
from eddy.operators.windows import row_windows, sliding_row_sum, time_window_aggregate, tumbling_groups
from eddy.sources.tables import read_table

ARRIVAL = ["arrived_at", "msg_id"]
DEFAULT_START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_readings")


def first_arrivals(df: DataFrame) -> DataFrame:
    """Each message id once, at its earliest arrival (an aggregate with map-side combine)."""
    cols = ["msg_id", "device_id", "seq", "value", "emitted_at", "arrived_at"]
    first = df.groupBy("msg_id").agg(
        F.min_by(F.struct(*cols), F.struct("arrived_at", "device_id", "seq", "emitted_at")).alias("r")
    )
    return first.select("r.*")


def drop_replayed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with redeliveries removed: one row per message id, its first arrival."""
    return first_arrivals(readings(spark, folder))


DROP_REPLAYED_READINGS_SQL = """
SELECT DISTINCT ON (msg_id) msg_id, device_id, seq, value, emitted_at, arrived_at
FROM device_readings ORDER BY msg_id, arrived_at
"""


def keep_apart(ids: np.ndarray, times: np.ndarray, lag: int, last: int | None = None) -> np.ndarray:
    """Which rows, ordered by id and time, lie more than ``lag`` after the last one kept of their id.

    ``last`` is the time kept before the first row, if that continues an id.  A
    row that far from its direct predecessor is always kept, so only dense
    stretches are walked one by one.
    """
    never = np.iinfo(np.int64).min // 2
    before = np.append(never if last is None else last, times[:-1])
    before[1:][ids[1:] != ids[:-1]] = never
    kept = times - before > lag
    since, previous = 0, -2
    for k in np.flatnonzero(~kept).tolist():
        if k > previous + 1:  # the row before a stretch is a kept one
            since = int(before[k])
        if times[k] - since > lag:
            kept[k], since = True, int(times[k])
        previous = k
    return kept


def _keep_sorted(batches: Iterator[pa.RecordBatch], lag: int) -> Iterator[pa.RecordBatch]:
    """Deliveries to keep, from a partition's rows ordered by message and time."""
    message, last = None, None
    for batch in batches:
        if batch.num_rows:
            ids, times = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            last = last if ids[0] == message else None
            kept, message = keep_apart(ids, times, lag, last), ids[-1]
            mine = times[kept & (ids == message)]
            last = int(mine[-1]) if len(mine) else last
            yield batch.filter(pa.array(kept))


def mark_repeats(kept: DataFrame) -> DataFrame:
    """Add ``is_repeat``: whether the message (``msg_id``) had an earlier ``arrived_at``."""
    first = kept.groupBy("msg_id").agg(F.min("arrived_at").alias("first"))
    return kept.join(first, "msg_id").select("msg_id", "arrived_at", (F.col("arrived_at") > F.col("first")).alias("is_repeat"))


def watermarked_replay_drop(spark: SparkSession, folder: str, lag_seconds: int = 60) -> DataFrame:
    """Deliveries kept when message ids are remembered for ``lag_seconds`` after the last one kept.

    ``is_repeat`` marks those that exact removal would have dropped.  Each
    message's deliveries pass a task in order and are never held together.
    """
    rows = readings(spark, folder).select("msg_id", F.unix_micros("arrived_at").alias("at")).distinct()
    ordered = rows.repartition("msg_id").sortWithinPartitions("msg_id", "at")
    kept = ordered.mapInArrow(lambda batches: _keep_sorted(batches, lag_seconds * 1_000_000), "msg_id long, at long")
    return mark_repeats(kept.select("msg_id", F.timestamp_micros("at").alias("arrived_at")))


def sequence_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose seq is not the previous row's seq + 1 (0 for a device's first row)."""
    df = readings(spark, folder).select("msg_id", "arrived_at", "device_id", "seq")
    run = running(df, ARRIVAL, ["device_id"], row_number=None, lags={"_prev": (F.col("seq"), 1)})
    expected = F.coalesce(F.col("_prev") + 1, F.lit(0)).cast("long")
    return run.withColumn("expected_seq", expected).filter(F.col("seq") != F.col("expected_seq")).select(
        "msg_id", "arrived_at", "device_id", "seq", "expected_seq"
    )


SEQUENCE_BREAKS_SQL = """
WITH r AS (
  SELECT msg_id, arrived_at, device_id, seq,
         coalesce(lag(seq) OVER (PARTITION BY device_id ORDER BY arrived_at, msg_id) + 1, 0) AS expected_seq
  FROM device_readings
)
SELECT msg_id, arrived_at, device_id, seq, expected_seq::BIGINT AS expected_seq FROM r WHERE seq <> expected_seq
"""


def elapsed_since_nth(
    spark: SparkSession, folder: str, n: int = 5, start: dt.datetime = DEFAULT_START
) -> DataFrame:
    """Whole seconds from the arrival ``n - 1`` rows earlier (or ``start``) to each arrival."""
    df = readings(spark, folder).select("msg_id", "arrived_at", "device_id")
    run = running(df, ARRIVAL, ["device_id"], row_number=None, lags={"_ref": (F.col("arrived_at"), n - 1)})
    ref = F.coalesce(F.col("_ref"), F.lit(start).cast("timestamp"))
    secs = F.floor((F.unix_micros("arrived_at") - F.unix_micros(ref)) / F.lit(1_000_000)).cast("long")
    return run.select("msg_id", "arrived_at", "device_id", secs.alias("elapsed_seconds"))


ELAPSED_SINCE_NTH_SQL = """
SELECT msg_id, arrived_at, device_id,
       floor((epoch_us(arrived_at) - epoch_us(coalesce(
           lag(arrived_at, 4) OVER (PARTITION BY device_id ORDER BY arrived_at, msg_id),
           TIMESTAMPTZ '2025-03-03 00:00:00+00'))) / 1000000)::BIGINT AS elapsed_seconds
FROM device_readings
"""


def stateful_running_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, the running sum of values and the running sum of those sums."""
    df = readings(spark, folder).select("msg_id", "arrived_at", "device_id", "value")
    first = running(df, ARRIVAL, ["device_id"], row_number=None, sums={"running_sum": F.col("value")})
    second = running(first, ARRIVAL, ["device_id"], row_number=None, sums={"running_total": F.col("running_sum")})
    return second.select(
        "msg_id", "arrived_at", "device_id",
        F.col("running_sum").cast("long"), F.col("running_total").cast("long"),
    )


STATEFUL_RUNNING_SUMS_SQL = """
WITH a AS (
  SELECT msg_id, arrived_at, device_id,
         sum(coalesce(value, 0)) OVER (PARTITION BY device_id ORDER BY arrived_at, msg_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
  FROM device_readings
)
SELECT msg_id, arrived_at, device_id, running_sum::BIGINT AS running_sum,
       sum(running_sum) OVER (PARTITION BY device_id ORDER BY arrived_at, msg_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM a
"""


def cumulative_window_sums(spark: SparkSession, folder: str, size: int = 5, slide: int = 3) -> DataFrame:
    """Per device, sums of ``size``-row windows every ``slide`` rows, and their running total."""
    df = readings(spark, folder).select("msg_id", "arrived_at", "device_id", "value")
    numbered = running(df, ARRIVAL, ["device_id"], row_number="_rn")
    wins = row_windows(numbered, "_rn", "value", size, slide, ["device_id"])
    total = running(wins, ["end_row"], ["device_id"], row_number=None, sums={"cumulative": F.col("window_sum")})
    return total.select(
        "device_id", F.col("end_row").cast("long"), "window_sum", F.col("cumulative").cast("long")
    )


CUMULATIVE_WINDOW_SUMS_SQL = """
WITH n AS (
  SELECT device_id, coalesce(value, 0) AS v,
         row_number() OVER (PARTITION BY device_id ORDER BY arrived_at, msg_id) AS rn,
         count(*) OVER (PARTITION BY device_id) AS total
  FROM device_readings
), k AS (SELECT DISTINCT device_id, rn AS end_row FROM n WHERE rn % 3 = 0),
w AS (
  SELECT k.device_id, k.end_row, sum(n.v) AS window_sum FROM k
  JOIN n ON n.device_id = k.device_id AND n.rn BETWEEN greatest(1, k.end_row - 4) AND k.end_row
  GROUP BY 1, 2
)
SELECT device_id, end_row::BIGINT AS end_row, window_sum::BIGINT AS window_sum,
       sum(window_sum) OVER (PARTITION BY device_id ORDER BY end_row)::BIGINT AS cumulative
FROM w
"""


def sliding_row_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Every ten readings in arrival order, the sum of the last thirty values."""
    df = readings(spark, folder)
    return sliding_row_sum(df, ARRIVAL, F.col("value"), size=30, slide=10)


SLIDING_ROW_SUMS_SQL = """
WITH n AS (
  SELECT coalesce(value, 0) AS v, row_number() OVER (ORDER BY arrived_at, msg_id) AS rn FROM device_readings
), k AS (SELECT rn AS end_row FROM n WHERE rn % 10 = 0)
SELECT k.end_row::BIGINT AS end_row, sum(n.v)::BIGINT AS sum, count(*)::INTEGER AS n_rows
FROM k JOIN n ON n.rn BETWEEN greatest(1, k.end_row - 29) AND k.end_row GROUP BY k.end_row
"""


def tumbling_row_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean of each three consecutive sliding thirty-reading sums."""
    sums = sliding_row_sums(spark, folder).withColumn("_k", (F.col("end_row") / 10).cast("long"))
    return tumbling_groups(sums, "_k", "sum", size=3)


TUMBLING_ROW_AVERAGES_SQL = f"""
WITH s AS ({SLIDING_ROW_SUMS_SQL})
SELECT ((end_row // 10 + 2) // 3)::BIGINT AS group_no, (sum(sum) // 3)::BIGINT AS avg
FROM s GROUP BY 1 HAVING count(*) = 3
"""


def watermarked_sliding_sums(
    spark: SparkSession, folder: str, lag_seconds: int = 5, size: str = "5 seconds", slide: str = "3 seconds"
) -> DataFrame:
    """Event-time sliding sums that drop rows later than the lag behind the greatest earlier time.

    A row is late when its ``emitted_at`` is more than ``lag_seconds`` before
    the greatest ``emitted_at`` of the rows that arrived strictly before it.
    """
    df = readings(spark, folder).select("msg_id", "arrived_at", "emitted_at", "value")
    run = running(df, ARRIVAL, row_number=None, max_before={"_seen": F.col("emitted_at")})
    kept = run.filter(
        F.col("_seen").isNull()
        | (F.unix_micros("emitted_at") >= F.unix_micros("_seen") - F.lit(lag_seconds * 1_000_000))
    )
    return time_window_aggregate(
        kept, "emitted_at", [],
        [F.sum(F.coalesce(F.col("value"), F.lit(0))).cast("long").alias("sum"), F.count(F.lit(1)).alias("n_rows")],
        size, slide,
    )


WATERMARKED_SLIDING_SUMS_SQL = """
WITH r AS (
  SELECT emitted_at, coalesce(value, 0) AS v,
         max(emitted_at) OVER (ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM device_readings
), k AS (
  SELECT floor(epoch_us(emitted_at) / 3000000)::BIGINT AS s, epoch_us(emitted_at) AS us, v FROM r
  WHERE seen IS NULL OR epoch_us(emitted_at) >= epoch_us(seen) - 5000000
), w AS (
  SELECT s - d AS st, v FROM k, range(0, 2) AS t(d) WHERE us < (s - d) * 3000000 + 5000000
)
SELECT to_timestamp(st * 3) AS window_start, to_timestamp(st * 3 + 5) AS window_end,
       sum(v)::BIGINT AS sum, count(*)::BIGINT AS n_rows
FROM w GROUP BY st
"""


def latency_summary(spark: SparkSession, folder: str, seconds: int = 30, accuracy: int = 100_000) -> DataFrame:
    """Per interval of arrival: rate, min, max, mean, population deviation, p99 and p99.9 latency.

    Percentiles come from Spark's bounded-memory quantile sketch, so a busy
    interval never gathers all its values in one place.
    """
    df = readings(spark, folder)
    lat = (F.unix_micros("arrived_at") - F.unix_micros("emitted_at")) / F.lit(1000.0)
    start = F.timestamp_seconds(F.floor(F.unix_micros("arrived_at") / F.lit(seconds * 1_000_000)) * seconds)
    return (
        df.select(start.alias("interval_start"), lat.alias("_l"))
        .groupBy("interval_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("_l").alias("min"),
            F.max("_l").alias("max"),
            F.avg("_l").alias("mean"),
            F.stddev_pop("_l").alias("stddev"),
            F.percentile_approx("_l", 0.99, accuracy).alias("p99"),
            F.percentile_approx("_l", 0.999, accuracy).alias("p999"),
        )
        .select("interval_start", "n", (F.col("n") / F.lit(float(seconds))).alias("rate"),
                "min", "max", "mean", "stddev", "p99", "p999")
    )


LATENCY_SUMMARY_SQL = """
WITH l AS (
  SELECT to_timestamp(floor(epoch_us(arrived_at) / 30000000) * 30) AS interval_start,
         (epoch_us(arrived_at) - epoch_us(emitted_at)) / 1000.0 AS lat
  FROM device_readings
), r AS (
  SELECT *, row_number() OVER (PARTITION BY interval_start ORDER BY lat) AS rn,
         count(*) OVER (PARTITION BY interval_start) AS n FROM l
)
SELECT interval_start, count(*)::BIGINT AS n, count(*) / 30.0 AS rate, min(lat) AS min, max(lat) AS max,
       avg(lat) AS mean, stddev_pop(lat) AS stddev,
       min(lat) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99,
       min(lat) FILTER (WHERE rn >= ceil(0.999 * n)) AS p999
FROM r GROUP BY interval_start
"""


def extreme_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of arrival, the whole reading with the least and with the greatest value.

    Ties go to the smaller msg_id, then the earlier arrival.
    """
    df = readings(spark, folder).filter(F.col("value").isNotNull())
    pick = F.struct("msg_id", "device_id", "value", "arrived_at")
    hourly = df.groupBy(utc_hour("arrived_at").alias("window_start")).agg(
        F.min_by(pick, F.struct("value", "msg_id", "arrived_at")).alias("min"),
        F.max_by(pick, F.struct("value", -F.col("msg_id"), -F.unix_micros("arrived_at"))).alias("max"),
    )
    both = hourly.select(
        "window_start",
        F.explode(F.array(
            F.struct(F.lit("min").alias("which"), F.col("min").alias("r")),
            F.struct(F.lit("max").alias("which"), F.col("max").alias("r")),
        )).alias("e"),
    )
    return both.select("window_start", "e.which", "e.r.msg_id", "e.r.device_id", "e.r.value", "e.r.arrived_at")


EXTREME_DEVICE_READINGS_SQL = """
WITH d AS (SELECT *, date_trunc('hour', arrived_at) AS window_start FROM device_readings WHERE value IS NOT NULL)
SELECT window_start, 'min' AS which, arg_min(msg_id, (value, msg_id, arrived_at)) AS msg_id,
       arg_min(device_id, (value, msg_id, arrived_at)) AS device_id, min(value) AS value,
       arg_min(arrived_at, (value, msg_id, arrived_at)) AS arrived_at
FROM d GROUP BY 1
UNION ALL
SELECT window_start, 'max', arg_max(msg_id, (value, -msg_id, -epoch_us(arrived_at))),
       arg_max(device_id, (value, -msg_id, -epoch_us(arrived_at))), max(value),
       arg_max(arrived_at, (value, -msg_id, -epoch_us(arrived_at)))
FROM d GROUP BY 1
"""
