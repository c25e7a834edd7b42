"""Device streams whose state is a few last rows or times, kept in Spark's state store.

The state is committed with the checkpoint, so a stopped stream goes on where
it was.  A task holds one device's or message's rows of one micro-batch at a time;
``max_files_per_trigger`` bounds those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eddy.plans.devices import keep_apart
from eddy.sources.tables import stream_table
from eddy.streaming.jobs import run_every

WINDOW_SUMS = "device_id long, end_row long, window_sum long, cumulative long"


def start_device_window_sums(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, size: int = 5, slide: int = 3,
    trigger_seconds: int = 10, available_now: bool = False, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per device, sums of ``size``-row windows every ``slide`` rows, and their running total.

    The streaming form of :func:`eddy.plans.devices.cumulative_window_sums`.  A
    device's state is its number of rows, its last ``size - 1`` values and the
    total so far.  Readings must land in arrival order.
    """

    def advance(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, total, last = state.get if state.exists else (0, 0, [])
        rows = pd.concat(list(frames)).sort_values(["arrived_at", "msg_id"])
        values = np.concatenate([np.array(last, np.int64), rows["value"].fillna(0).to_numpy(np.int64)])
        upto = np.append(0, values.cumsum())
        # values[i] is the device's row number i + 1 + count - len(last).
        ends = np.arange(count // slide + 1, (count + len(rows)) // slide + 1) * slide
        at = ends - count + len(last)
        sums = upto[at] - upto[np.maximum(at - size, 0)]
        totals = total + sums.cumsum()
        state.update((count + len(rows), int(totals[-1]) if len(totals) else total, values[max(len(values) - size + 1, 0) :].tolist()))
        yield pd.DataFrame({"device_id": key[0], "end_row": ends, "window_sum": sums, "cumulative": totals})

    readings = stream_table(spark, source, "device_readings", max_files_per_trigger)
    sums = readings.select("device_id", "arrived_at", "msg_id", "value").groupBy("device_id").applyInPandasWithState(
        advance, WINDOW_SUMS, "count long, total long, last array<long>", "append", GroupStateTimeout.NoTimeout
    )
    return run_every(sums.writeStream.format("parquet"), checkpoint, trigger_seconds, available_now).start(out_path)


def start_expiring_replay_drop(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, lag_seconds: int = 60,
    trigger_seconds: int = 10, available_now: bool = False, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Drop messages sent again within ``lag_seconds`` of the last delivery kept.

    The streaming form of :func:`eddy.plans.devices.watermarked_replay_drop`;
    :func:`eddy.plans.devices.mark_repeats` tells which kept deliveries are
    repeats.  A message's state is the time of its last kept delivery and is
    removed by timer once no redelivery can fall within the lag, so state is
    bounded by the messages of a lag, not by all messages.  Readings must land
    in arrival order; those more than ``lag_seconds`` behind an earlier
    micro-batch are dropped.
    """
    lag = lag_seconds * 1_000_000

    def keep(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        times = np.unique(np.concatenate([f["at"].to_numpy(np.int64) for f in frames]))
        kept = times[keep_apart(np.zeros(len(times)), times, lag, last)]
        if len(kept):
            last = int(kept[-1])
        state.update((last,))
        # One millisecond more, as timers have no finer steps.
        state.setTimeoutTimestamp(max((last + lag) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"msg_id": key[0], "at": kept})

    readings = stream_table(spark, source, "device_readings", max_files_per_trigger)
    kept = (
        readings.withWatermark("arrived_at", f"{lag_seconds} seconds")
        .select("msg_id", "arrived_at", F.unix_micros("arrived_at").alias("at"))
        .groupBy("msg_id")
        .applyInPandasWithState(keep, "msg_id long, at long", "last long", "append", GroupStateTimeout.EventTimeTimeout)
        .select("msg_id", F.timestamp_micros("at").alias("arrived_at"))
    )
    return run_every(kept.writeStream.format("parquet"), checkpoint, trigger_seconds, available_now).start(out_path)
