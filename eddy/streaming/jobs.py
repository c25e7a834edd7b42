"""Structured Streaming forms of the stream jobs.

Each ``start_*`` function watches a landing folder (see
:func:`eddy.sources.tables.stream_table`), applies the same column logic as
the batch job of the same name, and starts a query whose progress lives in
``checkpoint``.  Stopping and starting again with the same checkpoint resumes
where the last committed micro-batch ended, so no input row is lost or
counted twice.  ``available_now=True`` processes everything landed so far
and stops, which is how the tests and scheduled runs drive them.

Sinks are written so that a retried micro-batch replaces its own output
instead of adding to it: the Parquet file sink commits files through its
metadata log, and the keyed tables below are written one folder per batch id
with overwrite.
"""

from __future__ import annotations

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eddy.functions.text import words
from eddy.operators.windows import sliding_counts
from eddy.plans.devices import first_arrivals
from eddy.plans.interactions import count_watched, split_interactions
from eddy.plans.tweets import (
    landed_tweets, merge_partial_counts, partial_word_counts, top_words, topic_word_records, window_counts,
)
from eddy.sources.tables import stream_csv_interactions, stream_table


def write_batch_entry(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing an earlier try."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _keyed_by_batch(rows: DataFrame, path: str, checkpoint: str):
    """A stream writer that puts each micro-batch in a folder of its own under ``path``."""
    write = lambda batch, batch_id: write_batch_entry(batch, batch_id, path)
    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def run_every(writer, checkpoint: str, seconds: int, available_now: bool):
    """Set where a stream writer keeps its progress, and how often it runs."""
    return _trigger(writer.option("checkpointLocation", checkpoint), seconds, available_now)


def _trigger(writer, seconds: int, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{seconds} seconds")


# ------------------------------------------------------------ mention sink

def start_mention_sink(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the target account of every ``MT`` interaction to a Parquet folder.

    The file sink records each batch's files in its metadata log before the
    batch counts as done, so after a restart every input row is written once.
    """
    rows = stream_table(spark, source, "interactions", max_files_per_trigger)
    mentions = rows.filter(F.col("interaction") == "MT").select("user_b")
    writer = mentions.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger_seconds, available_now).start(out_path)


# ---------------------------------------------------- exactly-once counting

def start_exactly_once_total(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a global row count and log it per micro-batch, keyed by batch id.

    The count is Spark's own streaming aggregate, whose state is committed
    with the checkpoint.  Each batch writes ``(batch_id, total)`` to
    ``log_path/batch_id=N`` with overwrite, so a retried batch replaces its
    entry.  :func:`read_total` gives the latest total.
    """
    rows = stream_table(spark, source, "interactions", max_files_per_trigger)
    totals = rows.agg(F.count(F.lit(1)).alias("total"))

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_entry(batch.select(F.col("total").cast("long")).coalesce(1), batch_id, log_path)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(log_batch)
    return _trigger(writer, trigger_seconds, available_now).start()


def read_total(spark: SparkSession, log_path: str) -> DataFrame:
    """The total of the latest logged batch (one row, ``total``)."""
    log = spark.read.parquet(log_path)
    return log.agg(F.max_by("total", "batch_id").cast("long").alias("total"))


# ---------------------------------------------------- upserted word counts

def start_word_count_upserts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of every tweet word, upserted into a keyed table each batch.

    The streaming aggregate emits only words whose count changed (update
    mode).  Each batch's changed rows go to ``table_path/batch_id=N`` with
    overwrite; the table's current state is the row of each word from its
    latest batch (:func:`read_upserted`).  Writes are proportional to the
    changed keys, never to the whole table.
    """
    tweets = stream_table(spark, source, "tweets", max_files_per_trigger)
    counts = tweets.select(F.explode(words("text")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch_entry(batch, batch_id, table_path)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _trigger(writer, trigger_seconds, available_now).start()


def read_upserted(spark: SparkSession, table_path: str, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Current state of a batch-keyed table: per key, the values of its latest batch."""
    log = spark.read.parquet(table_path)
    latest = F.max_by(F.struct(*value_cols), "batch_id").alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


# ------------------------------------------------- per-device running sums

RUNNING_SUMS_OUT = "msg_id long, arrived_at timestamp, device_id long, running_sum long, running_total long"
RUNNING_SUMS_STATE = "running_sum long, running_total long"


def _running_sums(key, batches, state):
    """Continue one device's two running sums over its rows of this batch."""
    if state.exists:
        base_sum, base_total = state.get
    else:
        base_sum, base_total = 0, 0
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["arrived_at", "msg_id"], kind="stable")
    sums = base_sum + pdf["value"].fillna(0).astype("int64").cumsum()
    totals = base_total + sums.cumsum()
    if len(pdf):
        state.update((int(sums.iloc[-1]), int(totals.iloc[-1])))
    yield pd.DataFrame({
        "msg_id": pdf["msg_id"].to_numpy(),
        "arrived_at": pdf["arrived_at"].to_numpy(),
        "device_id": pdf["device_id"].to_numpy(),
        "running_sum": sums.to_numpy(),
        "running_total": totals.to_numpy(),
    })


def start_device_running_sums(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per device, the running sum of values and the running sum of those sums.

    Each device's two sums live in Spark's state store, committed with the
    checkpoint, so a restarted query continues them without repeating or
    losing rows.  Within a batch a device's rows are taken in arrival order
    (``arrived_at``, then ``msg_id``); landed files are expected in arrival
    order.
    """
    readings = stream_table(spark, source, "device_readings", max_files_per_trigger).select(
        "msg_id", "arrived_at", "device_id", "value"
    )
    sums = readings.groupBy("device_id").applyInPandasWithState(
        _running_sums, RUNNING_SUMS_OUT, RUNNING_SUMS_STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = sums.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger_seconds, available_now).start(out_path)


# ------------------------------------------------------ topic word counts

def start_topic_word_count(
    spark: SparkSession,
    bootstrap_servers: str,
    in_topic: str,
    out_topic: str,
    checkpoint: str,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Count words of the messages on ``in_topic`` and publish changed counts to ``out_topic``.

    Needs Spark's Kafka connector on the classpath.  Each input message's
    value is read as text; each batch publishes ``word -> count`` for the
    words whose count changed.
    """
    messages = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", in_topic)
        .option("startingOffsets", "earliest")
        .load()
        .select(F.col("value").cast("string").alias("text"))
    )
    records = topic_word_records(messages)
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", out_topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


# ------------------------------------------------------- replay removal

READING_COLS = ["msg_id", "device_id", "seq", "value", "emitted_at", "arrived_at"]


def start_drop_replays(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each message id once, at its earliest arrival, however late it is sent again.

    The earliest copy of every id stays in Spark's state, which therefore
    grows with the ids; :func:`eddy.session.build_session` keeps state in
    RocksDB, on disk.  Each batch writes the ids it met, keyed by batch id;
    :func:`read_first_arrivals` gives the table.
    """
    firsts = first_arrivals(stream_table(spark, source, "device_readings", max_files_per_trigger))
    writer = _keyed_by_batch(firsts, table_path, checkpoint).outputMode("update")
    return _trigger(writer, trigger_seconds, available_now).start()


def read_first_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    """The first arrival of every message that :func:`start_drop_replays` has met."""
    return read_upserted(spark, table_path, ["msg_id"], READING_COLS[1:])


# ------------------------------------------- complete results, every trigger

def start_window_counts(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    csv: bool = False,
) -> StreamingQuery:
    """Sliding one-hour interaction counts per type; each trigger writes them all, by window.

    ``csv`` reads headerless CSV files instead of Parquet.
    :func:`read_snapshot` gives the latest complete result.
    """
    rows = stream_csv_interactions(spark, source) if csv else stream_table(spark, source, "interactions", max_files_per_trigger)
    counts = sliding_counts(rows, "event_time", "interaction").orderBy("window_start", "interaction")
    writer = _keyed_by_batch(counts, out_path, checkpoint).outputMode("complete")
    return _trigger(writer, trigger_seconds, available_now).start()


def start_watchlist_counts(
    spark: SparkSession,
    source: str,
    watchlist_lines: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger_seconds: int = 5,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running interaction count of every watched account; each trigger writes them all.

    The list is taken from ``watchlist_lines`` (column ``line``, ids between
    commas).  :func:`read_snapshot` gives the latest complete result.
    """
    rows = stream_table(spark, source, "interactions", max_files_per_trigger)
    counts = count_watched(rows, watchlist_lines)
    writer = _keyed_by_batch(counts, out_path, checkpoint).outputMode("complete")
    return _trigger(writer, trigger_seconds, available_now).start()


def read_snapshot(spark: SparkSession, out_path: str) -> DataFrame:
    """The complete result of the latest trigger."""
    log = spark.read.parquet(out_path)
    latest = log.agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") == latest).drop("batch_id")


# ------------------------------------- hot words, counted by several sources

PARTIAL_KEYS = ["slot", "word", "source"]


def start_partial_word_counts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    sources: int = 8,
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count words per three-second slot in ``sources`` partial counts.

    Each source keeps its own count of a word in Spark's state and reports it
    anew whenever it changes, so a very hot word is spread over several tasks.
    :func:`read_rolling_top_words` adds the latest reports up.
    """
    tweets = stream_table(spark, source, "tweets", max_files_per_trigger)
    partial = partial_word_counts(tweets, 3, sources)
    return _trigger(_keyed_by_batch(partial, table_path, checkpoint).outputMode("update"), trigger_seconds, available_now).start()


def read_rolling_top_words(spark: SparkSession, table_path: str, n: int = 5) -> DataFrame:
    """The top words of each nine-second window, from the latest count that every source reported."""
    latest = read_upserted(spark, table_path, PARTIAL_KEYS, ["count"])
    return top_words(window_counts(merge_partial_counts(latest), 3, 3), n)


# ------------------------------------------------------------------ landing

def start_interaction_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    archive: str | None = None,
) -> StreamingQuery:
    """Append valid interaction lines to one table and unusable ones to another.

    A line that lands again, even much later, is taken once.  With ``archive``,
    files move to that folder once a later trigger finds them finished.
    """
    rows = stream_table(spark, source, "interactions", max_files_per_trigger, archive)
    lines = rows.dropDuplicates(["source_file", "line_no"])

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # two tables are written from it
        valid, quarantined = split_interactions(batch)
        write_batch_entry(valid, batch_id, table_path)
        write_batch_entry(quarantined, batch_id, quarantine_path)
        batch.unpersist()

    writer = lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(land)
    return _trigger(writer, trigger_seconds, available_now).start()


def start_tweet_landing(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every tweet to a Parquet folder once, however often it is delivered."""
    rows = landed_tweets(stream_table(spark, source, "tweets", max_files_per_trigger))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger_seconds, available_now).start(out_path)


# ------------------------------------------------ watermarked sliding sums

def start_watermarked_sliding_sums(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    lag: str = "5 seconds",
    size: str = "5 seconds",
    slide: str = "3 seconds",
    trigger_seconds: int = 10,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Event-time sliding sums of reading values that tolerate ``lag`` of lateness.

    The watermark trails the greatest ``emitted_at`` seen by ``lag``; a window
    is written once the watermark passes its end, and rows for windows
    already closed are dropped.  Spark advances the watermark between
    micro-batches, so lateness is judged per batch rather than per row as in
    :func:`eddy.plans.devices.watermarked_sliding_sums`.
    """
    rows = stream_table(spark, source, "device_readings", max_files_per_trigger).withWatermark("emitted_at", lag)
    sums = rows.groupBy(F.window("emitted_at", size, slide)).agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0))).cast("long").alias("sum"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "sum", "n_rows")
    writer = sums.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger_seconds, available_now).start(out_path)
