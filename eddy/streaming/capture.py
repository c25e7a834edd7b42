"""Capture the first tweets of English-speaking authors from a stream into a text file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.ordered import take_first
from eddy.plans.tweets import CAPTURE_QUOTA, english_author
from eddy.sources.tables import stream_table
from eddy.streaming.jobs import run_every, write_batch_entry


def capture_english(
    spark: SparkSession, source: str, out_path: str, quota: int = CAPTURE_QUOTA,
    trigger_seconds: int = 10, available_now: bool = False, max_files_per_trigger: int | None = None,
) -> str:
    """Write tweets as they land until there are ``quota`` of them, then stop the stream.

    Every capture starts a new, empty text file: a folder of its own under
    ``out_path``, which is returned.  It has one line a tweet, in arrival order
    within each micro-batch; line breaks within a tweet become spaces.  With
    ``available_now`` the capture also ends when all landed files are read.
    """
    capture = f"{out_path.rstrip('/')}/capture-{uuid.uuid4().hex}"
    taken: dict[int, int] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        left = quota - sum(n for b, n in taken.items() if b < batch_id)
        if left > 0:
            first = take_first(english_author(batch).select("received_at", "tweet_id", "text"), ["received_at", "tweet_id"], left)
            write_batch_entry(first, batch_id, f"{capture}/rows")
            rows = spark.read.parquet(f"{capture}/rows/batch_id={batch_id}")
            line = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\r\n]+", " ")
            rows.orderBy("received_at", "tweet_id").select(line).write.mode("overwrite").text(f"{capture}/text/batch_id={batch_id:09d}")
            taken[batch_id] = rows.count()

    tweets = stream_table(spark, source, "tweets", max_files_per_trigger)
    query = run_every(tweets.writeStream.foreachBatch(write), f"{capture}/progress", trigger_seconds, available_now).start()
    while not query.awaitTermination(1):
        if sum(taken.values()) >= quota:
            query.stop()
    return f"{capture}/text"
