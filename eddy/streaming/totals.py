"""Running totals with a version for every micro-batch, and the streams built on them.

A micro-batch that fails half-way is run again under the same number.  Each
batch therefore reads the totals as they were before it, and writes its own
version over any earlier try; running it again changes nothing.

A version holds the keys that changed.  Every :data:`FULL_EVERY`-th one holds all
keys, so reading the totals never goes further back than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.text import words
from eddy.plans.interactions import file_counts, rank_files
from eddy.plans.tweets import read_blocklist, remove_blocked
from eddy.sources.tables import stream_table
from eddy.streaming.jobs import run_every, write_batch_entry

FULL_EVERY = 20


def totals_before(spark: SparkSession, path: str, keys: Sequence[T.StructField], version: int) -> DataFrame:
    """Each key's ``total`` when micro-batch ``version`` began."""
    schema = T.StructType([*keys, T.StructField("total", T.LongType())])
    if version == 0:
        return spark.createDataFrame([], schema)
    first = (version - 1) // FULL_EVERY * FULL_EVERY
    folders = [f"{path.rstrip('/')}/batch_id={n}" for n in range(first, version)]
    log = spark.read.schema(schema.add("batch_id", T.LongType())).option("basePath", path).parquet(*folders)
    return log.groupBy(*(k.name for k in keys)).agg(F.max_by("total", "batch_id").alias("total"))


def write_totals(changed: DataFrame, before: DataFrame, path: str, version: int) -> None:
    """Store the new totals of ``changed`` keys (the key columns and ``total``) as a version."""
    if version % FULL_EVERY == 0:
        keys = [c for c in before.columns if c != "total"]
        changed = changed.unionByName(before.join(changed, keys, "left_anti"))
    write_batch_entry(changed, version, path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The latest total of every key."""
    log = spark.read.parquet(path)
    keys = [f for f in log.schema if f.name not in ("total", "batch_id")]
    return totals_before(spark, path, keys, log.agg(F.max("batch_id")).first()[0] + 1)


# --------------------------------------------- interactions, file by file

ACCOUNT = [T.StructField("user_b", T.LongType())]


def count_files(batch: DataFrame, version: int, totals_path: str) -> DataFrame:
    """Counts of each account after every landed file of a micro-batch; keeps the totals.

    Gives ``source_file``, ``user_b``, ``count`` and ``prev_count``.  Files of one
    batch are taken in the order of their names.
    """
    before = totals_before(batch.sparkSession, totals_path, ACCOUNT, version)
    earlier = F.coalesce("total", F.lit(0))
    changes = file_counts(batch).join(before, "user_b", "left").select(
        "source_file", "user_b", (F.col("count") + earlier).alias("count"), (F.col("prev_count") + earlier).alias("prev_count")
    )
    write_totals(changes.groupBy("user_b").agg(F.max("count").alias("total")), before, totals_path, version)
    return changes


def start_count_changes(
    spark: SparkSession, source: str, out_path: str, totals_path: str, checkpoint: str,
    trigger_seconds: int = 10, available_now: bool = False, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each account's new and previous interaction count after every landed file.

    The streaming form of :func:`eddy.plans.interactions.word_count_changes`.
    Files must land in the order of their names.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch_entry(count_files(batch, batch_id, totals_path), batch_id, out_path)

    rows = stream_table(spark, source, "interactions", max_files_per_trigger).select("source_file", "user_b")
    return run_every(rows.writeStream.foreachBatch(count), checkpoint, trigger_seconds, available_now).start()


def rank_batch(batch: DataFrame, version: int, out_path: str, totals_path: str, n: int = 10) -> None:
    """Write the ranking after every landed file of a micro-batch.

    The last ranking written before this batch is merged with the accounts
    that changed, so accounts without new rows keep their places.
    """
    carried = None
    if version > 0:
        log = batch.sparkSession.read.schema("source_file string, rank int, user_b long, count long, batch_id long").parquet(out_path)
        log = log.filter(F.col("batch_id") < version)
        last = log.agg(F.max(F.struct("batch_id", "source_file")).alias("last"))
        carried = log.join(F.broadcast(last), F.struct("batch_id", "source_file") == F.col("last")).select("user_b", "count")
    files = batch.select("source_file").distinct()
    write_batch_entry(rank_files(count_files(batch, version, totals_path), files, n, carried), version, out_path)


def start_account_leaderboard(
    spark: SparkSession, source: str, out_path: str, totals_path: str, checkpoint: str, n: int = 10,
    trigger_seconds: int = 10, available_now: bool = False, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write the ``n`` accounts with the most interactions so far after every landed file.

    The streaming form of :func:`eddy.plans.interactions.account_leaderboard`.
    Files must land in the order of their names.
    """
    rank = lambda batch, batch_id: rank_batch(batch, batch_id, out_path, totals_path, n)
    rows = stream_table(spark, source, "interactions", max_files_per_trigger).select("source_file", "user_b")
    return run_every(rows.writeStream.foreachBatch(rank), checkpoint, trigger_seconds, available_now).start()


# ------------------------------------------------ word counts with a blocklist

WORD = [T.StructField("word", T.StringType())]


def start_blocklist_word_counts(
    spark: SparkSession, source: str, blocklist_path: str | None, totals_path: str, checkpoint: str,
    trigger_seconds: int = 5, available_now: bool = False, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running word counts that skip the words on a blocklist file, read anew by every trigger.

    A word added to the file keeps its count and stops growing; a missing file
    blocks nothing.  :func:`read_totals` gives the counts.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        found = remove_blocked(batch.select(F.explode(words("text")).alias("word")), read_blocklist(spark, blocklist_path))
        before = totals_before(spark, totals_path, WORD, batch_id)
        counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(before, "word", "left")
        write_totals(counts.select("word", (F.col("n") + F.coalesce("total", F.lit(0))).alias("total")), before, totals_path, batch_id)

    rows = stream_table(spark, source, "tweets", max_files_per_trigger).select("text")
    return run_every(rows.writeStream.foreachBatch(count), checkpoint, trigger_seconds, available_now).start()
