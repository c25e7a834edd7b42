"""Declared schemas and readers for the landed tables.

Every reader declares its schema; nothing is inferred.  Batch readers take
the folder that holds one Parquet file per table.  Streaming readers watch the
same folder, selecting one table's files with ``pathGlobFilter``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.text import whole_long
from eddy.functions.times import event_time

INTERACTIONS = T.StructType(
    [
        T.StructField("user_a", T.LongType()),
        T.StructField("user_b", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("interaction", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

AUTHOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("friends_count", T.IntegerType()),
        T.StructField("followers_count", T.IntegerType()),
    ]
)

TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", AUTHOR),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DEVICE_READINGS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

PROFILE_PARTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

SPARSE_EXAMPLES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("file_no", T.IntegerType()),
        T.StructField("label", T.LongType()),
        T.StructField("index", T.ArrayType(T.LongType())),
        T.StructField("value", T.ArrayType(T.FloatType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "interactions": INTERACTIONS,
    "tweets": TWEETS,
    "device_readings": DEVICE_READINGS,
    "profile_parts": PROFILE_PARTS,
    "sparse_examples": SPARSE_EXAMPLES,
    "watchlist_lines": T.StructType(
        [T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
    ),
    "filter_rules": T.StructType(
        [
            T.StructField("valid_from", T.TimestampType()),
            T.StructField("rule", T.StringType()),
            T.StructField("max_friends", T.IntegerType()),
            T.StructField("tags", T.ArrayType(T.StringType())),
        ]
    ),
    "web_links": T.StructType([T.StructField("line", T.StringType())]),
    "follows": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("follower_id", T.LongType()),
            T.StructField("followed_at", T.TimestampType()),
        ]
    ),
    "requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("func", T.StringType()),
            T.StructField("args", T.StringType()),
            T.StructField("requested_at", T.TimestampType()),
        ]
    ),
    "trend_lines": T.StructType(
        [T.StructField("window_start", T.TimestampType()), T.StructField("line", T.StringType())]
    ),
    "host_counters": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("host", T.StringType()),
            T.StructField("phase", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("taken_at", T.TimestampType()),
            T.StructField("text", T.StringType()),
        ]
    ),
    "matrix_entries": T.StructType(
        [
            T.StructField("i", T.LongType()),
            T.StructField("j", T.LongType()),
            T.StructField("v", T.DoubleType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None, archive: str | None = None
) -> DataFrame:
    """Streaming read of one table's Parquet files in ``folder``.

    A file source watches a directory, so the table's files are selected with
    ``pathGlobFilter``; new files dropped into the folder are picked up.
    Finished files move to ``archive``, if given, which must lie outside ``folder``.
    """
    reader = (
        spark.readStream.schema(SCHEMAS[name])
        .option("pathGlobFilter", f"{name}*.parquet")
        .option("recursiveFileLookup", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.parquet(folder)


def stream_csv_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Watch a folder of headerless CSV files of interactions: two accounts, time and type.

    Times may be text or epoch numbers (see :func:`eddy.functions.times.event_time`).
    """
    kinds = "user_a long, user_b long, event_time string, interaction string"
    lines = spark.readStream.schema(kinds).option("header", "false").option("ignoreLeadingWhiteSpace", "false").csv(folder)
    return lines.withColumn("event_time", event_time("event_time"))


def watched_ids(watchlist_lines: DataFrame) -> DataFrame:
    """Distinct watched account ids from comma-separated lines.

    Items are trimmed of spaces; only an optional minus sign followed by
    decimal digits that fits in 64 bits is an id.  Empty items, blank lines and
    junk such as ``n/a`` or ``1e5`` are ignored.
    """
    items = watchlist_lines.select(F.explode(F.split(F.col("line"), ",", -1)).alias("item"))
    return (
        items.select(whole_long(F.trim(F.col("item"))).alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Word vertices from ``id: w1 w2 ...`` text lines (see :func:`eddy.sources.sinks.write_vertices`).

    One row a line; a line without words gives an empty array.
    """
    line = F.col("value")
    words = F.split(F.regexp_replace(line, r"\A[^:]*:?", ""), r"\s+")
    return spark.read.text(path).select(
        whole_long(F.trim(F.substring_index(line, ":", 1))).alias("id"), F.filter(words, lambda w: w != "").alias("words")
    )
