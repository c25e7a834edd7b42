"""Joining the two separately sent sides of user profiles within a timeout.

The batch form is an interval join on (user, 30-second bucket), so a user
with very many rows is spread over many buckets; the streaming form in
:mod:`eddy.streaming.jobs` is a watermarked stream-stream join with the same
time bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.joins import interval_pairs
from eddy.sources.tables import read_table

TIMEOUT_SECONDS = 30


def parts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_parts")


def _sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    gender = df.filter(F.col("side") == "gender").select(
        F.col("user_id").alias("g_user"), "gender", F.col("emitted_at").alias("g_at")
    )
    age = df.filter(F.col("side") == "age").select(
        F.col("user_id").alias("a_user"), "age", F.col("emitted_at").alias("a_at")
    )
    return gender, age


def single_join(df: DataFrame, seconds: int = TIMEOUT_SECONDS) -> DataFrame:
    """Every (gender row, age row) pair of a user sent at most ``seconds`` apart."""
    gender, age = _sides(df)
    pairs = interval_pairs(gender, age, "g_user", "a_user", "g_at", "a_at", seconds)
    return pairs.select(
        F.col("g_user").alias("user_id"), "gender", "age", F.greatest("g_at", "a_at").alias("joined_at")
    )


def profile_single_join(spark: SparkSession, folder: str) -> DataFrame:
    """Gender and age sides of each user joined when sent within 30 seconds."""
    return single_join(parts(spark, folder))


PROFILE_SINGLE_JOIN_SQL = """
SELECT g.user_id, g.gender, a.age, greatest(g.emitted_at, a.emitted_at) AS joined_at
FROM profile_parts g JOIN profile_parts a
  ON g.user_id = a.user_id AND g.side = 'gender' AND a.side = 'age'
 AND abs(epoch_us(g.emitted_at) - epoch_us(a.emitted_at)) <= 30000000
"""


def unmatched_parts(df: DataFrame, seconds: int = TIMEOUT_SECONDS) -> DataFrame:
    """Rows of either side with no partner of the other side within ``seconds``."""
    gender, age = _sides(df)
    lonely_g = interval_pairs(gender, age, "g_user", "a_user", "g_at", "a_at", seconds, "left_anti").select(
        F.col("g_user").alias("user_id"), F.lit("gender").alias("side"), F.col("g_at").alias("emitted_at")
    )
    lonely_a = interval_pairs(age, gender, "a_user", "g_user", "a_at", "g_at", seconds, "left_anti").select(
        F.col("a_user").alias("user_id"), F.lit("age").alias("side"), F.col("a_at").alias("emitted_at")
    )
    return lonely_g.unionByName(lonely_a)


def unmatched_profile_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile sides whose partner side never arrived within the timeout."""
    return unmatched_parts(parts(spark, folder))


UNMATCHED_PROFILE_PARTS_SQL = """
SELECT p.user_id, p.side, p.emitted_at FROM profile_parts p
WHERE p.side IN ('gender', 'age') AND NOT EXISTS (
  SELECT 1 FROM profile_parts o
  WHERE o.user_id = p.user_id AND o.side = CASE WHEN p.side = 'gender' THEN 'age' ELSE 'gender' END
    AND abs(epoch_us(o.emitted_at) - epoch_us(p.emitted_at)) <= 30000000
)
"""


def repeated_sides(df: DataFrame, seconds: int = TIMEOUT_SECONDS) -> DataFrame:
    """Users who sent two rows of the same side within the timeout (a one-to-one join breaks there).

    Returns ``user_id``, ``side`` and the two times.
    """
    tagged = df.withColumn("_i", F.monotonically_increasing_id())
    a = tagged.select(F.col("user_id").alias("u1"), F.col("side").alias("s1"), F.col("emitted_at").alias("t1"),
                      F.col("_i").alias("i1"))
    b = tagged.select(F.col("user_id").alias("u2"), F.col("side").alias("s2"), F.col("emitted_at").alias("t2"),
                      F.col("_i").alias("i2"))
    pairs = interval_pairs(a, b, "u1", "u2", "t1", "t2", seconds)
    return pairs.filter((F.col("s1") == F.col("s2")) & (F.col("i1") < F.col("i2"))).select(
        F.col("u1").alias("user_id"), F.col("s1").alias("side"), F.col("t1").alias("first_at"), F.col("t2").alias("second_at")
    )
