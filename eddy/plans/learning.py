"""Sparse logistic regression jobs over the decoded training records.

Records of files 0-21 train, file 22 tests.  Training shards follow the
source files (0-4, 5-9, 10-14, 15-19, 20-21); within a shard examples are taken
in ascending ``seq``, cycling when the shard runs out.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import ml
from eddy.sources.tables import read_table


def valid_examples(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = ml.validate_examples(read_table(spark, folder, "sparse_examples"))
    return valid


def ingest_sparse_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Validated records with split and shard; malformed records go to quarantine.

    :func:`write_examples` writes both tables, the valid one partitioned by split.
    """
    return valid_examples(spark, folder)


INGEST_SPARSE_EXAMPLES_SQL = """
SELECT seq, file_no,
       CASE WHEN file_no = 22 THEN 'test' ELSE 'train' END AS split,
       CASE WHEN file_no = 22 THEN NULL ELSE least(file_no // 5, 4) END::INT AS shard,
       label, index, value
FROM sparse_examples
WHERE label IN (-1, 1) AND index IS NOT NULL AND value IS NOT NULL AND len(index) > 0
  AND len(index) = len(value) AND list_min(index) >= 0 AND list_max(index) < 33762578
  AND len(list_filter(index, lambda p: p IS NULL)) = 0
  AND len(list_distinct(index)) = len(index) AND file_no BETWEEN 0 AND 22
"""


def write_examples(spark: SparkSession, folder: str, out_dir: str, quarantine_dir: str) -> None:
    valid, bad = ml.validate_examples(read_table(spark, folder, "sparse_examples"))
    valid.write.mode("overwrite").partitionBy("split").parquet(out_dir)
    bad.write.mode("overwrite").parquet(quarantine_dir)


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return valid_examples(spark, folder).filter(F.col("split") == "train")


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return valid_examples(spark, folder).filter(F.col("split") == "test")


def sync_sgd_training(spark: SparkSession, folder: str, steps: int = 20) -> DataFrame:
    """Five shards, one example each per step, gradients added, twenty steps."""
    weights, _ = ml.train_sgd(_train(spark, folder), steps=steps, batch=1, sync_every=1)
    return weights


def minibatch_sgd_training(spark: SparkSession, folder: str, steps: int = 10, batch: int = 100) -> DataFrame:
    """Each shard averages 100 examples' gradients per step; shard averages are added."""
    weights, _ = ml.train_sgd(_train(spark, folder), steps=steps, batch=batch, sync_every=1)
    return weights


def local_sgd_training(spark: SparkSession, folder: str, steps: int = 20, sync_every: int = 5) -> DataFrame:
    """Each shard trains its own copy; changes are added to the shared model every few steps."""
    weights, _ = ml.train_sgd(_train(spark, folder), steps=steps, batch=1, sync_every=sync_every)
    return weights


def local_minibatch_sgd_training(
    spark: SparkSession, folder: str, steps: int = 10, batch: int = 100, sync_every: int = 5
) -> DataFrame:
    """Mini-batch local SGD: copies train on batches of 100, merged every few steps."""
    weights, _ = ml.train_sgd(_train(spark, folder), steps=steps, batch=batch, sync_every=sync_every)
    return weights


def test_misclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Test records the untrained all-0.1 model gets wrong, and the number of test records."""
    empty = spark.createDataFrame([], "feature long, weight double")
    return ml.misclassified(_test(spark, folder), empty)


TEST_MISCLASSIFIED_SQL = """
WITH t AS (
  SELECT * FROM sparse_examples
  WHERE label IN (-1, 1) AND index IS NOT NULL AND value IS NOT NULL AND len(index) > 0
    AND len(index) = len(value) AND list_min(index) >= 0 AND list_max(index) < 33762578
    AND len(list_distinct(index)) = len(index) AND file_no = 22
)
SELECT count(*) FILTER (WHERE label * 0.1 * list_sum(list_transform(value, lambda v: v::DOUBLE)) < 0)::BIGINT AS errors,
       count(*)::BIGINT AS total FROM t
"""


def learning_curve(spark: SparkSession, folder: str, at=(1, 6, 11, 16), steps: int = 20) -> DataFrame:
    """Test errors of synchronous SGD after the listed updates."""
    _, snaps = ml.train_sgd(_train(spark, folder), steps=steps, batch=1, sync_every=1, snapshots=tuple(at))
    test = _test(spark, folder)
    out = None
    for s in at:
        r = ml.misclassified(test, snaps[s]).select(F.lit(s).cast("int").alias("step"), "errors", "total")
        out = r if out is None else out.unionByName(r)
    return out


def click_tokens(examples: DataFrame) -> F.Column:
    """An example's features as words: its position, with the value in halves where it is not 1."""
    pairs = F.arrays_zip("index", "value")
    step = lambda v: F.when(v != 1, F.concat(F.lit(":"), F.floor(v * 2).cast("string"))).otherwise("")
    return F.transform(pairs, lambda p: F.concat(p["index"].cast("string"), F.coalesce(step(p["value"]), F.lit(":"))))


def predict_clicks(
    train: DataFrame, test: DataFrame, buckets: int = 1 << 18, penalty: float = 0.01, iterations: int = 20
) -> DataFrame:
    """Fit a logistic regression on all of ``train`` and give ``test`` rows a ``probability`` of label +1.

    Features are hashed into ``buckets``, which bounds the model whatever the
    number of positions.  Without training records every probability is a half.
    """
    words = lambda df: df.withColumn("words", click_tokens(df))
    if train.isEmpty():
        return test.select("seq", "label", F.lit(0.5).alias("probability"))
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="words", outputCol="features")
    model = LogisticRegression(
        labelCol="clicked", regParam=penalty, maxIter=iterations, standardization=False, aggregationDepth=3
    ).fit(hashed.transform(words(train)).select("features", (F.col("label") > 0).cast("double").alias("clicked")))
    scored = model.transform(hashed.transform(words(test)))
    return scored.select("seq", "label", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))


def click_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of a positive label for every valid test record, learned from all training records."""
    return predict_clicks(_train(spark, folder), _test(spark, folder))
