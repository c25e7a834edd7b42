"""Sparse logistic regression trained by stochastic gradient descent.

The model is a table ``(feature, weight)`` holding only the features that
training touched; a missing row means the initial weight.  Training runs where
the examples lie: each shard takes its own copy of the weights through some
steps, and the copies' changes are added into the shared model.

The update is ``w -= lr / batch * y * (sigmoid(y * w.x) - 1) * x`` with labels
-1 and +1 and no bias or regulariser.  ``sync_every=1`` is synchronous SGD.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.session import cut_lineage

N_FEATURES = 33_762_578
INITIAL_WEIGHT = 0.1
TEST_FILE = 22


def shard_of_file(file_no) -> F.Column:
    """Training shard of a source file: 0-4, 5-9, 10-14, 15-19 and 20-21; the test file has none."""
    f = F.col(file_no) if isinstance(file_no, str) else file_no
    return F.when((f >= 0) & (f <= 21), F.least(F.floor(f / 5), F.lit(4)).cast("int"))


def validate_examples(df: DataFrame, n_features: int = N_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Split records into (valid, quarantined with ``reason``).

    Valid: label -1 or +1; index and value non-null, non-empty and of equal
    length; every position in ``[0, n_features)``; no repeated position;
    file 0 to 22.  Valid rows gain ``split`` ('train' or 'test') and ``shard``.
    """
    reason = (
        F.when(F.col("label").isNull() | ~F.col("label").isin(-1, 1), F.lit("label not -1 or +1"))
        .when(F.col("index").isNull() | F.col("value").isNull(), F.lit("missing arrays"))
        .when(F.size("index") == 0, F.lit("empty arrays"))
        .when(F.size("index") != F.size("value"), F.lit("arrays of unequal length"))
        .when(F.size(F.array_compact("index")) != F.size("index"), F.lit("position out of range"))
        .when((F.array_min("index") < 0) | (F.array_max("index") >= n_features), F.lit("position out of range"))
        .when(F.size(F.array_distinct("index")) != F.size("index"), F.lit("repeated position"))
        .when(F.col("file_no").isNull() | (F.col("file_no") < 0) | (F.col("file_no") > TEST_FILE), F.lit("unknown file"))
    )
    tagged = df.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).select(
        "seq", "file_no",
        F.when(F.col("file_no") == TEST_FILE, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        shard_of_file("file_no").alias("shard"),
        "label", "index", "value",
    )
    return valid, tagged.filter(F.col("reason").isNotNull())


def entries(examples: DataFrame, *keep: str) -> DataFrame:
    """One row per (example, position): ``feature`` and ``x`` (double)."""
    return examples.select(
        *keep, F.explode(F.arrays_zip("index", "value")).alias("_e")
    ).select(*keep, F.col("_e.index").alias("feature"), F.col("_e.value").cast("double").alias("x"))


def margins(example_entries: DataFrame, weights: DataFrame, keys: list[str], initial: float = INITIAL_WEIGHT) -> DataFrame:
    """``sum(x * w)`` per example, missing weights taken as ``initial``."""
    joined = example_entries.join(weights, "feature", "left")
    return joined.groupBy(*keys).agg(
        F.sum(F.col("x") * F.coalesce(F.col("weight"), F.lit(initial))).alias("margin")
    )


def misclassified(test: DataFrame, weights: DataFrame, initial: float = INITIAL_WEIGHT) -> DataFrame:
    """``errors`` (label * margin < 0; a zero margin is right) and ``total`` test records."""
    m = margins(entries(test, "seq", "label"), weights, ["seq", "label"], initial)
    return m.agg(
        F.count(F.when(F.col("label") * F.col("margin") < 0, 1)).cast("long").alias("errors"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def first_examples(train: DataFrame, count: int) -> DataFrame:
    """Each shard's ``count`` first examples by ``seq``, one shard after another where they will be used.

    Spark limits the rows inside every task before the shuffle, so the training
    set is never sorted as a whole.
    """
    ordered = Window.partitionBy("shard").orderBy("seq")
    numbered = train.select("shard", "seq", "label", "index", "value").withColumn("place", F.row_number().over(ordered))
    return cut_lineage(numbered.filter(F.col("place") <= count))


def _train_shard(
    examples: pd.DataFrame, steps: range, batch: int, lr: float, initial: float, features: np.ndarray, weights: np.ndarray
) -> pd.DataFrame:
    """Take one shard's own copy of the weights through ``steps``; gives the changes."""
    examples = examples.sort_values("place")
    sizes, labels = examples["index"].str.len().to_numpy(), examples["label"].to_numpy(float)
    names, at = np.unique(np.concatenate(examples["index"].to_numpy()), return_inverse=True)
    x, ends = np.concatenate(examples["value"].to_numpy()).astype(float), np.cumsum(sizes)
    copy, touched = np.full(len(names), initial), np.zeros(len(names), bool)
    known = np.isin(names, features)
    copy[known] = weights[np.searchsorted(features, names[known])]
    shared = copy.copy()
    for step in steps:
        change = np.zeros(len(names))
        for example in (np.arange(step * batch, (step + 1) * batch) % len(examples)).tolist():
            mine = slice(ends[example] - sizes[example], ends[example])
            y, places = labels[example], at[mine]
            margin = copy[places] @ x[mine]
            change[places] += lr / batch * y * (1 / (1 + np.exp(-y * margin)) - 1) * x[mine]
            touched[places] = True
        copy -= change
    return pd.DataFrame({"feature": names[touched], "delta": (copy - shared)[touched]})


def train_sgd(
    train: DataFrame,
    steps: int = 20,
    batch: int = 1,
    sync_every: int = 1,
    lr: float = 0.01,
    initial: float = INITIAL_WEIGHT,
    snapshots: tuple[int, ...] = (),
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Train on ``train`` (valid training rows with ``shard``); return weights and snapshots.

    Every step each shard takes its next ``batch`` examples by ``seq``, cycling
    when it runs out, and, with margins on its own copy of the weights, subtracts
    ``lr / batch * y * (sigmoid(y * m) - 1) * x`` from its copy.  After every
    ``sync_every`` steps and after the last, the shards' changes are added into
    the shared weights and every copy starts from them again.

    The examples are dealt to their shards' tasks once and stay there; between
    rounds only changed weights move.  At most ``shards * steps * batch``
    examples can ever be taken, so the parameters bound both what a task
    holds and the weights that pass between rounds.  ``snapshots`` lists steps after which the
    shared weights are also returned (they must fall on sync points).
    """
    spark = train.sparkSession
    examples = first_examples(train, steps * batch)
    weights = pd.DataFrame({"feature": np.zeros(0, np.int64), "weight": np.zeros(0)})
    kept: dict[int, DataFrame] = {}
    for start in range(0, steps, sync_every):
        taken = range(start, min(start + sync_every, steps))
        features, values = weights["feature"].to_numpy(), weights["weight"].to_numpy()

        def advance(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = pd.concat([*frames, pd.DataFrame({"shard": []})])
            for _, shard in rows.groupby("shard"):
                yield _train_shard(shard, taken, batch, lr, initial, features, values)

        changes = examples.mapInPandas(advance, "feature long, delta double").toPandas()
        summed = changes.groupby("feature")["delta"].sum()
        weights = weights.set_index("feature")["weight"].reindex(summed.index.union(features), fill_value=initial)
        weights = weights.add(summed, fill_value=0.0).rename_axis("feature").rename("weight").reset_index()
        if taken[-1] + 1 in snapshots:
            kept[taken[-1] + 1] = _table(spark, weights)
    return _table(spark, weights), kept


def _table(spark: SparkSession, weights: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(weights, "feature long, weight double")
