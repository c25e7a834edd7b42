"""Training jobs against an independent NumPy run, and matrix jobs against DuckDB."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from eddy.operators import linalg, ml
from eddy.plans import learning as ql
from eddy.plans import matrix as qm
from tests.conftest import assert_same, duck


def numpy_sgd(train_rows, steps, batch, sync_every, lr=0.01, initial=0.1):
    """Direct reimplementation of the update rule on the driver, for comparison only."""
    shards = {}
    for r in sorted(train_rows, key=lambda r: r["seq"]):
        shards.setdefault(r["shard"], []).append(r)
    shared = {}
    local = {s: {} for s in shards}
    for t in range(1, steps + 1):
        for s, exs in shards.items():
            copy = local[s]
            grads = {}
            for j in range(batch):
                ex = exs[((t - 1) * batch + j) % len(exs)]
                y = float(ex["label"])
                w = [shared.get(f, initial) + copy.get(f, 0.0) for f in ex["index"]]
                m = float(np.dot(w, [float(x) for x in ex["value"]]))
                for f, x in zip(ex["index"], ex["value"]):
                    g = lr / batch * y * (1 / (1 + math.exp(-y * m)) - 1) * float(x)
                    grads[f] = grads.get(f, 0.0) + g
            for f, g in grads.items():
                copy[f] = copy.get(f, 0.0) - g
        if t % sync_every == 0 or t == steps:
            for s in shards:
                for f, d in local[s].items():
                    shared[f] = shared.get(f, initial) + d
                local[s] = {}
    return shared


@pytest.mark.parametrize("steps,batch,sync_every", [(20, 1, 1), (4, 7, 1), (20, 1, 5), (6, 5, 3)])
def test_training_matches_numpy(spark, small, steps, batch, sync_every):
    train = ql._train(spark, small)
    got = {r["feature"]: r["weight"] for r in ml.train_sgd(train, steps, batch, sync_every)[0].collect()}
    want = numpy_sgd([r.asDict() for r in train.collect()], steps, batch, sync_every)
    assert set(got) == set(want)
    for f in want:
        assert math.isclose(got[f], want[f], rel_tol=1e-9, abs_tol=1e-12)


def test_one_step_example(spark):
    rows = [(0, 1, 1, [0, 2], [1.0, 2.0]), (1, 2, -1, [1, 2], [1.0, 1.0])]
    train = spark.createDataFrame(rows, "shard int, seq long, label long, index array<long>, value array<float>")
    got = {r["feature"]: round(r["weight"], 8) for r in ml.train_sgd(train, 1)[0].collect()}
    assert got == {0: 0.10425557, 1: 0.09450166, 2: 0.10301281}


def test_validation_partitions_records(spark, odd):
    raw = spark.read.parquet(f"{odd}/sparse_examples.parquet")
    valid, bad = ml.validate_examples(raw)
    assert valid.count() + bad.count() == raw.count()
    assert bad.filter("reason IS NULL").count() == 0
    shards = {r["file_no"]: r["shard"] for r in valid.select("file_no", "shard").distinct().collect()}
    for f, s in shards.items():
        assert s == (None if f == 22 else min(f // 5, 4))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_misclassified_against_sql(spark, scale, sf, odd):
    folder = sf if scale == "sf0.01" else odd
    assert_same(ql.test_misclassified(spark, folder), duck(folder), ql.TEST_MISCLASSIFIED_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_against_sql(spark, scale, sf, odd):
    folder = sf if scale == "sf0.01" else odd
    assert_same(ql.ingest_sparse_examples(spark, folder), duck(folder), ql.INGEST_SPARSE_EXAMPLES_SQL)


def test_learning_curve_matches_numpy(spark, small):
    train, test = (rows(spark, small).collect() for rows in (ql._train, ql._test))
    want = []
    for steps in (1, 6, 11, 16):
        w = numpy_sgd([r.asDict() for r in train], steps, 1, 1)
        margins = [r["label"] * sum(w.get(f, 0.1) * float(x) for f, x in zip(r["index"], r["value"])) for r in test]
        want.append((steps, sum(m < 0 for m in margins), len(test)))
    assert sorted(map(tuple, ql.learning_curve(spark, small).collect())) == want and want[0][2] > 0


@pytest.mark.parametrize("job,sql", [
    (qm.matrix_trace_of_square, qm.MATRIX_TRACE_OF_SQUARE_SQL),
    (qm.block_matrix_multiply, qm.BLOCK_MATRIX_MULTIPLY_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matrix_against_sql(spark, job, sql, scale, sf, odd):
    folder = sf if scale == "sf0.01" else odd
    assert_same(job(spark, folder), duck(folder), sql)


def test_trace_example_and_law(spark, sf):
    m = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0)], "i long, j long, v double")
    assert linalg.trace_of_square(m).first()["trace"] == 29.0
    a = spark.read.parquet(f"{sf}/matrix_entries.parquet")
    diag = linalg.multiply(a, a).filter("i = j").agg(F.sum("v")).first()[0]
    assert math.isclose(diag, linalg.trace_of_square(a).first()["trace"], rel_tol=1e-9)


@pytest.mark.parametrize("terms", [5, 2_000_000])
def test_product_of_tiles_matches_numpy(monkeypatch, terms):
    """Rows that are finished in one step or carried over several, a full row, and a sum of zero."""
    monkeypatch.setattr(linalg, "TERMS", terms)
    rng = np.random.default_rng(2)
    a = rng.integers(-2, 3, (12, 12)) * (rng.random((12, 12)) < 0.4)
    a[3] = 1
    listed = [(0, i, k, float(a[i, k])) for i, k in np.argwhere(a).tolist()] + [(1, j, k, float(a[k, j])) for k, j in np.argwhere(a).tolist()]
    rows = pa.table(dict(zip(("side", "outer", "k", "v"), map(list, zip(*listed, strict=True)), strict=True)))
    got = [(r["i"], r["j"], r["v"]) for b in linalg._multiply_tile(iter(rows.to_batches(7))) for r in b.to_pylist()]
    present = (a != 0).astype(int) @ (a != 0).astype(int) > 0
    assert sorted(got) == [(i, j, float((a @ a)[i, j])) for i, j in np.argwhere(present).tolist()]



def test_click_probabilities(spark, sf):
    rows = ql.click_probabilities(spark, sf.replace("sf0.01", "sf0.1")).collect()
    assert len(rows) == ql._test(spark, sf.replace("sf0.01", "sf0.1")).count()
    assert all(0 <= r.probability <= 1 for r in rows)
    good, bad = ([r.probability for r in rows if r.label == y] for y in (1, -1))
    wins = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert wins > 0.6


def test_click_probabilities_ignore_test_labels(spark, small):
    train, test = ql._train(spark, small), ql._test(spark, small)
    chances = lambda df: {r.seq: r.probability for r in ql.predict_clicks(train, df).collect()}
    assert chances(test) == chances(test.withColumn("label", -F.col("label")))
    assert {r.probability for r in ql.predict_clicks(train.limit(0), test).collect()} == {0.5}
