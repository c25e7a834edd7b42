"""Hard negatives against a score of every row."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from eddy.llm import hard_negatives, queries


def brute(rows, is_anchor):
    """``rows`` are (id, label, integer vector)."""
    out = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, kind) for i, kind, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


def test_query_equals_a_score_of_every_row(spark, small, odd):
    for folder in (small, odd):
        rows = [
            (r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding])
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
        ]
        got = queries.contrastive_negatives(spark, folder).collect()
        assert got and sorted(map(tuple, got)) == brute(rows, lambda i: i % 100 == 0)


def test_many_groups_and_blocks_with_ties(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    rng = np.random.default_rng(5)
    rows = [(i, 0 if i % 3 else i % 5, rng.integers(-3, 4, 4).tolist()) for i in range(400)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label long, vector array<long>, rank int")
    got = hard_negatives.mine(table, F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 7 == 0)


def test_odd_rows(spark):
    kinds = "vec_id long, label int, vector array<long>"
    rows = [
        (0, 1, [10, 0]), (0, 1, [10, 0]), (1, 1, [10]), (2, 2, [9, 5]), (3, 2, [7, 0]), (4, None, [10, 0]), (5, 2, None),
        (None, 2, [9, 0]), (6, 2, [None, 9]), (7, 2, []),
    ]
    got = hard_negatives.mine(spark.createDataFrame(rows, kinds), F.col("vec_id") == 0).collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 2, 100, 90)]
    assert hard_negatives.mine(spark.createDataFrame([], kinds), F.col("vec_id") == 0).count() == 0


def test_tree_spans_all_rows():
    x = np.random.default_rng(1).integers(0, 9, (50, 3))
    order = hard_negatives.spanning_tree(x)
    seen = set()
    for row, parent in order:
        assert (parent in seen) == bool(seen)
        seen.add(row)
    assert seen == set(range(50))
