"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicates_with_and_without_ids(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(7, words("a")), (None, words("a")), (3, words("a") + " end"), (None, words("b")), (None, words("b")), (9, None), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(3, words("a") + " end"), (None, words("b")), (9, None), (None, "")], key=repr)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_all_stages(spark, small):
    packed = corpus_pipeline.run(spark, small)
    assert packed.columns[:2] == ["doc_id", "piece"] and packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").isEmpty()
