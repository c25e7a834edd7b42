"""From raw documents to training sequences, in four stages.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``
and ``labels.parquet``.  Each stage's result is written as Parquet in the shared
checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import near_duplicates, personal_data, quality, queries
from eddy.session import ensure_checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and junk documents, by cut-offs proven on the labels."""
    rows = docs.select(F.struct("*").alias("__row"), "doc_id", "text", "lang")
    measured = quality.measure(rows)
    rules = quality.fit_rules(measured, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rules.judge(measured).filter("kept").select("__row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words.

    A document without an id stays unless its group has another one to keep.
    Different texts under one id are judged together: all stay if one does.
    """
    text = F.xxhash64("text")
    # Above all real ids, so that a document with an id is the one to stay.
    stand_in = F.lit(1 << 62) + F.pmod(text, F.lit(1 << 61))
    named = docs.withColumn("__key", F.coalesce("doc_id", stand_in)).withColumn("__text", text)
    kept = near_duplicates.find_groups(named, key="__key").filter("kept").select("__key").distinct()
    # A repeated row is a copy too.
    return named.join(kept, "__key", "left_semi").dropDuplicates(["__key", "__text"]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and place every document in sequences of 2,048 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
