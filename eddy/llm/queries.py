"""Corpus jobs over a folder of tables, each a thin use of one operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import (
    byte_bpe, hard_negatives, near_duplicates, packing, page_text, pair_bpe, personal_data, quality, source_audit, url_filter,
    vector_search, web_archive,
)
from eddy.session import cut_lineage, ensure_checkpoint_dir

#: Which parts of the crawl to keep, whatever their wording: longest fit wins.
SITE_RULES = (
    url_filter.site_rule("com/", "allow"),
    url_filter.site_rule("example.com/en/", "block"),
    url_filter.site_rule("www.example.com/en/", "allow"),
    url_filter.site_rule("net/es/", "block"),
    url_filter.site_rule("net/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.filter_urls(pages, SITE_RULES + url_filter.DEFAULT_RULES)
    rule = F.when(F.col("by_site"), F.expr("substring(pattern, 3)"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), "verdict", "pattern")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = cut_lineage(quality.measure(docs).drop("text"))  # a few numbers a document, used twice
    rules = quality.fit_rules(measured, _table(spark, folder, "labels"))
    return rules.judge(measured).drop("lang", "scores")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find(docs).drop("text")
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in personal_data.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = page_text.main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of ``docs`` and their places in the training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.cut_pieces(docs, path, keep_ids=False))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page written to web archives, then listed from them."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    written = web_archive.write_archives(pages, f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}")
    return web_archive.read_archives(written).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by shared pairs of words."""
    return near_duplicates.find_groups(_table(spark, folder, "documents"), shingle=2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the byte-level vocabulary."""
    ranks = byte_bpe.load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.encode(_table(spark, folder, "documents"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of a language's sources lie apart, and by which terms."""
    return source_audit.divergences(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, there and back, under the byte-level tokenizer."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = pair_bpe.decode(pair_bpe.encode(_table(spark, folder, "documents"), path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contrastive_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, on components in steps of 1/256.

    Every seventh row is relabelled first, as a share of wrong labels to train against.
    """
    rows = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives.mine(
        rows.filter(finite).select("vec_id", label.alias("label"), steps.alias("vector")), F.col("vec_id") % 100 == 0
    )
