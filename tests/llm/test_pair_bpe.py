"""Byte-level BPE against the tokenizers library, there and back."""

from __future__ import annotations

import hashlib
import os

from tokenizers import Tokenizer

from eddy.llm import pair_bpe, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(spark):
    texts = [
        None, "", " ", "aaaa aaa aa a", "a" * 200_001, "abcabcabc" * 5_000, "x<|endoftext|>y <|endoftext|>", "\x85 \x1c\x1d a b\n\n c",
        "don't've 12³ ½", "日本語テキスト 🙂🙂", "same", "same", "".join(map(chr, range(1, 0xD800))),
    ]
    docs = spark.createDataFrame([(i, t, [7], "old") for i, t in enumerate(texts)], "doc_id int, text string, ids array<int>, decoded string")
    library = Tokenizer.from_file(PATH)
    rows = pair_bpe.decode(pair_bpe.encode(docs, PATH), PATH).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    assert pair_bpe.encode(docs.limit(0), PATH).count() == 0


def test_small_batches(spark, small, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(20)
    whole = pair_bpe.encode(docs, PATH).collect()
    monkeypatch.setattr(pair_bpe, "BATCH_CHARS", 10)
    monkeypatch.setattr(pair_bpe, "MAX_REMEMBERED", 3)
    assert pair_bpe.encode(docs, PATH).collect() == whole


def test_broken_bytes_decode_like_the_library(spark):
    library = Tokenizer.from_file(PATH)
    ids = library.encode("🙂é", add_special_tokens=False).ids
    lists = [ids[:1], ids[1:], ids[::-1], [], None]
    rows = pair_bpe.decode(spark.createDataFrame([(i,) for i in lists], "ids array<int>"), PATH).collect()
    assert [r.decoded for r in rows] == [None if i is None else library.decode(i, skip_special_tokens=False) for i in lists]


def test_digests(spark, odd):
    library = Tokenizer.from_file(PATH)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want.append((r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.token_digests(spark, odd).collect())) == sorted(want)
