"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Texts repeat their words, so a task encodes each distinct word once and puts its
texts together from the results.  No text is shuffled or stored.

A merge can only apply to a word that contains the token it makes.  So a word
comes with the tokens found in it, and a fold over them, from the lowest rank,
replaces each one's two halves by the token.  For this a token is held as one
letter and a word as a string of letters.  The halves are a literal lookup table
in the plan.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eddy.llm.common import let

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BATCH_CHARS = 4_000_000  # texts whose new words are handed on together
BATCH_BYTES = 16_000_000  # results handed on together
MAX_REMEMBERED = 500_000  # encoded words that a task keeps for its later texts


def load_ranks(path: str) -> dict[str, int]:
    """Ranks by Latin-1 byte string, from a ``.tiktoken`` file (a vocabulary, so of bounded size)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a).decode("latin-1"): int(b) for a, b in map(bytes.split, lines)}


def letter(token: int) -> str:
    """The letter that stands for a token: U+0001 and up, without the surrogates."""
    return chr(token + 1 if token < 0xD7FF else token + 0x801)


def halves(token: str, ranks: dict[str, int]) -> tuple[str, str]:
    """The two tokens that merge into ``token``, itself of two bytes or more."""
    parts = list(token)
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            raise ValueError(f"no merges of lower rank lead to token {ranks[token]}")
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def by_token(values: dict[int, str]) -> Column:
    """Strings by token id, as one literal."""
    return F.from_json(F.lit(json.dumps([values.get(k, "") for k in range(max(values, default=-1) + 1)])), "array<string>")


def encode_word(word: Column, found: Column, ranks: dict[str, int]) -> Column:
    """Token ids of one word, from its letters and the tokens found in it in ascending order."""
    pairs = by_token({r: "".join(letter(ranks[h]) for h in halves(t, ranks)) for t, r in ranks.items() if len(t) > 1})
    letters = by_token({r: letter(r) for r in ranks.values()})
    merge = lambda p, m: F.aggregate(found, word, lambda w, t: F.replace(w, F.get(p, t), F.get(m, t)))
    merged = let(pairs, lambda p: let(letters, lambda m: merge(p, m)))
    code = lambda c: F.when(c < 0xD800, c - 1).otherwise(c - 0x801)
    return F.transform(F.split(merged, ""), lambda c: let(F.ascii(c), code))


def decode_ids(ids: Column, pieces: Column) -> Column:
    """Bytes of token ids; ``pieces`` is the literal array of byte strings by id."""
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""), "ISO-8859-1")


def tokens_within(word: str, known: dict[str, int]) -> list[int]:
    """Tokens of two bytes or more that occur in a byte string, in ascending order.

    ``known`` holds the ranks, and -1 for what only begins a token.
    """
    found = set()
    for start in range(len(word) - 1):
        for end in range(start + 2, len(word) + 1):
            rank = known.get(word[start:end])
            if rank is None:
                break
            found.add(rank)
    found.discard(-1)
    return sorted(found)


class Numbers(dict):
    """The number of every word met so far."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def number_words(batches: Iterator[pa.RecordBatch], known: dict[str, int], schema: pa.Schema, remembered: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, each word in a row of its own before the first text that holds it.

    Numbers start again from 0 when more than ``remembered`` words are known.
    """
    single = {k: letter(known[chr(k)]) for k in range(256)}

    def flush(keys: pa.Array, texts: list[bytes], new: list[str], first: int) -> pa.RecordBatch:
        letters, found = [], []
        for word in new:
            raw = word.encode().decode("latin-1")
            whole = known.get(raw, -1)
            letters.append(letter(whole) if whole >= 0 else raw.translate(single))
            found.append([] if whole >= 0 else tokens_within(raw, known))
        n, docs = len(new), len(texts)
        return pa.record_batch([
            pa.concat_arrays([pa.nulls(n, keys.type), keys]), pa.array([None] * n + texts, pa.binary()),
            pa.array([*range(first, first + n), *[None] * docs], pa.int32()),
            pa.array(letters + [None] * docs, pa.string()), pa.array(found + [None] * docs, schema.field("found").type),
        ], schema=schema)

    words = Numbers()
    for batch in batches:
        keys, texts, size, start, sent = batch.column(0), [], 0, 0, len(words)
        for row, text in enumerate(batch.column(1).to_pylist(), 1):
            texts.append(array("i", map(words.__getitem__, SPLIT.findall(text))).tobytes())
            size += len(text)
            if size > BATCH_CHARS or row == len(keys):
                yield flush(keys.slice(start, row - start), texts, [*islice(words, sent, None)], sent)
                if len(words) > remembered:
                    words = Numbers()
                texts, size, start, sent = [], 0, row, len(words)


def assemble(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Put texts together from the ids and bytes of the words before them."""
    ids: list[bytes] = []
    plain: list[bytes] = []
    for batch in batches:
        doc, numbers, number, coded, decoded = batch.columns
        ends = coded.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
        flat, begin = coded.flatten().to_numpy().astype("<u4").tobytes(), 0
        rows, whole, size = [], [], 0
        for row, (text, k, end, piece) in enumerate(zip(numbers.to_pylist(), number.to_pylist(), ends, decoded.to_pylist())):
            if text is None:
                if k == 0:
                    ids, plain = [], []
                ids.append(flat[4 * begin : 4 * end])
                plain.append(piece)
                begin = end
                continue
            found = memoryview(text).cast("i").tolist()
            rows.append(row)
            whole.append((b"".join([ids[w] for w in found]), b"".join([plain[w] for w in found])))
            size += len(whole[-1][0])
            if size > BATCH_BYTES:
                yield pa.record_batch([doc.take(pa.array(rows)), *map(pa.array, zip(*whole))], schema=schema)
                rows, whole, size = [], [], 0
        if rows:
            yield pa.record_batch([doc.take(pa.array(rows)), *map(pa.array, zip(*whole))], schema=schema)


def encode(
    docs: DataFrame, ranks: dict[str, int], key: str = "doc_id", text: str = "text", remembered: int = MAX_REMEMBERED
) -> DataFrame:
    """Encode and decode each whole text.

    Returns ``key``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (the bytes that the ids decode to).  Null and empty texts have no
    tokens.  Repeated rows stay repeated.  A task forgets its words when it knows
    more than ``remembered``.
    """
    kind = docs.schema[key].dataType
    doc = T.StructField("doc", kind)
    numbered = T.StructType([
        doc, T.StructField("numbers", T.BinaryType()), T.StructField("number", T.IntegerType()),
        T.StructField("word", T.StringType()), T.StructField("found", T.ArrayType(T.IntegerType())),
    ])
    whole = T.StructType([doc, T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])
    known = {t[:k]: -1 for t in ranks for k in range(2, len(t))} | ranks
    between, result = to_arrow_schema(numbered), to_arrow_schema(whole)
    words = docs.select(key, F.coalesce(text, F.lit(""))).mapInArrow(lambda b: number_words(b, known, between, remembered), numbered)
    # Rows keep their order from here on: a task's words come before the texts that hold them.
    coded = words.select("doc", "numbers", "number", encode_word(F.col("word"), F.col("found"), ranks).alias("ids"))
    pieces = by_token({r: t for t, r in ranks.items()})
    coded = coded.select("*", decode_ids(F.col("ids"), pieces).alias("decoded"))
    return coded.mapInArrow(lambda b: assemble(b, result), whole).withColumnRenamed("doc", key)
