"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized, closed with an end mark and cut where they exceed a
sequence.  The pieces are dealt into shards by hash, and each shard is packed
by best-fit decreasing: longest piece first, always into the open sequence
with the least room that still suffices.  A segment tree over the possible
remaining capacities finds that sequence in logarithmic time.  A shard ends
with at most one sequence that its neighbours could have filled better, so
with thousands of sequences a shard almost nothing is lost against packing
everything in one place.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import cut_lineage

END_ID = 0
SHARD_PIECES = 20_000
_CACHES: dict[str, ChunkTokenizer] = {}


class ChunkTokenizer:
    """Token ids of texts, with the ids of recurring words remembered.

    The tokenizer must drop spaces and line feeds and never join text across
    them; then a text's ids are those of its parts between them, in order.  Special
    marks that stand in a text get their own ids, as the tokenizer gives them.
    """

    MAX_REMEMBERED = 1_500_000  # about 200 MB; beyond it the memory starts anew
    MARK = "\x01"  # parts are tokenized many at a time, with this between them

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        (self.mark,) = self._ids(self.MARK)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, parts: list[str]) -> None:
        plain = [p for p in parts if self.MARK not in p]
        for k in range(0, len(plain), 500):
            some = plain[k : k + 500]
            ids = np.array(self._ids(f" {self.MARK} ".join(some)), dtype="<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            raw, start = ids.tobytes(), 0
            for part, end in zip(some, ends.tolist(), strict=True):
                self.known[part] = raw[4 * start : 4 * end]
                start = end + 1
        for part in set(parts) - set(plain):
            self.known[part] = np.array(self._ids(part), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        parts = text.replace("\n", " ").split(" ")
        known = self.known
        unseen = list({p for p in parts if p not in known})
        if unseen:
            if len(known) + len(unseen) > self.MAX_REMEMBERED:
                known.clear()
                unseen = list(set(parts))
            self._learn(unseen)
        return b"".join([known[p] for p in parts])


def tokenizer(path: str) -> ChunkTokenizer:
    """This process's tokenizer for ``path``, shared by its tasks."""
    if path not in _CACHES:
        _CACHES[path] = ChunkTokenizer(path)
    return _CACHES[path]


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", length: int = 2048, keep_ids: bool = True
) -> DataFrame:
    """Tokenize each whole text, add the end mark, and cut what exceeds ``length``.

    One row a piece: ``key``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32`` and, if asked for, ``ids`` (little-endian
    unsigned 32-bit).  A null or empty text is its end mark alone.  Repeated
    rows are separate documents.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(tokenizer_path)
        for frame in frames:
            rows = []
            for name, body in zip(frame["key"], frame["text"], strict=True):
                ids = encode.encode(body or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((name, piece, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32", "ids"]).astype({"key": object})

    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        cut, f"key {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    )
    return out.withColumnRenamed("key", key) if keep_ids else out.drop("ids").withColumnRenamed("key", key)


class BestFit:
    """Open sequences by remaining room, with the least sufficient room found by a segment tree."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)  # open sequences below each node
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.used = 0

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def _tightest(self, size: int) -> int | None:
        """The least room of at least ``size`` that an open sequence has."""
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1:  # up to the first right neighbour that holds a sequence, then down its left side
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into a sequence; returns the sequence and the place in it."""
        room = self._tightest(size)
        if room is None:
            room, number = self.capacity, self.used
            self.used += 1
        else:
            number = self.open[room].pop()
            self._add(room, -1)
        left = room - size
        if left:
            self.open[left].append(number)
            self._add(left, 1)
        return number, self.capacity - room


def pack(pieces: DataFrame, length: int = 2048, size: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` tokens.

    The pieces of a sequence follow each other from offset 0 without gaps.
    """
    pieces = cut_lineage(pieces)  # counted, then packed; tokenizing is the dear part
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(size, ascending=False, kind="stable")
        bins = BestFit(length)
        placed = np.array([bins.place(n) for n in frame[size].tolist()], dtype=np.int64)
        shard = int(frame["__shard"].iloc[0])
        return frame.drop(columns="__shard").assign(sequence_id=(shard << 40) + placed[:, 0], offset=placed[:, 1])

    kept = pieces.drop("sequence_id", "offset")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", sequence_id long, offset long"
    dealt = kept.withColumn("__shard", F.pmod(F.xxhash64(*kept.columns), F.lit(shards)))
    return dealt.groupBy("__shard").applyInPandas(fill, schema)
