"""Byte-level BPE with an index from each pair of tokens to its places.

A task lays the distinct words of many texts side by side as one array of
tokens and lists, for every pair of neighbours that has a rank, all its places.
The ranks present are then applied in ascending order, each to all its places
at once; only the pairs around a merge get new entries.  Work grows with the
number of merges, also within one endless word.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BATCH_CHARS = 8_000_000  # texts whose words a task encodes together
MAX_REMEMBERED = 1_000_000  # encoded words that a task keeps for its later texts
NONE = np.iinfo(np.int64).max
_VOCABULARIES: dict[str, Vocabulary] = {}


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens, ranked merges and added tokens of a byte-level ``tokenizer.json``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (max([*ids.values(), *self.added.values()]) + 1)
        for token, k in ids.items():
            self.pieces[k] = bytes(letters[c] for c in token if c in letters)
        for token, k in self.added.items():
            self.pieces[k] = token.encode()
        self.single = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.single[byte] = ids[letter]
        known, merges = set(self.single.tolist()), []
        for merge in spec["model"]["merges"]:
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            if ids[a] not in known or ids[b] not in known:
                raise ValueError(f"merge {merge} comes before those that make its parts")
            known.add(ids[a + b])
            merges.append((ids[a], ids[b], ids[a + b]))
        self.merges = np.array(merges, np.int64).reshape(-1, 3)
        pairs = self._pair(self.merges[:, 0], self.merges[:, 1])
        self.order = np.argsort(pairs)
        self.sorted = np.append(pairs[self.order], NONE)
        marks = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None

    def _pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * len(self.pieces) + b

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens; ``NONE`` where they never merge."""
        pair = self._pair(a, b)
        at = np.searchsorted(self.sorted, pair)
        return np.where(self.sorted[at] == pair, np.append(self.order, 0)[at], NONE)

    def split(self, text: str) -> list[str]:
        """The parts of a text that are encoded by themselves."""
        if self.marks is None or not self.marks.search(text):
            return SPLIT.findall(text)
        return [w for k, part in enumerate(self.marks.split(text)) for w in ([part] if k % 2 else SPLIT.findall(part))]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each word has."""
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(r) for r in raw])
        tokens = merge_pairs(self.single[np.frombuffer(b"".join(raw), np.uint8)], ends, self)
        left = np.flatnonzero(tokens >= 0)
        return tokens[left].astype(np.int32), np.diff(np.searchsorted(left, ends), prepend=0)


class Words(dict):
    """The number of every word met so far, with the token ids of those encoded."""

    def __init__(self, vocab: Vocabulary):
        super().__init__({t: k for k, t in enumerate(vocab.added)})
        self.vocab = vocab
        self.ids = np.array([*vocab.added.values()], np.int32)
        self.sizes = np.ones(len(self), np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def number(self, text: str) -> np.ndarray:
        """The text as numbers of words; new ones are encoded later, many at a time."""
        return np.fromiter(map(self.__getitem__, self.vocab.split(text)), np.int32)

    def encode(self, texts: list[np.ndarray]) -> pa.ListArray:
        """Token ids of numbered texts."""
        unseen = [*islice(self, len(self.sizes), None)]  # in the order of their numbers
        if unseen:
            ids, sizes = self.vocab.encode_words(unseen)
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        starts, words = np.cumsum(self.sizes) - self.sizes, np.concatenate(texts)
        sizes = self.sizes[words]
        ends = np.append(0, np.cumsum(sizes))
        places = np.arange(ends[-1]) + np.repeat(starts[words] - ends[:-1], sizes)
        bounds = ends[np.cumsum([0, *map(len, texts)])]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(self.ids[places]))


def merge_pairs(tokens: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all merges to words laid side by side, which stop before ``ends``.

    A merged pair's token stands at its first place; its second place holds -1.
    """
    n = len(tokens)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[ends - 1] = n  # n and -1 are no places
    before[ends[:-1]] = -1
    before = np.append(before, -1)
    rank = np.full(n + 1, NONE)
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    open_ranks: list[int] = []

    def enter(at: np.ndarray) -> None:
        """Rank the pairs that start at ``at``, and list them."""
        rank[at] = NONE
        at = at[after[at] < n]
        found = vocabulary.ranks(tokens[at], tokens[after[at]])
        at, found = at[found < NONE], found[found < NONE]
        rank[at] = found
        order = np.argsort(found, kind="stable")
        at, found = at[order], found[order]
        starts = np.flatnonzero(np.diff(found, prepend=-1))
        bounds = [*starts.tolist(), len(at)]
        for k, r in enumerate(found[starts].tolist()):
            if r not in places:
                heapq.heappush(open_ranks, r)
            places[r].append(at[bounds[k] : bounds[k + 1]])

    enter(np.arange(n))
    while open_ranks:
        r = heapq.heappop(open_ranks)
        at = np.sort(np.concatenate(places.pop(r)))
        at = at[(rank[at] == r) & (np.diff(at, prepend=-1) > 0)]  # a place may be listed twice
        a, b, merged = vocabulary.merges[r]
        if a == b and len(at) > 1:  # of overlapping pairs, every second one from the left
            follows = np.append(False, after[at[:-1]] == at[1:])
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
            at = at[run % 2 == 0]
        if not len(at):
            continue
        second = after[at]
        tokens[at], tokens[second], rank[second] = merged, -1, NONE
        after[at] = after[second]
        before[after[at]] = at
        before[n] = -1
        left = before[at]
        enter(np.concatenate([at, left[left >= 0]]))
    return tokens


def vocabulary(path: str) -> Vocabulary:
    """This process's vocabulary for ``path``, shared by its tasks."""
    if path not in _VOCABULARIES:
        _VOCABULARIES[path] = Vocabulary(path)
    return _VOCABULARIES[path]


def encode(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each whole text, as ``key`` and ``ids``.

    ``path`` is a byte-level ``tokenizer.json`` that every task can open.  Its
    added tokens are recognised in the text.  Null and empty texts get an
    empty list, and repeated rows stay repeated.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        words = Words(vocab)

        keys, texts, size = [], [], 0
        for batch in batches:
            start = 0
            for row, one in enumerate(batch.column(1).to_pylist()):
                texts.append(words.number(one))
                size += len(one)
                if size > BATCH_CHARS:
                    keys.append(batch.column(0).slice(start, row + 1 - start))
                    yield pa.record_batch([pa.concat_arrays(keys), words.encode(texts)], names=[key, "ids"])
                    keys, texts, size, start = [], [], 0, row + 1
                    if len(words) > MAX_REMEMBERED:
                        words = Words(vocab)
            keys.append(batch.column(0).slice(start))
        if texts:
            yield pa.record_batch([pa.concat_arrays(keys), words.encode(texts)], names=[key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.coalesce(text, F.lit(""))).mapInArrow(work, f"`{key}` {kind}, ids array<int>")


def decode(tokens: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each list of token ids; null for a null list.

    Bytes that are not valid UTF-8 together become U+FFFD.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(path).pieces
        for batch in batches:
            lists = batch.column(names.index(ids))
            texts = [b"".join([pieces[k] for k in i.values.to_numpy().tolist()]).decode("utf-8", "replace") if i.is_valid else None for i in lists]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    names = [c for c in tokens.columns if c != "decoded"]
    kinds = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in names)
    return tokens.select(*names).mapInArrow(work, f"{kinds}, decoded string")
