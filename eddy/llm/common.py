"""Helpers shared by the corpus operators: literal lookup tables and spread joins."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A key counts as hot when it holds more than this share of all rows, so
#: there can never be more than 1,000 hot keys, whatever the data.
HOT_SHARE = 0.001


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(col, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a text as an array; null gives none."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE + "+")
    return F.filter(parts, lambda w: w != "")


class LiteralTable:
    """A string-keyed lookup table held in the plan as one literal.

    Keys are dealt into buckets by CRC-32, so a lookup inspects one short
    bucket instead of the whole table, and no join or shuffle is needed.  The
    caller's own table is the only content; it must fit the plan, which
    ``MAX_ENTRIES`` checks.
    """

    MAX_ENTRIES = 1_000_000

    def __init__(self, entries: Mapping[str, object], value_type: str):
        if len(entries) > self.MAX_ENTRIES:
            raise ValueError(f"{len(entries)} entries; a literal table holds {self.MAX_ENTRIES} at most")
        self.size = max(1, len(entries))
        buckets: list[list[dict]] = [[] for _ in range(self.size)]
        for key, value in entries.items():
            buckets[zlib.crc32(key.encode()) % self.size].append({"k": key, "v": value})
        self.column = F.from_json(F.lit(json.dumps(buckets)), f"array<array<struct<k:string,v:{value_type}>>>")

    def get(self, key: Column, column: Column | None = None) -> Column:
        """Array with the key's value, or an empty array.

        An expression that looks up in many places should bind :attr:`column`
        once with :func:`let` and pass it here, so that the plan holds one copy.
        """
        slot = F.pmod(F.crc32(key.cast("binary")), F.lit(self.size)).cast("int")
        found = F.filter(F.get(self.column if column is None else column, slot), lambda e: e["k"] == key)
        return F.transform(found, lambda e: e["v"])


def spread_join(big: DataFrame, small: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on ``key`` where ``big`` may hold a large share of its rows under one key.

    Hot keys (see ``HOT_SHARE``) get several salts: each ``big`` row takes one,
    and their rows of ``small``, which has one row a key, are copied to each.
    Only the list of hot keys, at most 1,000 rows, is broadcast.  The salt is a
    hash of the row, so that a task run again after a loss deals it alike.
    """
    hashed = [f.name for f in big.schema if not re.search("map<|variant", f.dataType.simpleString())]
    counts = big.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).first()[0] or 0
    step = max(1.0, total * HOT_SHARE)
    hot = counts.filter(F.col("__n") > step).select(
        F.col(key).alias("__hot"), F.ceil(F.col("__n") / F.lit(step)).cast("int").alias("__salts")
    )
    hot = F.broadcast(hot)
    left = (
        big.join(hot, F.col(key) == F.col("__hot"), "left")
        .withColumn("__salt", F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in hashed)), F.coalesce("__salts", F.lit(1))).cast("int"))
        .drop("__hot", "__salts")
    )
    right = (
        small.join(hot, F.col(key) == F.col("__hot"), "left")
        .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce("__salts", F.lit(1)) - 1)))
        .drop("__hot", "__salts")
    )
    return left.join(right, [key, "__salt"], how).drop("__salt")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first, as structs of ``start``, ``end`` and ``value``.

    Places are code points, ``end`` exclusive.  Null if there are none.
    """
    kind = "array<struct<start:int,end:int,value:string>>"

    def placed(values: Column) -> Column:
        # The text between the matches gives their places.
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
        pairs = F.zip_with(values, gaps, lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out"))

        def step(a: Column, p: Column) -> Column:
            begin = a["at"] + p["gap"]
            end = begin + F.length(p["value"])
            one = F.struct(begin.alias("start"), end.alias("end"), p["value"].alias("value"))
            return F.struct(end.alias("at"), F.array_append(a["out"], one).alias("out"))

        return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, step, lambda a: a["out"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda v: F.when(F.size(v) > 0, placed(v)))
