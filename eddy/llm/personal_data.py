"""Personal data in texts: patterns propose, checksums confirm, context decides.

Each kind has a regular expression whose matches are proposals, a check of the
match itself (digit counts, Luhn, mod 97), and a score.  Kinds whose form
proves little start with a low score, and count only if a word that announces
them, such as "phone" before a bare number, stands shortly before the match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import let, matches

#: How many characters before a match may hold a word that announces it.
CONTEXT = 40
CONTEXT_BONUS = 0.4
ACCEPT = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _count_between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(low, high)


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    marks = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c, i: let(
        F.coalesce(c.try_cast("int"), F.lit(0)), lambda d: F.when(i % 2 == 1, doubled(d)).otherwise(d)
    ))
    return F.aggregate(marks, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod 97-10 check of IBANs."""
    plain = F.translate(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 1_000), F.substring(plain, 1, 4))
    step = lambda rest, c: F.when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step) == 1


def _octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


#: Characters of an IBAN after its country and check digits, and the countries with that many.
IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG", 21: "LY PT ST",
    22: "IS TR", 23: "BI DJ FR GR IT MC MR SM", 24: "AL AZ BY CY DO GT HN HU LB NI PL SV", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU",
}
_IBANS = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}" for n, c in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``hint`` is a cheap test that any text with a match passes."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    hint: str
    score: float = 1.0
    context: str = "(?!)"


# Possessive runs and the look-behinds only spare the engine starts that
# cannot match; the matches are those of the plain patterns.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", lambda v: _count_between(12, 19)(v) & luhn(v), "[0-9][0-9 -][0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _count_between(9, 15), r"\+[0-9]"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBANS})(?![A-Za-z0-9])", mod_97, "[A-Z][0-9][0-9]"),
    Kind("local_phone", r"(?<![0-9+(-])(?<![0-9+] )\(?[0-9]{3}\)?[\x20-][0-9]{3}[\x20-][0-9]{4}(?![0-9-])", lambda v: F.lit(True),
         "[0-9][ -][0-9]", 0.3, r"(?i)\b(phone|tel|telephone|call|mobile|fax|telefon|teléfono|téléphone)\b"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: F.lit(True),
         "[0-9]-[0-9]", 0.3, r"(?i)\b(ssn|social security)\b"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed matches of one kind, leftmost first, without overlaps."""
    def scored(m: Column) -> Column:
        before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
        bonus = F.when(before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0) if kind.score < 1 else F.lit(0.0)
        return F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind.name).alias("kind"), (F.lit(kind.score) + bonus).alias("score"))

    found = matches(text, kind.pattern)
    kept = F.filter(F.transform(F.filter(found, lambda m: kind.check(m["value"])), scored), lambda s: s["score"] >= ACCEPT)
    return F.coalesce(F.when(text.rlike(kind.hint), kept).cast(SPAN), F.array().cast(SPAN))


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: the personal data in each whole text, by place, then kind.

    Each entry has ``start`` and ``end`` (code points, end exclusive),
    ``kind`` and ``score``.  Matches of one kind never overlap, those of
    different kinds may.  Null and empty texts have none.  An input column
    named ``found`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spans = F.array_sort(F.concat(*(_spans(body, k, i) for i, k in enumerate(KINDS))))
    # Every kind has a digit or an @, and most texts have neither.
    return docs.withColumn("found", F.when(body.rlike("[0-9@]"), spans).otherwise(F.array().cast(SPAN)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each piece of personal data by its kind in angle brackets.

    Overlapping pieces become one, named after the first.  Null stays null.
    """
    whole = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        clean = F.concat(a["out"], F.substring(whole, a["at"] + 1, s["start"] - a["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] >= a["at"], clean).otherwise(a["out"]).alias("out"))

    rest = lambda a: F.concat(a["out"], F.substring(whole, a["at"] + 1, F.length(whole)))
    # The row is kept apart, so that none of its columns can clash with ours.
    found = find(docs.select(F.struct("*").alias("__row"), F.col(text).alias("text")))
    clean = F.when(F.size("found") > 0, F.aggregate("found", start, step, rest)).otherwise(whole)
    return found.select(*(clean.alias(c) if c == text else F.col("__row")[c].alias(c) for c in docs.columns))
