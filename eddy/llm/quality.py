"""Quality rules whose cut-offs are proven on labelled documents.

A rule such as "too many symbols" needs a cut-off, and a guessed one throws
good text away in one language and lets junk through in another.  Here every
cut-off is chosen per language so that, with the stated confidence, the rules
reject at most the stated share of good documents: a cut-off is used only if
an exact binomial test on the labelled good documents proves it, with the
error divided among all tests made (Bonferroni).  Of the proven cut-offs, that
wins which rejects the most bad documents less good ones.  A language with too
few labels to prove anything gets no such rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import let, words

SYMBOLS = "[#*$%&|<>]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Shares of a text from 0 to 1; the higher, the worse.
SCORES = ("symbols", "capitals", "repeats", "copied_lines")
GRID = (0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8)


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of eight words found at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, e, k: F.coalesce(F.get(s, k)["h"] == e["h"], F.lit(False))
        places = let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda e, k: ((k > 0) & same(s, e, F.greatest(k - 1, F.lit(0)))) | same(s, e, k + 1)), lambda e: e["i"]
        )))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"))
        return F.aggregate(places, start, step, lambda a: a["n"])

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    at = lambda h, i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))
    windows = let(hashes, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: at(h, i)))
    repeated = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(tokens) > WINDOW, repeated).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and scores that the rules use.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier line),
    ``n_repeat_words`` (see :data:`WINDOW`), and ``scores``, a struct of
    :data:`SCORES`.  They replace input columns of the same names.  Null and
    empty texts count as no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    share = lambda n, of: F.coalesce(F.try_divide(F.col(n), F.col(of)), F.lit(0.0))
    counted = docs.withColumns({"__words": words(F.col(text)), "__lines": lines}).withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("__words")).cast("long"),
        "__capitals": F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}+", "")),
        "__n_lines": F.size("__lines"),
    })
    return counted.withColumn("scores", F.struct(
        share("n_symbols", "word_chars").alias("symbols"),
        share("__capitals", "word_chars").alias("capitals"),
        share("n_repeat_words", "n_words").alias("repeats"),
        share("n_dup_lines", "__n_lines").alias("copied_lines"),
    )).drop("__words", "__lines", "__capitals", "__n_lines")


def base_failed() -> Column:
    """Too short, or mostly repetition: fixed rules that need no labels."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def proves(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` documents prove a false rejection rate of at most ``limit``.

    True if, at that rate, so few rejections would occur with probability
    ``error`` at most: the exact (Clopper-Pearson) bound lies below ``limit``.
    """
    if rejected >= limit * good:
        return False
    log_p, log_q = math.log(limit), math.log1p(-limit)
    total = 0.0
    for k in range(rejected, -1, -1):  # the terms fall quickly from here on
        term = math.exp(math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * log_p + (good - k) * log_q)
        total += term
        if total > error or term < error * 1e-12:
            break
    return total <= error


@dataclass(frozen=True)
class QualityRules:
    """Proven cut-offs as {(stratum, score): cut-off}; apply them with :meth:`judge`."""

    strata: tuple[str, ...]
    stratum: str = "lang"
    cutoffs: dict[tuple[str, str], float] = field(default_factory=dict)

    def judge(self, measured: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``failed_scores`` (names of the rules broken) and ``kept``."""
        part = stratum_of(F.col(self.stratum), self.strata)
        broken = [
            F.when((part == s) & (F.col("scores")[name] > cut), F.lit(name))
            for (s, name), cut in sorted(self.cutoffs.items())
        ]
        failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        return measured.withColumns({"base_failed": base_failed(), "failed_scores": failed}).withColumn(
            "kept", ~F.col("base_failed") & (F.size("failed_scores") == 0)
        )


def stratum_of(value: Column, strata: Sequence[str]) -> Column:
    """One of ``strata``, or ``other`` for all other values and null."""
    return F.when(value.isin(*strata), value).otherwise(F.lit("other"))


def fit_rules(
    measured: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("en", "de", "fr", "es"),
    stratum: str = "lang",
    key: str = "doc_id",
    label: str = "quality",
    max_false_rejection: float = 0.02,
    error: float = 0.05,
) -> QualityRules:
    """Choose the cut-offs on the labelled documents among ``measured``.

    With probability ``1 - error``, the rules together reject at most
    ``max_false_rejection`` of the good documents (``label`` 1) of any
    stratum that the fixed rules keep.  Rows with a null key or label prove
    nothing; a document labelled twice counts once, as good if either says so.
    """
    strata = tuple(strata)
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg((F.max(label) == 1).alias("__good"))
    rows = (
        measured.filter(~base_failed())
        .select(key, stratum_of(F.col(stratum), strata).alias("__stratum"), "scores")
        .join(known, key)
        .dropDuplicates([key])
    )
    above = [F.count_if(F.col("scores")[s] > c).alias(f"{s}_{k}") for s in SCORES for k, c in enumerate(GRID)]
    counts = {
        (row["__stratum"], row["__good"]): row
        for row in rows.groupBy("__stratum", "__good").agg(F.count(F.lit(1)).alias("rows"), *above).collect()
    }  # two rows a stratum
    each = error / ((len(strata) + 1) * len(SCORES) * len(GRID))
    cutoffs = {}
    for part in {s for s, _ in counts}:
        good, bad = counts.get((part, True)), counts.get((part, False))
        if not good or not bad:
            continue
        for s in SCORES:
            gains = {
                c: bad[f"{s}_{k}"] - good[f"{s}_{k}"]
                for k, c in enumerate(GRID)
                if proves(good[f"{s}_{k}"], good["rows"], max_false_rejection / len(SCORES), each)
            }
            best = max(gains, key=lambda c: (gains[c], c), default=None)
            if best is not None and gains[best] > 0:
                cutoffs[part, s] = best
    return QualityRules(strata, stratum, cutoffs)
