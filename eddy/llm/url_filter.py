"""URL filtering by pattern rules that are indexed under their rarest literal token.

A rule list can hold many thousand patterns, and testing each against each URL
is slow.  Every rule is filed under one word that any matching URL must hold:
the one that is rarest among the URLs.  A URL's own words fetch its candidate
rules from that index, and only those run their regular expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import LiteralTable, ascii_lower

#: Words whose presence as a whole word in a URL marks gambling, adult or spam sites.
BLOCKED_WORDS = ("casino", "bets", "betting", "poker", "adult", "porn", "xxx", "spam")


@dataclass(frozen=True)
class UrlRule:
    """A pattern and the verdict of the URLs that it fits.

    ``||`` at the start anchors the pattern at the host or one of its parent
    domains, ``*`` stands for any characters and ``^`` for one character other
    than a letter or digit, or for either end.  All else is literal.  ``site``
    rules win over other ones, longer patterns over shorter ones, then
    ``allow`` over ``block``.
    """

    pattern: str
    verdict: str
    site: bool = False

    @property
    def regex(self) -> str:
        body = self.pattern.removeprefix("||")
        parts = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}
        text = "".join(parts.get(c) or re.sub(r"([^A-Za-z0-9])", r"\\\1", c) for c in body)
        return "(?s)" + (r"^(?:[^/?#]*\.)?" if self.pattern.startswith("||") else "") + text

    @property
    def tokens(self) -> list[str]:
        """Words that every fitting URL holds whole: those closed off on both sides."""
        marked = "." + self.pattern[2:] if self.pattern.startswith("||") else self.pattern
        return sorted({t.lower() for t in re.findall(r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", marked)})


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule such as ``example.com/en/``: the host, its subdomains, and a path prefix."""
    return UrlRule("||" + site, verdict, site=True)


def parse_rules(lines: Iterable[str]) -> list[UrlRule]:
    """The rules of a list with one pattern a line: ``@@`` before it allows, others block.

    Empty lines and those that start with ``!`` or ``#`` say nothing.
    """
    kept = [line.strip() for line in lines]
    kept = [line for line in kept if line and line[0] not in "!#"]
    return [UrlRule(line.removeprefix("@@"), "allow" if line.startswith("@@") else "block") for line in kept]


DEFAULT_RULES = tuple(UrlRule(f"^{w}^", "block") for w in BLOCKED_WORDS)


def host_and_path(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path, and all that follows the host; empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)(([^?#]*).*)$", k), F.lit(""))
    return ascii_lower(part(1)), part(3), part(2)


def filter_urls(urls: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row's URL by ``rules``.

    Adds ``host``, ``path``, ``pattern`` (the winning rule's, else null),
    ``by_site`` (whether that is a site rule) and ``verdict`` (``default`` if
    no rule fits), which replace input columns of these names.  Rows are kept
    as they are, repeated ones too.  Null URLs and those without ``://`` have
    an empty host and path and fit only rules that fit the empty text.
    """
    host, path, tail = host_and_path(F.col(url))
    tokens = lambda text: F.array_distinct(F.regexp_extract_all(ascii_lower(text), F.lit("[a-z0-9]+"), F.lit(0)))
    target = F.concat(host, tail)

    known = sorted({t for r in rules for t in r.tokens})
    seen = (
        urls.select(F.explode(tokens(target)).alias("t")).filter(F.size(LiteralTable(dict.fromkeys(known, 1), "int").get(F.col("t"))) > 0)
        .groupBy("t").count().collect()
        if known else []
    )  # one row a rule token at most
    counts = {row["t"]: row["count"] for row in seen}
    order = sorted(rules, key=lambda r: (not r.site, -len(r.pattern), r.verdict != "allow", r.pattern))
    index: dict[str, list[int]] = {}
    everywhere: list[int] = []  # rules without a whole word are tried on every URL
    for k, rule in enumerate(order):
        rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)
        (everywhere if rarest is None else index.setdefault(rarest, [])).append(k)
    filed = LiteralTable(index, "array<int>")
    listed = [{"regex": r.regex, "pattern": r.pattern, "site": r.site, "verdict": r.verdict} for r in order]
    table = F.from_json(F.lit(json.dumps(listed)), "array<struct<regex:string,pattern:string,site:boolean,verdict:string>>")

    found = urls.withColumns({"host": host, "path": path, "__target": target})
    fetched = F.flatten(F.flatten(F.transform(tokens(F.col("__target")), lambda t: filed.get(t))))
    untold = F.from_json(F.lit(json.dumps(everywhere)), "array<int>")
    candidates = F.array_sort(F.array_distinct(F.concat(fetched, untold)))
    fits = F.filter(candidates, lambda k: F.regexp_like(F.col("__target"), F.get(table, k)["regex"]))
    best = F.get(table, F.get(fits, F.lit(0)))
    return found.withColumn("__best", best).withColumns({
        "pattern": F.col("__best.pattern"),
        "by_site": F.coalesce(F.col("__best.site"), F.lit(False)),
        "verdict": F.coalesce(F.col("__best.verdict"), F.lit(default)),
    }).drop("__target", "__best")
