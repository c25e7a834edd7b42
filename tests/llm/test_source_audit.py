"""Source divergences against a plain count of every word."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from eddy.llm import queries, source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute(rows, min_docs=3, top=200):
    holders, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((r.lang or "", r.source or "", r.text or "") for r in rows):
        found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text))
        uses[lang, source].update(found)
        holders[lang].update(found.keys())
    out = []
    for lang in {key[0] for key in uses}:
        terms = [t for t, n in holders[lang].items() if n >= min_docs]
        own = {s: [uses[lang, s][t] for t in terms] for x, s in uses if x == lang}
        share = lambda counts: [1 + 10**9 * (n + 1) // (sum(counts) + len(terms)) for n in counts]
        p, q = {s: share(c) for s, c in own.items()}, share([sum(c) for c in zip(*own.values())])
        for s in own:
            pairs = [(sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o) for o in own if o != s]
            words = [((a - b) ** 2 // b, t) for t, n, a, b in zip(terms, own[s], p[s], q) if n and a > b]
            for part, items, limit in (("pair", pairs, None), ("term", words, top)):
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:limit]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_divergences_equal_plain_counts(spark, small, odd):
    for folder in (small, odd):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
        assert sorted(map(tuple, queries.source_divergences(spark, folder).collect())) == brute(rows)


def test_odd_rows(spark):
    kinds = "lang string, source string, text string, term string, value int"  # the last two clash with results
    rows = [
        ("en", "a", "The THE éÉ x1y"), ("en", "a", "the x"), ("en", "b", "the y"), ("en", "b", "the y"), ("en", None, None),
        (None, "a", ""), ("de", "a", "nur hier"), ("de", "b", "einmal"), ("en", "c", "y " * 50_000),
    ]
    table = spark.createDataFrame([(*r, "t", 1) for r in rows], kinds)
    got = sorted(map(tuple, source_audit.divergences(table, top=1).collect()))
    assert got == brute(table.collect(), top=1)
    assert ("de", "a", "pair", "b", 0, 1) in got  # no term is kept there
    assert source_audit.divergences(table.limit(0)).count() == 0


def test_stripes_written_in_parts(monkeypatch):
    import pyarrow as pa

    docs = pa.record_batch([pa.array(["en"] * 4), pa.array(["a", "b", "a", "a"]), pa.array([b"x y", b"x", b"x", b"y y"])], names=["l", "s", "t"])
    whole = [r for b in source_audit.fold_stripes([docs]) for r in b.to_pylist()]
    monkeypatch.setattr(source_audit, "STRIPE_BYTES", 1)
    parts = [r for b in source_audit.fold_stripes([docs]) for r in b.to_pylist()]
    assert len(whole) == 2 and len(parts) == 5
    total = lambda rows: Counter({(r["term"], s): 0 for r in rows for s, _ in r["uses"]}) + sum(
        (Counter({(r["term"], s): n for s, n in r["uses"]}) for r in rows), Counter()
    )
    assert total(whole) == total(parts) == {("x", "a"): 2, ("x", "b"): 1, ("y", "a"): 3}


def test_shares_do_not_overflow():
    import numpy as np

    uses, total, terms = 3 * 10**14, 7 * 10**14, 12345
    assert source_audit.shares(np.array([uses]), total, terms)[0] == 1 + 10**9 * (uses + 1) // (total + terms)
