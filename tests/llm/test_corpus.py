"""Corpus operators against brute force, round trips and small odd tables."""

from __future__ import annotations

import hashlib
import io
import os
import re
import time
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eddy.llm import (
    byte_bpe, groups, near_duplicates, packing, page_text, personal_data, quality, secrets, url_filter, vector_search, web_archive,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, found int"  # the last clashes with a result's name


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 7) for i, t in enumerate(texts)], DOCS)


# ---- URL rules ----


def test_url_rules(spark):
    rules = (
        url_filter.site_rule("com/", "allow"), url_filter.site_rule("example.com/en/", "block"),
        url_filter.UrlRule("^casino^", "block"), url_filter.UrlRule("q*z", "block"),
    )
    cases = [
        (None, None, "allow"), ("nope", None, "allow"), ("http://a.EXAMPLE.com/en/x", "||example.com/en/", "block"),
        ("http://example.com/?/en/", "||com/", "allow"), ("http://xcom/", None, "allow"), ("http://my-casino.org/", "^casino^", "block"),
        ("http://a.org/qxz", "q*z", "block"), ("http://casinos.org/", None, "allow"), ("nope", None, "allow"),
    ]
    urls = spark.createDataFrame([(u, "old") for u, _, _ in cases], "url string, verdict string")
    got = [(r.url, r.pattern, r.verdict) for r in url_filter.filter_urls(urls, rules).collect()]
    assert Counter(got) == Counter(cases)
    assert url_filter.filter_urls(urls.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.filter_urls(urls, ()).collect()} == {"allow"}


def test_long_rule_list_matches_brute_force(spark):
    lines = ["! a comment", "", *(f"||site{k}.org^" for k in range(5000)), *(f"@@^page{k}^" for k in range(0, 5000, 7)), "*track"]
    rules = url_filter.parse_rules(lines)
    urls = [f"http://www.site{k * 31 % 9000}.org/page{k}/{'track' * (k % 5 == 0)}" for k in range(300)]
    start = time.monotonic()
    found = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    got = {r.url: (r.pattern, r.verdict) for r in found.collect()}
    assert time.monotonic() - start < 30
    compiled = [(-len(r.pattern), r.verdict != "allow", r.pattern, r.verdict, re.compile(r.regex)) for r in rules]
    for url in urls:
        fits = [r for r in compiled if r[4].search(url.removeprefix("http://"))]
        assert got[url] == (min(fits)[2:4] if fits else (None, "allow"))


# ---- quality rules ----


def counts(text):
    w = WORD.findall(text or "")
    seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {k for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark, small):
    texts = [None, "", "a b " * 9 + "\n\n x\r\n x\r", "é# <b>|", "w " * 9, "w " * 8, " ".join(map(str, range(3000))) * 2]
    rows = docs(spark, texts).select("doc_id", "text").union(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text"))
    for r in quality.measure(rows).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text)


def test_exact_bound():
    # 1 - (1 - p)^n with no rejection: 0.99^300 is just below 5 %.
    assert quality.proves(0, 300, 0.01, 0.05) and not quality.proves(0, 297, 0.01, 0.05)
    assert not quality.proves(3, 300, 0.01, 0.05)


def test_cutoffs_spare_good_text(spark):
    good = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(900)]
    junk = [" ".join(f"w{i}x{k}###" for k in range(30)) for i in range(100)]
    rows = quality.measure(docs(spark, good + junk))
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") < 900).cast("int").alias("quality"))
    rules = quality.fit_rules(rows, labels, max_false_rejection=0.1)
    assert set(rules.cutoffs) == {("en", "symbols")}
    assert {r.doc_id for r in rules.judge(rows).filter("kept").collect()} == set(range(900))
    assert not quality.fit_rules(rows, labels.limit(0)).cutoffs


# ---- page text ----


def test_main_text(spark):
    pages = [
        "<body><nav><li>menu</nav><div class='cookie-notice'>x</div><article><h1>T &amp; t</h1><p>a\n <b>b</b><p>c</article><footer>f",
        None, "", "plain  text", "<p>open <!-- never closed", "<script>'<p>'</script><p>after",
    ]
    table = spark.createDataFrame([(i, "http://h/", p, "old") for i, p in enumerate(pages)], "page_id int, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.main_text(table).collect()}
    assert got == {0: "T & t\n\na b\n\nc", 1: "", 2: "", 3: "plain text", 4: "open", 5: "after"}


def test_wrappers_of_the_article_are_no_asides():
    pages = [
        "<body class='single-post has-sidebar'><p>text", "<div class=layout-no-sidebar><p>text", "<article class='post comments-open comments'><p>text",
        "<body><form><div class=menu>m</div><p>text of the page</form>", "<div class=sidebar><main>text</main></div>",
        "<article>text<div class=comments><article>reply</article></div></article>",
    ]
    assert [shown(p) for p in pages] == [["text"], ["text"], ["text"], ["text of the page"], ["text"], ["text"]]


def shown(page):
    return [b.text for b in page_text.branches(page) if not b.aside]


def test_forms_comments_and_teasers_are_left_out():
    assert shown("<body><form><label>User name</label><input><p>Password<input><a>Forgot it?</a></form>") == []
    text = "<article>text<form>Sign up</form></article>"
    assert shown(text + "<div id=comments-section><article class=comment-body>reply</article></div>") == ["text"]
    assert shown(text + "<section class=related-posts><article>other</article></section>") == ["text"]
    assert shown("<div>text</div><ol class=comment-list><li id=comment-12><article>reply</article></ol>") == ["text"]


@pytest.mark.parametrize("part", ["<a ", "<a \"x><b '", "<div>", "<main>t", "<p \">\" ", "<a<", "<!"])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    page_text.branches(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 60  # hours, if each tag looked at all that follows


def test_markup_that_never_ends_is_text():
    assert shown("a < b <c") == ["a < b <c"]
    assert shown("x <a <!-- y") == ["x <a"]
    assert shown("<p title='a>b'>c<p title='>d") == ["c", "d"]


def test_small_site_loses_its_shared_notice(spark):
    rows = [(i, "http://two/", f"<div class=top>Welcome here</div><div class=body>own text {i}</div>") for i in range(2)]
    rows += [(i, "http://copies/", f"<i>{i}</i><div class=body>same text</div>") for i in (2, 2)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert Counter(r.text for r in got) == {"own text 0": 1, "own text 1": 1, "2\n\nsame text": 2}


def test_repeated_branch_is_removed(spark):
    rows = [(i, "http://same/", f"<div class=top>Welcome here</div><div class=body>own text {i}</div>") for i in range(20)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.text for r in got} == {f"own text {i}" for i in range(20)}


def test_texts_of_a_site_full_of_copies(spark):
    page = lambda top, text: f"<div class=top>{top}</div><div class=body>{text}</div>"
    # Equal pages, and pages that differ elsewhere but repeat a notice in the text's place.
    rows = [(i, "http://copies/", page("Welcome", f"own {max(i, 85)}")) for i in range(100)]
    rows += [(i, "http://notices/", page(i, "Gone" if i < 195 else f"own {i}")) for i in range(100, 200)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"own {max(i, 85)}" if i < 100 else str(i) if i < 195 else f"{i}\n\nown {i}" for i in range(200)}


# ---- web archives ----


def test_archive_round_trip(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "u", long), (2, "u v\r\n", long), (3, None, "short"), (4, "u", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path)), payloads=True).collect()
    got = {int(r.record_id): r for r in found}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    for key, _, html in rows:
        raw = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert got[key].payload == (None if key == 1 else raw)


def test_directory_of_large_package(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # writes ZIP64 fields for small members too
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.writestr("a", b"x" * 50)
        archive.writestr("b", b"second one")
    found = web_archive.members(file, len(file.getvalue()))
    assert {k: file.getvalue()[m.start : m.start + m.size] for k, m in found.items()} == {"a": b"x" * 50, "b": b"second one"}
    with pytest.raises(ValueError):
        web_archive.members(io.BytesIO(b"no zip"), 6)


# ---- packing ----


def test_best_fit_takes_the_tightest_sequence():
    bins = packing.BestFit(10)
    assert [bins.place(n) for n in (7, 6, 3, 4, 10)] == [(0, 0), (1, 0), (0, 7), (1, 6), (2, 0)]


def test_packing(spark, small):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").union(docs(spark, [None, "", "a\x01b  c <|endoftext|>", "d<|startoftext|>e"]).select("doc_id", "text"))
    encoder = Tokenizer.from_file(path)
    want = Counter(tuple(encoder.encode(r.text or "", add_special_tokens=False).ids) + (0,) for r in table.collect())
    rows = packing.pack(packing.cut_pieces(table, path, length=100_000), length=100_000).collect()
    assert Counter(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100_000
    assert packing.pack(packing.cut_pieces(table.limit(0), path)).count() == 0


# ---- near duplicates ----


def test_groups_match_brute_force(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").filter("doc_id is not null").select("doc_id", "text")
    table = [(r.doc_id, r.text) for r in rows.collect()]
    sets = []
    for _, text in table:
        w = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    root, index = list(range(len(sets))), {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, s in enumerate(sets):
        for j, n in Counter(j for x in s for j in index.get(x, ())).items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                root[find(i)] = find(j)
        for x in s:
            index.setdefault(x, []).append(i)
    least = {}
    for i, (key, _) in enumerate(table):
        least[find(i)] = min(least.get(find(i), key), key)
    got = near_duplicates.find_groups(rows, shingle=2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter((k, len(sets[i]), least[find(i)]) for i, (k, _) in enumerate(table))


def test_near_duplicates_read_full_texts_once(spark, monkeypatch):
    """Also where ids repeat or are null, and texts are null or without words."""
    calls, full_sets = [], near_duplicates._full_sets
    monkeypatch.setattr(near_duplicates, "_full_sets", lambda *a: calls.append(1) or full_sets(*a))
    own = lambda i: f"{' '.join(f't{k}' for k in range(60))} own{i}"
    table = [*((i, own(i)) for i in range(40)), (3, own(3)), (3, "another text here"), (50, "another text here"), (None, own(5)), (None, own(41)), (60, None), (61, " ")]
    got = near_duplicates.find_groups(spark.createDataFrame(table, "doc_id long, text string"), shingle=1).collect()
    want = [(i, 0) for i in range(40)] + [(3, 0), (3, 3), (50, 3), (None, 0), (None, None), (60, 60), (61, 61)]
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter(want)
    assert len(calls) == 1


def test_partners_within_a_large_template(spark):
    # Two documents share 88 of 112 words with all others, and 90 of 110 with their partner.
    template = " ".join(f"t{i}" for i in range(88))
    own = lambda i: " ".join([f"p{i // 2}a p{i // 2}b", *(f"o{i}x{k}" for k in range(10))])
    got = near_duplicates.find_groups(docs(spark, [f"{template} {own(i)}" for i in range(4000)]), shingle=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(4000)}


def test_rare_runs_propose_every_partner_in_another_part(spark):
    random = np.random.default_rng(4)
    sets = []
    for i in range(260):
        start = int(random.choice([0, 0, 0, 100, 200]))
        runs = {*range(start, start + int(random.integers(10, 25)))}
        for _ in range(random.integers(0, 5)):
            runs = runs - {min(runs)} | {int(random.integers(1000, 1030))}
        sets.append((i, int(random.choice([1, 1, 1, 1, 2, 3, 4, 5])), sorted(runs)))
    table = spark.createDataFrame(sets, "node long, part long, runs array<long>")
    found = {tuple(r) for r in near_duplicates._sharing_rare_runs(table, 80).collect()}
    alike = lambda x, y: 100 * len({*x} & {*y}) >= 80 * len({*x} | {*y})
    want = {(a, b) for a, p, x in sets for b, q, y in sets if a < b and p != q and alike(x, y)}
    assert len(want) > 100 and want <= found


def test_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(groups, "LINKS_A_TASK", 40)
    links = spark.range(300).filter("id % 100 <> 99").select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(7)
    found = groups.components(links).collect()
    parts = {}
    for r in found:
        parts.setdefault(r.part, set()).add(r.node)
    assert sorted(map(sorted, parts.values())) == [list(range(k, k + 100)) for k in (0, 100, 200)]


# ---- vector search ----


def test_recall_against_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    x[:50] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q in range(0, 600, 20):
        score = x.astype(float) @ x[q].astype(float)
        order = [i for i in np.lexsort([np.arange(600), -score]) if i != q][:10]
        hits += len(set(order) & set(got[q].values()))
    assert len(got) == 30 and hits >= 0.95 * 300


# ---- personal data (all made up for the test) ----


def test_personal_data(spark):
    texts = [
        "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1", "é😀 4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (988) 555-2485 or +12",
        "DE89 3704 0044 0532 0130 00", "phone: (555) 123-4567", "555-123-4567", None, "", "1" * 30_000, "a" * 30_000 + "@",
    ]
    table = docs(spark, texts)
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.found] for r in personal_data.find(table).collect()}
    assert got == {
        0: ["email:0:5", "email:5:11"], 1: ["ip:0:7", "ip:8:15"], 2: ["card:3:22"], 3: ["phone:0:17"], 4: ["iban:0:27"],
        5: ["local_phone:7:21"], 6: [], 7: [], 8: [], 9: [], 10: [],
    }
    clean = {r.doc_id: (r.text, r.found) for r in personal_data.redact(table).collect()}
    assert clean[0] == ("<EMAIL><EMAIL> x@y", 7) and clean[3] == ("<PHONE> or +12", 7) and clean[7] == (None, 7)


def test_account_numbers_before_other_words(spark):
    # A published sample number, not a real account.
    number = "DE89 3704 0044 0532 0130 00"
    texts = [number.replace(" ", "") + " BIC COBADEFFXXX", number + " EUR 50", number + " Today", number + "1"]
    got = [[(s.start, s.end) for s in r.found if s.kind == "iban"] for r in personal_data.find(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[(0, 22)], [(0, 27)], [(0, 27)], []]


# ---- byte-level BPE ----


def test_bpe_matches_tiktoken(spark):
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = ["don't  stop\n\n  x \x01 we'll　 a 😀 ½Ⅷ日本語 thandionerst", None, "", "a\x01", "<|endoftext|>"]
    got = {r.doc_id: r for r in byte_bpe.encode(docs(spark, texts), byte_bpe.load_ranks(path)).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert got[i].decoded.decode() == (text or "")


def test_bpe_neither_stores_nor_shuffles_texts(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.load_ranks(path)
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks={t.encode("latin-1"): r for t, r in ranks.items()}, special_tokens={}
    )
    # Made-up words, some in many texts, and one unbroken run of letters.
    texts = [f"the word{k % 7} and ontion{'aeiou'[k % 5] * k}ther" for k in range(40)] + ["thereon" * 3000]
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    before = sorted(os.listdir(folder.removeprefix("file:")))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        coded = byte_bpe.encode(docs(spark, texts).coalesce(1), ranks, remembered=10)  # forgets its words again and again
        got = {r.doc_id: r for r in coded.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(os.listdir(folder.removeprefix("file:"))) == before
    assert "hashpartitioning" not in coded._jdf.queryExecution().executedPlan().toString()
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode_ordinary(text)
        assert got[i].decoded.decode() == text


# ---- secrets (all made up for the test) ----


def test_forest_removes_false_alarms(spark):
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = F.when(F.col("id") % 2 == 0, F.concat(F.lit("password="), F.substring(digest, 1, 20))).otherwise(F.concat(F.lit("commit "), F.substring(digest, 1, 40)))
    rows = spark.range(400).select("id", (F.col("id") % 2 == 0).cast("int").alias("is_secret"), F.concat(F.lit("see "), made).alias("text"))
    model = secrets.train(rows.filter("id < 300"))
    assert {r.id for r in secrets.scan(rows.filter("id >= 300"), model).collect()} == set(range(300, 400, 2))
    assert secrets.scan(docs(spark, [None, "", "no digits"]), model).count() == 0
    assert secrets.train(rows.limit(0)) is None
    assert [r.value for r in secrets.scan(docs(spark, ["pwd=abc", ""]), None).collect()] == ["abc"]


def test_assigned_values_are_candidates(spark):
    # Made-up passwords.
    texts = ["password=Hunter2Blue77, x", 'password: "Tr0ub4dor&3x!Lq9"', "my secret = correcthorse", "?token=ab&user=1", "pwd='a b c'", "time: noon", "see " + "k" * 70 + "12"]
    got = {r.doc_id: r.value for r in secrets.candidates(docs(spark, texts)).collect()}
    assert got == {0: "Hunter2Blue77", 1: "Tr0ub4dor&3x!Lq9", 2: "correcthorse", 3: "ab", 4: "a b c", 6: "k" * 70 + "12"}
