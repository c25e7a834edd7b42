"""Main text of web pages, by a style tree of each site.

Pages of one site share a template.  The pages' element trees are merged by
host, and each branch gets an importance from how much it varies from page to
page: the entropy of its layouts (which inline elements it has) and of its
contents.  Pages with the same text count once.  A menu or a notice that reads
the same everywhere scores near 0, and what repeats there is removed from each
page; an article differs on each and stays, as does a text that only one page has.
Elements that by their name or role never hold the article, such as ``nav``,
``form`` or a block of class ``ad``, are left out however much they vary, unless
they wrap the whole page.  The inside of ``article`` and ``main`` is never judged
by repetition, since sites do publish the same article more than once.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import ascii_lower, spread_join
from eddy.session import cut_lineage

#: Few pages must agree fully to fall below this: of three, one other content gives 0.58.
MIN_IMPORTANCE = 0.2

OPEN = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: The rest of a tag; a quoted value may hold ``>``.
REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
BLANK = re.compile(r"[\x20\x09-\x0D]+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template iframe svg textarea title select".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold the article.
ASIDE = RAW | set("head nav footer aside form fieldset label button menu dialog".split())
#: Whole names in a class, id or role that say the same.
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs complementary contentinfo cookie "
    "cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "share sidebar social sponsor sponsored subscribe "
    "ad-banner ad-container ad-slot ad-unit cookie-banner cookie-bar cookie-consent "
    "cookie-notice footer-menu footer-widgets main-menu main-navigation nav-bar nav-menu newsletter-signup page-footer "
    "popup-overlay privacy-notice related-articles related-posts share-buttons sidebar-left sidebar-right site-footer "
    "site-navigation social-links social-share".split()
)
#: Names of reader comments and their parts, such as ``comments-section`` or ``comment-12``.
COMMENTS = re.compile(
    r"(?:(?:article|blog|div|page|post|reader|user)-)?comments?(?:-(?:area|author|block|body|box|container|content|form|item|"
    r"list|main|meta|reply|respond|section|text|thread|title|wrapper|\d+))*|disqus-thread|respond"
)
#: A form around one of these wraps the page and is no form to fill in.
PAGE_PARTS = set("nav header footer aside main article menu sidebar".split())
#: Open elements that a new one of the same kind ends, up to the next of ``SCOPES``; any block ends a ``p``.
CLOSES = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "tr": ["tr", "td", "th"], "td": ["td", "th"], "th": ["td", "th"]}
SCOPES = set("ul ol dl table article main section div body".split())


class Element:
    """An element of a page, with what its start tag and the elements around it say of it."""

    def __init__(self, name: str, marks: list[str], parent: Element | None, depth: int):
        self.name, self.parent = name, parent
        self.path = _digest([str(parent.path), name, *marks]) if parent else 0
        up = parent or self
        self.inside = name in ("article", "main") or (parent is not None and up.inside)
        self.comments = parent is not None and up.comments
        #: Where the innermost elements that a later tag may end stand in the stack.
        self.closable: dict[str, int] = {} if parent is None or name in SCOPES else up.closable
        if name == "p" or name in CLOSES:
            self.closable = {**self.closable, name: depth}
        self.form = self if name == "form" else up.form if parent else None
        self.wraps = False  # holds the article or, for a form, other parts of the page
        names = {m.replace("_", "-") for m in marks}
        holds = name in ("html", "body", "main", "article")
        remarks = not holds and any(map(COMMENTS.fullmatch, names))
        self.aside = remarks or (not holds and (name in ASIDE or not names.isdisjoint(ASIDE_WORDS) or (name == "header" and not up.inside)))
        # Articles inside an article or among the comments are comments too.
        self.holder = name == "main" or (name == "article" and not up.comments and not (parent and up.inside))
        self.comments = self.comments or remarks
        if parent and up.form and (name in PAGE_PARTS or not names.isdisjoint(PAGE_PARTS)):
            up.form.wraps = True
        self.hidden = False


def _hide(elements: list[Element]) -> None:
    """Mark all that lies in an aside.  Where that would hide every article, what wraps one is no aside."""

    def mark() -> None:
        for e in elements:  # outer ones come first
            e.hidden = (e.aside and not e.wraps) or (e.parent is not None and e.parent.hidden)

    mark()
    holders = [e for e in elements if e.holder]
    if holders and all(e.hidden for e in holders):
        for e in reversed(elements):
            if (e.holder or e.wraps) and e.parent:
                e.parent.wraps = True
        mark()


class Block(NamedTuple):
    """A run of text between two block elements."""

    path: int  # digest of the elements around it, with their classes
    text: str
    aside: bool  # in a part that never holds the article
    article: bool
    layout: str  # the inline elements in it


def branches(page: str) -> list[Block]:
    """The blocks of a page, in its order.

    Takes time in proportion to the page, however broken or nested: a tag that
    ends nowhere is text, and once a quote is left open, tags end at their first ``>``.
    """
    found: list[tuple[Element, str, str]] = []
    top = Element("", [], None, 0)
    elements, stack = [top], [top]
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    layout: list[str] = []
    at, last, quotes = 0, page.rfind(">"), True

    def block() -> None:
        text = BLANK.sub(" ", html.unescape("".join(parts))).strip(" ")
        if text:
            found.append((stack[-1], text, " ".join(layout)))
        parts.clear()
        layout.clear()

    def close(depth: int) -> None:
        still_open.subtract(e.name for e in stack[depth:])
        del stack[depth:]

    while m := OPEN.search(page, at):
        if m[1]:  # a comment
            parts.append(page[at : m.start()])
            end = page.find("-->", m.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        if m.end() > last:  # no tag ends from here on
            comment = page.find("<!--", at)
            parts.append(page[at : comment if comment >= 0 else len(page)])
            at = len(page)
            break
        rest = REST.match(page, m.end()) if quotes and m[3] else None
        quotes = quotes and (rest is not None or not m[3])
        parts.append(page[at : m.start()])
        at = rest.end() if rest else page.find(">", m.end()) + 1
        if not m[3]:
            continue  # a declaration
        name = m[3].lower()
        if name in INLINE:
            layout.append(name)
            if name == "br":
                parts.append(" ")
            continue
        block()
        if m[2]:
            if still_open[name]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name))
            continue
        if name in RAW:  # its inside is not markup
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        ended = [stack[-1].closable[n] for n in [*CLOSES.get(name, ()), "p"] if n in stack[-1].closable]
        if ended:
            close(min(ended))
        given = page[m.end() : at - 1]
        marks = sorted({w for a in ATTRIBUTE.finditer(given) for w in a[2].strip("\"'").lower().split()}) if given else []
        stack.append(Element(name, marks, stack[-1], len(stack)))
        elements.append(stack[-1])
        still_open[name] += 1
    parts.append(page[at:])
    block()
    _hide(elements)
    return [Block(e.path, text, e.hidden, e.inside, inline) for e, text, inline in found]


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def _digest(texts: Iterable[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _shared_parts(pages: DataFrame) -> DataFrame:
    """One row for each branch of each page outside articles and asides, with digests of what it holds.

    ``pages`` has ``host``, ``html`` and ``key``, which is kept.
    """

    def nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, key, page in zip(frame["host"], frame["key"], frame["html"], strict=True):
                shown = [b for b in branches(page or "") if not b.aside]
                whole = _digest(b.text for b in shown)
                tree: dict[int, list[Block]] = {}
                for block in shown:
                    if not block.article:
                        tree.setdefault(block.path, []).append(block)
                for path, found in tree.items():
                    rows.append((host, key, path, _digest(b.layout for b in found), _digest(b.text for b in found), whole))
            yield pd.DataFrame(rows, columns=["host", "key", "path", "layout", "content", "page"])

    return pages.mapInPandas(nodes, "host string, key string, path long, layout long, content long, page long")


def style_tree(parts: DataFrame) -> DataFrame:
    """The merged trees of all sites: ``host``, ``path``, ``pages`` and ``importance`` of each branch.

    Pages with the same text count once.  ``importance`` runs from 0 (the same
    on all pages) to 1 (different on each, or on one page only).
    """
    # Entropy in bits of n pages with counts c: log n - sum(c log c) / n.
    counted = parts.drop("key").distinct().groupBy("host", "path", "layout", "content").agg(F.count(F.lit(1)).alias("c"))
    spread = lambda c: F.sum(c * F.log2(c.cast("double")))
    by_layout = counted.groupBy("host", "path", "layout").agg(F.sum("c").alias("l"), spread(F.col("c")).alias("cc"))
    tree = by_layout.groupBy("host", "path").agg(F.sum("l").alias("pages"), F.sum("cc").alias("cc"), spread(F.col("l")).alias("ll"))
    bits = F.log2(F.col("pages").cast("double"))
    varied = lambda x: F.when(F.col("pages") > 1, 1 - F.col(x) / F.col("pages") / bits).otherwise(1.0)
    return tree.select("host", "path", "pages", F.greatest(varied("cc"), varied("ll")).alias("importance"))


def main_text(pages: DataFrame, url: str = "url", markup: str = "html") -> DataFrame:
    """Add ``text``: each page's blocks without what repeats in the site's unimportant branches.

    Blocks are joined by two line feeds; white space inside a block becomes
    one space.  Null and empty pages give an empty text.  Pages without a host
    count as one site.  An input column named ``text`` is replaced.
    """
    host, body = host_of(F.col(url)), F.coalesce(F.col(markup), F.lit(""))
    key = F.concat_ws(" ", F.hex(F.xxhash64(body)), host)
    parts = cut_lineage(_shared_parts(pages.select(host.alias("host"), body.alias("html"), key.alias("key"))).distinct())
    low = style_tree(parts).filter(F.col("importance") < MIN_IMPORTANCE).select("host", "path")
    # Of a low branch, only contents that several pages share go.
    repeated = (
        parts.drop("key").distinct().groupBy("host", "path", "content").agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1").join(low, ["host", "path"], "left_semi")
        .select(F.struct("host", "path", "content").alias("__part"), F.lit(True).alias("__low"))
    )
    gone = (
        spread_join(parts.select("key", "path", F.struct("host", "path", "content").alias("__part")), repeated, "__part", "inner")
        .groupBy(F.col("key").alias("__key")).agg(F.collect_set("path").alias("__gone"))  # a page's own branches
    )
    joined = spread_join(pages.drop("text").withColumn("__key", key), gone, "__key")

    @F.pandas_udf("string")
    def extract(page: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for body, paths in zip(page, removed, strict=True):
            gone = set() if paths is None else set(paths)
            out.append("\n\n".join(b.text for b in branches(body or "") if not b.aside and (b.article or b.path not in gone)))
        return pd.Series(out, dtype=object)

    return joined.withColumn("text", extract(F.col(markup), F.col("__gone"))).drop("__key", "__gone")
