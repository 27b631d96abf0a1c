"""Main text of web pages, with the parts removed that a site repeats from page to page."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.hashing import RangeHashes
from cohortline.session import fresh_dir, ship_package

_START = re.compile(r"<!--|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)|<[!?/]", re.I)
_RAW = {"script", "style", "textarea", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "li", "dt", "dd", "table", "thead", "tbody", "tr", "td", "th", "figure", "figcaption"}
#: Elements that hold no main text wherever they stand, and those that hold none outside an article.
_ASIDE, _PAGE_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}, {"header"}
#: Class names, ids and roles of menus, notices, adverts and reader comments, and words that only say where or how they stand.
_NAMES = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|sidebar|complementary|menu|nav|navbar|navigation"
    r"|breadcrumbs?|footer|contentinfo|search|share|social|related|comments?|replies|disqus\w*)"
)
_BESIDE = r"(?:site|page|main|top|bottom|user|reader|post|article|mobile|slot|box|block|widget|list|bar|section|wrap|wrapper|container|inner|area|items?|links?|buttons?|posts|form|thread|[0-9]+)"
#: A whole name made of such words, so that "ad-slot" is an advert but "has-sidebar" is no sidebar.
_ASIDE_NAMES = re.compile(
    rf"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?|'(?:[^']*\s)?|(?=[^"'\s]))(?:{_BESIDE}[_-]+)*{_NAMES}(?:[_-]+(?:{_NAMES}|{_BESIDE}))*(?=["'\s>]|$)""",
    re.I,
)


class Element:
    __slots__ = ("tag", "start", "stop", "aside", "in_article")

    def __init__(self, tag: str, start: int, aside: bool, in_article: bool):
        self.tag, self.start, self.stop, self.aside, self.in_article = tag, start, -1, aside, in_article


def markup(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start and stop of each piece of markup, its tag, whether that ends an element, and its attributes.

    Comments, declarations and elements without markup inside, such as scripts,
    have no tag.  A ``<`` that no ``>`` follows outside quotes is text.
    """
    last = html.rfind(">")
    quotes = {q: html.rfind(q) for q in "\"'"}
    special = re.compile("[>\"']")
    hopeless: set[int] = set()  # a tag that reaches one of these places runs to the end of the page

    def end_of_tag(at: int) -> int | None:
        passed = []
        while (m := special.search(html, at, last + 1)) and m.start() not in hopeless:
            if m[0] == ">":
                return m.end()
            passed.append(m.start())
            at = m.end() if m.start() == quotes[m[0]] else html.index(m[0], m.end()) + 1
        hopeless.update(passed)
        return None

    at = 0
    while m := _START.search(html, at, last + 1):
        start, tag, ends = m.start(), (m["tag"] or "").lower(), bool(m["end"])
        if m[0] == "<!--":
            stop = html.find("-->", m.end()) + 3
            at = stop if stop > 2 else len(html)
        elif not tag or tag in _RAW and not ends:
            at = html.index(">", m.end()) + 1
            if tag:
                close = re.compile(rf"</{tag}\s*>|\Z", re.I).search(html, at)
                at = close.end()
        elif stop := end_of_tag(m.end()):
            yield start, stop, tag, ends, html[m.end() : stop - 1]
            at = stop
            continue
        else:
            at = m.end()
            continue
        yield start, at, "", False, ""


def parse(html: str) -> tuple[list[Element], list[tuple[int, int, bool]]]:
    """Elements of a page with their place in it, and its markup (start, stop, whether it parts blocks)."""
    elements, marks, stack = [], [], []
    blocks: list[int] = []  # places in the stack of elements that are not inline
    open_: Counter[str] = Counter()

    def close(depth: int, at: int) -> None:
        while len(stack) > depth:
            e = stack.pop()
            e.stop = at
            open_[e.tag] -= 1
        while blocks and blocks[-1] >= depth:
            blocks.pop()

    for start, stop, tag, ends, attributes in markup(html):
        marks.append((start, stop, bool(tag) and tag not in _INLINE))
        if not tag or tag in _VOID:
            continue
        if ends:
            if open_[tag]:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag)
                close(depth + 1, start)
                close(depth, stop)
            continue
        if tag not in _INLINE:  # a new block ends an open paragraph, a new item the open one beside it
            above = stack[blocks[-1]].tag if blocks else ""
            if above == "p" or above == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                close(blocks[-1], start)
            blocks.append(len(stack))
        in_article = bool(stack) and (stack[-1].in_article or stack[-1].tag in ("article", "main"))
        aside = tag in _ASIDE or not in_article and tag in _PAGE_ASIDE or tag not in ("html", "body", "article", "main") and bool(_ASIDE_NAMES.search(attributes))
        stack.append(Element(tag, start, aside, in_article))
        open_[tag] += 1
        elements.append(stack[-1])
    close(0, len(html))
    return elements, marks


def subtree_hashes(html: str, elements: list[Element]) -> list[int]:
    """Hash of the markup of each element, in time that does not grow with their depth."""
    if not elements:
        return []
    hashes = RangeHashes(np.frombuffer(html.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    starts, stops = np.array([(e.start, e.stop) for e in elements]).T
    return hashes(starts, stops).view(np.int64).tolist()


def may_be_template(e: Element) -> bool:
    """An article and its prose are a page's own; inline elements go with their block."""
    return e.tag not in _INLINE and e.tag not in ("html", "body", "article", "main", "li") and not (e.in_article and e.tag in _PROSE)


def outermost(elements: list[Element], chosen: Callable[[Element], bool]) -> list[tuple[int, int]]:
    """Places of the chosen elements that lie in no other chosen one."""
    places, until = [], 0
    for e in elements:
        if e.start >= until and chosen(e):
            places.append((e.start, e.stop))
            until = e.stop
    return places


def text_sizes(html: str, marks: list[tuple[int, int, bool]], gone: list[tuple[int, int]]) -> Callable[[int, int], int]:
    """A function that tells how much text lies between two places, without what is ``gone``."""
    starts, totals, at, g = [], [0], 0, 0
    for start, stop, _ in [*marks, (len(html), len(html), False)]:
        while g < len(gone) and gone[g][1] <= at:
            g += 1
        if start > at and not (g < len(gone) and gone[g][0] <= at):
            starts.append(at)
            totals.append(totals[-1] + len(html[at:start].strip()))
        at = stop
    return lambda a, b: totals[bisect_left(starts, b)] - totals[bisect_left(starts, a)]


def removed_parts(html: str, elements: list[Element], marks: list[tuple[int, int, bool]], templates: set[int]) -> list[tuple[int, int]]:
    """Places of asides and template subtrees.

    If the templates would take most of the page's largest article and leave
    less text than it has, the article is a copy of others: then no block in
    it or round it is a template.  The same holds for a page without articles
    of which nothing would be left.
    """
    asides = outermost(elements, lambda e: e.aside)
    if not templates:
        return asides
    blocks = [e for e in elements if may_be_template(e)]
    repeated = {e for e, h in zip(blocks, subtree_hashes(html, blocks)) if h in templates}
    gone = outermost(elements, lambda e: e.aside or e in repeated)
    full, left = text_sizes(html, marks, asides), text_sizes(html, marks, gone)
    articles = [(e.start, e.stop) for tag in ("article", "main") for e in elements if e.tag == tag and full(e.start, e.stop)]
    own = max(articles, key=lambda a: full(*a), default=(0, len(html)))
    if 2 * left(*own) >= full(*own) or left(0, len(html)) >= full(*own) or not articles and left(*own):
        return gone
    return outermost(elements, lambda e: e.aside or e in repeated and (e.stop <= own[0] or own[1] <= e.start))


def main_text(html: str, templates: set[int]) -> str:
    """Text of a page without asides and template subtrees; if articles hold most of it, theirs alone."""
    elements, marks = parse(html)
    gone = removed_parts(html, elements, marks, templates)
    left = text_sizes(html, marks, gone)
    wanted = [(0, len(html))]
    for tag in ("article", "main"):
        places = outermost(elements, lambda e: e.tag == tag)
        if 2 * sum(left(*p) for p in places) > left(0, len(html)):
            wanted = places
            break
    parts, at, w, g = [], 0, 0, 0
    for start, stop, parted in [*marks, (len(html), len(html), False)]:
        while w < len(wanted) and wanted[w][1] <= at:
            w += 1
        while g < len(gone) and gone[g][1] <= at:
            g += 1
        if start > at and w < len(wanted) and wanted[w][0] <= at and not (g < len(gone) and gone[g][0] <= at):
            parts.append(unescape(html[at:start]))
        if parted:
            parts.append(" ")
        at = stop
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.1) -> DataFrame:
    """Main text of every page, by removing what its site repeats.

    The subtree of every block element is hashed and counted per host.  One
    that stands on at least ``min_share`` of a host's pages is part of the
    site's template and is deleted from them; fewer than ``min_pages`` pages
    are no evidence.  So are elements whose tag, class or role says that they
    are menus, notices, adverts, forms or comments, which also covers hosts
    with few pages.  An article, its paragraphs and blocks that hold most of
    its text are never taken for a template, however many copies a site has.

    Returns one row per input row: ``page_id``, ``url`` and ``text``: blocks in
    page order with character references decoded and white space reduced to
    single spaces.  NULL or empty pages give an empty text.  Pages without a
    host or ``page_id`` lose only what their own markup names.
    """
    ship_package(pages.sparkSession)
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    host = F.lower(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    placed = source.where(F.col("page_id").isNotNull() & (host != "")).select("page_id", host.alias("host"), "html")
    folder = fresh_dir(pages.sparkSession, "subtrees")
    placed.mapInArrow(_subtrees, "page_id long, host string, subtree long").write.parquet(folder)
    subtrees = pages.sparkSession.read.parquet(folder)
    sizes = placed.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    counted = subtrees.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    common = counted.join(sizes, "host").where(F.col("n") >= min_share * F.col("pages")).select("host", "subtree")
    repeated = subtrees.join(common, ["host", "subtree"]).groupBy(F.col("page_id").alias("id")).agg(F.collect_set("subtree").alias("templates"))
    joined = source.join(repeated.hint("shuffle_hash"), F.col("page_id") == F.col("id"), "left").select("page_id", "url", "html", "templates")
    return joined.mapInArrow(_texts, "page_id long, url string, text string")


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, hosts, hashes = [], [], []
        for page_id, host, html in zip(*(c.to_pylist() for c in batch.columns)):
            found = set(subtree_hashes(html, [e for e in parse(html)[0] if may_be_template(e)]))
            ids += [page_id] * len(found)
            hosts += [host] * len(found)
            hashes += found
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hosts, pa.string()), pa.array(hashes, pa.int64())], ["page_id", "host", "subtree"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html, set(found or ())) for html, found in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])
