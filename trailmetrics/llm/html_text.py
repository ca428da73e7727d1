"""Main text of web pages: site templates are found by counting and removed.

Each page is cut into blocks of text under a tree of block elements. The subtrees of all pages are hashed
and counted in Spark per host and per section of it, the first folder of the URL; a subtree that recurs on
most different pages of either is part of the site's template, not of the article. Elements that say what they
are, such as menus and adverts, go as well. Inside the article only elements whose whole label says so go, and
headings stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmetrics.llm.storage import write_and_read

TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 10

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|object|audio|video|canvas|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
                    "strike strong sub sup time tt u var wbr img input link meta area base col embed param source track".split())
_NEVER_TEXT = frozenset("nav footer aside form button select menu dialog head".split())
_CLOSED_BY_NEXT = {"p": frozenset({"p"}), "li": frozenset({"p", "li"}), "dt": frozenset({"p", "dt", "dd"}), "dd": frozenset({"p", "dt", "dd"}),
                   "tr": frozenset({"p", "td", "th", "tr"}), "td": frozenset({"p", "td", "th"}), "th": frozenset({"p", "td", "th"}),
                   "option": frozenset({"option"})}
_ENDS_PARAGRAPH = frozenset({"p"})
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LABELS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ASIDE_WORDS = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|sidebar|side|menu|nav\w*|breadcrumbs?|comments?|"
                r"respond|replies|disqus|footer|contentinfo|complementary|share|sharing|social|related|newsletter|subscribe|popup|modal|login|search)")
_ASIDE_LABEL = re.compile(rf"(?<![a-z]){_ASIDE_WORDS}(?![a-z])", re.I)
_WHOLE_ASIDE_LABEL = re.compile(
    rf"(?<![^\s\"']){_ASIDE_WORDS}(?:[_-]+(?:area|articles?|bar|block|box|buttons?|container|form|icons?|items?|links?|list|posts?|section|slot|thread|unit|wrapper))?"
    r"(?![^\s\"'])", re.I)
_HEADER_LABEL = re.compile(r"(?<![a-z])(?:header|masthead|topbar)(?![a-z])", re.I)


class Element(NamedTuple):
    """A block element and its blocks ``first`` to ``last - 1``; ``aside`` if it says that it is no article text."""

    tag: str
    first: int
    last: int
    aside: bool
    order: int


def _says_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the tag or the labels of an element say that it is no article text.

    Inside the article ids do not count, as they name its sections, and a label must be such a word as a whole.
    """
    if tag in _NEVER_TEXT or tag == "header" and not in_article:
        return True
    if not attributes or tag in _HEADINGS or tag in ("html", "body", "main"):
        return False
    labels = _LABELS.findall(attributes)
    if in_article:
        return any(name.lower() != "id" and _WHOLE_ASIDE_LABEL.search(value) for name, value in labels)
    joined = " ".join(value for _, value in labels)
    return bool(_ASIDE_LABEL.search(joined) or tag == "div" and _HEADER_LABEL.search(joined))


def parse(page: str) -> tuple[list[str], list[Element]]:
    """The blocks of text of a page and its block elements, in the order in which they end."""
    blocks: list[str] = []
    elements: list[Element] = []
    stack: list[tuple[str, int, bool, int]] = []
    text: list[str] = []
    done = order = 0

    def end_block() -> None:
        joined = "".join(text)
        text.clear()
        words = " ".join((html.unescape(joined) if "&" in joined else joined).split())
        if words:
            blocks.append(words)

    def end_element() -> None:
        tag, first, aside, at = stack.pop()
        elements.append(Element(tag, first, len(blocks), aside, at))

    for match in _MARKUP.finditer(page):
        if match.start() > done:
            text.append(page[done:match.start()])
        done = match.end()
        tag = (match[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in _INLINE or tag == "br":
            continue
        end_block()
        if match[2]:
            if any(open_tag == tag for open_tag, *_ in stack):
                while stack[-1][0] != tag:
                    end_element()
                end_element()
            continue
        closes = _CLOSED_BY_NEXT.get(tag, _ENDS_PARAGRAPH)
        while stack and stack[-1][0] in closes:
            end_element()
        if tag == "hr":
            continue
        aside = _says_aside(tag, match[4], any(open_tag in ("article", "main") for open_tag, *_ in stack))
        order += 1
        stack.append((tag, len(blocks), aside, order))
    text.append(page[done:])
    end_block()
    while stack:
        end_element()
    return blocks, elements


def _article_blocks(blocks: list[str], elements: list[Element]) -> tuple[list[bool], bool]:
    """Which blocks are article text by what their elements say, and whether an ``article`` or ``main`` holds them."""
    kept = [True] * len(blocks)
    anchors = [e for e in elements if e.tag in ("main", "article", "h1") and not e.aside and e.first < e.last]
    for e in elements:
        holds_article = any(a.order > e.order and e.first <= a.first and a.last <= e.last for a in anchors)
        if e.aside and not (holds_article and e.tag not in _NEVER_TEXT):
            kept[e.first:e.last] = [False] * (e.last - e.first)
    inside = [False] * len(blocks)
    for a in anchors:
        if a.tag != "h1":
            inside[a.first:a.last] = [True] * (a.last - a.first)
    chosen = [k and i for k, i in zip(kept, inside)]
    return (chosen, True) if any(chosen) else (kept, False)


def _hash(parts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode("utf-8", "replace")) - (1 << 63)


def _subtree_hash(blocks: list[str], element: Element) -> int:
    return _hash([element.tag, *blocks[element.first:element.last]])


def subtree_hashes(page: str) -> tuple[int, set[int]]:
    """A hash of all text of a page, and those of its subtrees that hold text, headings left out."""
    blocks, elements = parse(page)
    return _hash(blocks), {_subtree_hash(blocks, e) for e in elements if e.first < e.last and e.tag not in _HEADINGS}


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one a line, without the subtrees in ``template``.

    A marked article of which nothing but headings would be left is a copy of one that the site shows often; it stays.
    """
    blocks, elements = parse(page)
    recurring = [False] * len(blocks)
    heading = [False] * len(blocks)
    for e in elements:
        if e.tag in _HEADINGS:
            heading[e.first:e.last] = [True] * (e.last - e.first)
        elif template and e.first < e.last and _subtree_hash(blocks, e) in template:
            recurring[e.first:e.last] = [True] * (e.last - e.first)
    article, marked = _article_blocks(blocks, elements)
    kept = [a and not r for a, r in zip(article, recurring)]
    if marked and not any(k and not h for k, h in zip(kept, heading)):
        kept = article
    return "\n".join(b for b, k in zip(blocks, kept) if k)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def section_of(url: Column) -> Column:
    """The host and the first folder of its path, which is empty for pages at the top."""
    folder = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^/?#]+)/", 1)
    return F.concat(host_of(url), F.lit("/"), folder)


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """``section, template``: hashes of the subtrees on at least ``share`` of the pages of a section or of its host.

    They are on ``least`` pages there. Pages with the same text count once. A list holds at most 2 / ``share`` times the subtrees of an average page,
    however large the host.
    """
    places = F.explode(F.array("host", "section")).alias("place")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subtree_hashes(page.as_py() or "") for page in batch.column("html")]
            yield pa.record_batch({"host": batch.column("host"), "section": batch.column("section"), "page": pa.array([page for page, _ in found], pa.int64()),
                                   "subtrees": pa.array([sorted(subtrees) for _, subtrees in found], pa.list_(pa.int64()))})

    hashed = pages.select("host", "section", "html").mapInArrow(hashes, "host string, section string, page bigint, subtrees array<bigint>")
    different = write_and_read(hashed.select(places, "page", "subtrees").dropDuplicates(["place", "page"]), "page-subtrees")
    counts = different.select("place", F.explode("subtrees").alias("subtree")).groupBy("place", "subtree").count()
    sizes = different.groupBy("place").agg(F.count("*").alias("pages"))
    recurring = counts.where(F.col("count") >= least).join(sizes, "place").where(F.col("count") >= share * F.col("pages"))
    sections = pages.select("host", "section").distinct().select("section", places)
    return sections.join(recurring, "place").groupBy("section").agg(F.collect_set("subtree").alias("template"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    Null and empty pages give an empty text; pages without a host share one template. One row per input row,
    repeated rows included; other input columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         host_of(F.col(url_col)).alias("host"), section_of(F.col(url_col)).alias("section"))
    templates = write_and_read(site_templates(pages), "site-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", frozenset(template.as_py() or ())) for page, template in zip(batch.column("html"), batch.column("template"))]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(list(map(len, texts)), pa.int64())})

    return pages.join(templates, "section", "left").select("page_id", "url", "html", "template").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")
