"""Main text of web pages, without what their site repeats around it.

Every element's subtree is hashed, and Spark counts on how many pages of a host each hash occurs.
Subtrees that recur on many of them are the site's template and are deleted, together with elements
that say themselves what they are (menus, forms, adverts, comments).
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.llm.links import perhaps_among, settled

MIN_PAGES = 5  # different pages on which a host's template part recurs at least, however many the host has

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre dt dd figcaption address li td th tr caption".split())
_BOXES = frozenset("html body main article section div nav aside header footer form ul ol dl table tbody thead tfoot figure details fieldset menu dialog".split())
_LISTS = frozenset("ul ol dl table tbody thead tfoot".split())
_VOID = frozenset("hr".split())
_NEVER = frozenset("nav aside footer form menu dialog button select head".split())
_BESIDE = _NEVER - {"form"} | {"header"}  # never a frame around the article, unless it is marked in them
_HOLDERS = frozenset("html body main article".split())

#: Words in an element's class, id or role that mark it as no part of the article.  Within the article only a
#: whole class or role does: its headings and sections have ids made of their own words.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted promotion recommended related replies search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)


@dataclass
class _Element:
    tag: str
    dropped: bool
    first: int  # of the page's blocks
    parts: list[str] = field(default_factory=list)
    last: int = 0
    digest: int = 0


def parse(page: str) -> tuple[list[str], list[_Element]]:
    """The page's blocks of text in order, and its elements with the blocks that they hold."""
    blocks: list[str] = []
    elements: list[_Element] = []
    open_ = [_Element("", False, 0)]
    tags: Counter[str] = Counter()  # of the open elements
    pending: list[str] = []

    def flush() -> None:
        if pending:
            if text := " ".join(html.unescape("".join(pending)).split()):
                blocks.append(text)
                open_[-1].parts.append(text)
            pending.clear()

    def close() -> None:
        flush()
        element = open_.pop()
        tags[element.tag] -= 1
        element.last = len(blocks)
        element.digest = xxhash.xxh64_intdigest("\0".join([element.tag, *element.parts]).encode("utf-8", "replace"))
        open_[-1].parts.append(format(element.digest, "x"))
        elements.append(element)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pending.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            pending.append(" ")
        if tag in _VOID:
            flush()
        if tag not in _TEXT and tag not in _BOXES and tag not in _NEVER:
            continue
        flush()
        if token[2]:
            if tags[tag]:
                while open_[-1].tag != tag:
                    close()
                close()
            continue
        if open_[-1].tag == "p" or open_[-1].tag == tag and tag in ("li", "td", "th", "tr", "dt", "dd"):
            close()
        inside = tags["article"] + tags["main"] > 0
        names: set[str] = set()
        for m in _NAMES.finditer(token[4]):
            value = (m[2] or m[3] or m[4] or "").lower()
            if not inside:
                names.update(_WORDS.findall(value))
            elif m[1].lower() != "id":
                names.update(value.split())
        marked = bool(names & _MARKS) and tag not in _HOLDERS
        tags[tag] += 1
        open_.append(_Element(tag, marked or tag in _NEVER or tag == "header" and not inside, len(blocks)))
    pending.append(page[at:])
    while len(open_) > 1:
        close()
    flush()
    return blocks, elements


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The blocks of the article, one a line; of the whole page where it marks no article.

    A dropped element takes along what it holds, unless it is a frame around the article: it has the
    marked article in it, or is a form or box with most of the text.
    ``template`` holds hashes of subtrees that the site repeats.  Paragraphs, lists and tables within the article
    stay even if other pages have them too: an article may quote what others say.  So does a subtree that
    holds most of the article.  Where the page marks no article, it runs from the first to the last block that is its
    own, and a paragraph, heading, list or table in between stays as well.
    """
    blocks, elements = parse(page or "")
    kept, removable = _article(blocks, elements)
    repeated = [e for e in removable if e.digest in template]
    own = kept.copy()
    for e in repeated:
        own[e.first : e.last] = [False] * (e.last - e.first)
    first, last = (own.index(True), len(own) - own[::-1].index(True)) if True in own else (len(own), 0)
    for e in repeated:
        if not (e.tag in _TEXT | _LISTS and first <= e.first < last):
            kept[e.first : e.last] = [False] * (e.last - e.first)
    return _joined(blocks, kept)


def _joined(blocks: list[str], kept: list[bool]) -> str:
    return "\n".join(b for b, k in zip(blocks, kept, strict=True) if k)


def _bodies(elements: list[_Element]) -> list[int]:
    """Places of the elements that the page marks as its article.

    Teasers are articles too, so only those within the fewest dropped elements count; a form or marked box
    may be a frame around the article and weighs less than a menu or an aside.
    """
    mains = [at for at, e in enumerate(elements) if e.tag == "main" and e.last > e.first]
    articles = [at for at, e in enumerate(elements) if e.tag == "article" and e.last > e.first]
    if mains or not articles:
        return mains
    dropped = [(at, e) for at, e in enumerate(elements) if e.dropped and e.last > e.first]

    def depth(article: int) -> tuple[int, int]:
        around = [e for at, e in dropped if at > article and e.first <= elements[article].first < e.last]
        return sum(e.tag in _BESIDE for e in around), len(around)

    depths = [depth(article) for article in articles]
    least = min(depths)
    return [article for article, d in zip(articles, depths, strict=True) if d == least]


def _article(blocks: list[str], elements: list[_Element]) -> tuple[list[bool], list[_Element]]:
    """Which blocks are the article's, and the elements with some of them that go if the site repeats them."""
    bodies = _bodies(elements)
    inside = [not bodies] * len(blocks)
    for e in (elements[body] for body in bodies):
        inside[e.first : e.last] = [True] * (e.last - e.first)
    upto = [0, *accumulate(len(b) * i for b, i in zip(blocks, inside, strict=True))]  # characters of the article

    def holds_most(e: _Element) -> bool:
        return 2 * (upto[e.last] - upto[e.first]) > upto[-1]

    headings = [e.first for e in elements if e.tag == "h1" and e.last > e.first]

    def frames(at: int, e: _Element) -> bool:
        """Whether the element stands around the article and not beside it."""
        if any(at > body and e.first <= elements[body].first < e.last for body in bodies):
            return True
        if e.tag in _BESIDE or not holds_most(e):
            return False
        whole = upto[e.last] - upto[e.first] == upto[-1]
        return whole or e.tag == "form" or any(e.first <= h < e.last for h in headings)

    kept = inside.copy()
    for at, e in enumerate(elements):
        if e.dropped and not frames(at, e):
            kept[e.first : e.last] = [False] * (e.last - e.first)
    some = [0, *accumulate(kept)]
    removable = [
        e for e in elements
        if e.tag not in _HOLDERS and some[e.last] > some[e.first]
        and not (bodies and inside[e.first] and (e.tag in _TEXT | _LISTS or holds_most(e)))
    ]
    return kept, removable


def _of_host(host: str) -> int:
    """What a subtree's hash is combined with, so that hosts share none."""
    return xxhash.xxh64_intdigest(host.encode("utf-8", "replace"))


def site_templates(pages: DataFrame) -> DataFrame:
    """``part``, the hashes (combined with their host's) of the subtrees that recur on a host's pages.

    Pages of a host with the same article count once, however often and in whatever frame they are stored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, set[int]] = {}  # no more than MIN_PAGES articles for each part, which are enough
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                blocks, elements = parse(page.as_py() or "")
                article = xxhash.xxh64_intdigest(_joined(blocks, _article(blocks, elements)[0]).encode("utf-8", "replace"))
                of_host = _of_host(host)
                for e in elements:
                    if e.last > e.first and e.tag not in _HOLDERS:
                        articles = found.setdefault(e.digest ^ of_host, set())
                        if len(articles) < MIN_PAGES:
                            articles.add(article)
            rows = [(part - 2**63, article - 2**63) for part, articles in found.items() for article in articles]
            yield _columns(rows, ["part", "article"])

    parts = pages.select("host", "html").mapInArrow(run, "part bigint, article bigint").distinct()
    return parts.groupBy("part").agg(F.count("*").alias("pages")).filter(F.col("pages") >= MIN_PAGES).select("part")


def _columns(rows: list[tuple[int, int]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 2, names=names)


def _repeated_parts(pages: DataFrame) -> DataFrame:
    """``page`` and ``template``, the parts of that page's article that its site repeats; no row if there are none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for page, host, source in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2), strict=True):
                of_host = _of_host(host)
                rows.update((page, (e.digest ^ of_host) - 2**63) for e in _article(*parse(source.as_py() or ""))[1])
            yield _columns(list(rows), ["page", "part"])

    templates = settled(site_templates(pages))
    parts = perhaps_among(pages.select("page", "host", "html").mapInArrow(run, "page bigint, part bigint"), templates, "part")
    return parts.join(templates, "part", "left_semi").groupBy("page").agg(F.collect_set("part").alias("template"))


def extract_pages(pages: DataFrame, keep: list[str], url: str = "url", page: str = "html") -> DataFrame:
    """The ``keep`` columns, ``text`` (empty if there is none) and ``n_chars``, its code points.

    Null pages count as empty; pages without a host share one template.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    inner = pages.select(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keep)), host.alias("host"), F.col(page).alias("html"))
    # Equal pages of a host have equal parts, so a page is known by its content.
    inner = inner.withColumn("page", F.xxhash64("host", "html"))
    with_template = inner.join(_repeated_parts(inner), "page", "left").drop("page")
    kept = [f for f in inner.schema.fields if f.name not in ("host", "html", "page")]
    schema = StructType([*kept, *StructType.fromDDL("text string, n_chars bigint").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            hosts, sources, templates = batch.columns[len(kept) :]
            for host, source, template in zip(hosts.to_pylist(), sources, templates.to_pylist(), strict=True):
                of_host = _of_host(host)
                texts.append(main_text(source.as_py(), frozenset((part + 2**63) ^ of_host for part in template or ())))
            columns = [*batch.columns[: len(kept)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return with_template.mapInArrow(run, schema).toDF(*keep, "text", "n_chars")
