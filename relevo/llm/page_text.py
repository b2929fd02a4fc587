"""Main text of web pages by removal of site templates.

Pages of one site share menus, boxes and notices.  Every element subtree of a page is
hashed; Spark counts on how many pages of a host each subtree stands, and subtrees that
recur on many of them are deleted.  As sections and languages of a large host have menus of
their own, the pages of each are counted for themselves, too.  Pages with the same article, or without one the same
text, count as one page, so that copies do not turn content into a template; what holds an
article or the whole body is never one.  What is no article by its own mark-up (navigation,
adverts, forms, scripts, comments of readers) goes as well.  If a page marks its article,
only that is read, and recurring paragraphs inside it stay, as they are part of the text.

White space inside a block becomes one space; blocks are joined by one space.

Defined cases: a null or empty page has an empty text; a page without a host is its own
site; unclosed and stray tags are tolerated; repeated rows give the same text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import tables
from relevo.llm.url_filter import host_of, path_of
from relevo.operators.sizing import bounded_broadcast

MIN_PAGES = 5  # a template stands on at least so many pages of its host
MIN_SHARE = 0.5  # and on at least this share of them, or of the pages of a section or language
MIN_GROUP = 20  # pages of a section or language that is judged for itself; fewer may share content

_TAG = re.compile(r"""<(?:!--|[!?][^>]*+>|(/?)([A-Za-z][^\s/><]*+)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+'|["'])*+)>?)""")
_WORDS = re.compile(r"[a-z0-9]+")
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?:\s|=|$)|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements that are never part of an article, and words in class, id or role that say the same.
DROPPED = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg "
                    "template textarea title".split())
DROPPED_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                          "cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices "
                          "pagination popup promo related search share sharing sidebar social sponsor sponsored "
                          "subscribe toolbar widget".split())
# Of these, only what readers or other pages wrote stays out even where it seems to hold the article.
OTHERS_WORDS = frozenset("comment comments disqus related".split())
ABSENT = frozenset("has no not with without".split())  # "has-sidebar" names what stands elsewhere
WHOLE = frozenset("article body html main".split())  # hold all of a text
PARAGRAPHS = frozenset("article blockquote body dd dt h1 h2 h3 h4 h5 h6 html li main p pre td th tr".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                             "nav ol p pre section table ul".split())


@dataclass(slots=True)
class Element:
    tag: str
    parent: "Element | None"
    dropped: bool
    article: bool
    parts: list = field(default_factory=list)  # texts and elements in page order
    digest: int = 0
    whole: bool = False  # is or holds an article or the body


def _names(attributes: str) -> set[str]:
    """The words of the classes, id and role of an element."""
    names = [_WORDS.findall(name) for m in _NAMED.finditer(attributes) for name in m[1].lower().split()]
    return {word for words in names if ABSENT.isdisjoint(words) for word in words}


def _dropped(tag: str, attributes: str, article: bool) -> tuple[bool, bool]:
    """Whether an element is no part of an article, and whether only its names say so."""
    if tag in DROPPED or tag == "header" and not article:
        return True, False
    if not attributes or tag in ("html", "body", "main"):
        return False, False
    if _HIDDEN.search(attributes):
        return True, False
    named = _names(attributes)
    return not named.isdisjoint(DROPPED_WORDS) or "header" in named and not article, named.isdisjoint(OTHERS_WORDS)


def _size(root: Element) -> int:
    """Characters of text that is not dropped."""
    return sum(len(p.strip()) for n in _walk(root) for p in n.parts if type(p) is str)


def _reopen(root: Element, named: list[Element], articles: list[Element]) -> None:
    """Keep elements with the names of side parts if most text of the page stands in an article in them, or all of it."""
    if not named or any(n.article for n in _walk(root)):
        return
    outside, around = _size(root), set()
    for node in articles:
        if _size(node) > outside:
            while node is not None:
                around.add(id(node))
                node = node.parent
    for node in named:
        if id(node) in around or not outside and not articles:
            node.dropped = False


def parse(page: str) -> Element:
    """The element tree of a page."""
    root = node = Element("", None, False, False)
    open_tags: dict[str, int] = {}
    named: list[Element] = []
    articles: list[Element] = []
    at, size = 0, len(page)

    def close(until: Element) -> Element:
        nonlocal node
        while True:
            open_tags[node.tag] -= 1
            done, node = node, node.parent
            if done is until:
                return node

    while at < size:
        m = _TAG.search(page, at)
        if m is None:
            node.parts.append(html.unescape(page[at:]))
            break
        if m.start() > at:
            node.parts.append(html.unescape(page[at:m.start()]))
        at = m.end()
        if m[2] is None:
            if m[0] == "<!--":
                end = page.find("-->", at)
                at = size if end < 0 else end + 3
            continue
        tag = m[2].lower()
        if m[1]:
            if open_tags.get(tag):
                wanted = node
                while wanted.tag != tag:
                    wanted = wanted.parent
                close(wanted)
            continue
        if tag in CLOSES_PARAGRAPH and open_tags.get("p"):
            wanted = node
            while wanted.tag != "p":
                wanted = wanted.parent
            close(wanted)
        article = node.article or tag in ("article", "main")
        dropped, by_name = _dropped(tag, m[3], article)
        child = Element(tag, node, dropped, article)
        node.parts.append(child)
        if dropped and by_name:
            named.append(child)
        if tag in ("article", "main"):
            articles.append(child)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = size if end is None else page.find(">", end.end()) + 1 or size
        elif tag not in VOID and not m[3].endswith("/"):
            node = child
            open_tags[tag] = open_tags.get(tag, 0) + 1
    _reopen(root, named, articles)
    return root


def _walk(root: Element) -> list[Element]:
    """All elements that may belong to the text, parents first; no recursion, however deep the page."""
    found, left = [], [root]
    while left:
        node = left.pop()
        if not node.dropped:
            found.append(node)
            left += [p for p in node.parts if type(p) is Element]
    return found


def subtrees(root: Element) -> set[int]:
    """Hashes of the subtrees that may be templates: with text, no paragraph of an article, and not around one."""
    found = set()
    for node in reversed(_walk(root)):
        node.whole = node.tag in WHOLE or any(type(p) is Element and p.whole for p in node.parts)
        parts = [p.strip() if type(p) is str else f"{p.tag}:{p.digest}" for p in node.parts
                 if (p.digest if type(p) is Element else p.strip())]
        if parts:
            value = xxhash.xxh64_intdigest("\x1f".join([node.tag, *parts])) >> 1 or 1
            node.digest = value
            if node.parent is not None and node.tag not in INLINE and not (node.whole or node.article and node.tag in PARAGRAPHS):
                found.add(value)
    return found


def identity(root: Element) -> int:
    """The same number for pages with the same articles, or without any, the same text; call ``subtrees`` first."""
    articles = [n.digest for n in _walk(root) if n.article and not n.parent.article and n.digest]
    return xxhash.xxh64_intdigest(repr(articles or root.digest)) >> 1


def main_text(root: Element, templates: frozenset[int]) -> str:
    """Text of the page without the given subtrees; call ``subtrees`` first, which hashes them."""
    nodes = _walk(root)
    only_article = any(n.article for n in nodes)
    texts, left = [], [root]
    while left:
        part = left.pop()
        if type(part) is str:
            texts.append(part)
        elif not (part.dropped or part.digest in templates and not (part.whole or part.article and part.tag in PARAGRAPHS)):
            gap = "" if part.tag in INLINE else " "
            inside = [p for p in part.parts if type(p) is Element or part.article or not only_article]
            left += [gap, *reversed(inside), gap]
    return " ".join("".join(texts).split())


def page_groups(url: Column, page: Column) -> Column:
    """The groups of pages that share templates: the host, its section (first folder) and its language; none without a host."""
    host = F.nullif(host_of(url), F.lit(""))
    section = F.nullif(F.regexp_extract(path_of(url), "^/[^/]+/", 0), F.lit(""))
    language = F.nullif(F.lower(F.regexp_extract(page, r"""(?i)<html\s[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)), F.lit(""))
    return F.array_compact(F.array(host, F.concat(host, section), F.concat(host, F.lit("?"), language)))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, rows = [], []
            for page in batch.column("html").to_pylist():
                root = parse(page or "")
                rows.append(sorted(subtrees(root)))
                pages.append(identity(root))
            yield pa.record_batch({"groups": batch.column("groups"), "page": pa.array(pages, pa.int64()), "subtrees": pa.array(rows, pa.list_(pa.int64()))})

    sited = pages.select("page_id", "url", page_groups(F.col("url"), F.col("html")).alias("groups"), "html")
    # the page itself counts as subtree 0, so that one count gives the pages of the group, too
    counts = (sited.where(F.size("groups") > 0).select("groups", "html").mapInArrow(hashed, "groups array<string>, page long, subtrees array<long>")
              .select(F.explode("groups").alias("group"), "page", "subtrees").groupBy("group", "page").agg(F.min("subtrees").alias("subtrees"))
              .select("group", F.explode(F.concat(F.array(F.lit(0).cast("long")), "subtrees")).alias("subtree"))
              .groupBy("group", "subtree").count().where(F.col("count") >= MIN_PAGES))
    counts = tables.written(counts, "subtrees")
    sizes = (counts.where("subtree = 0").select("group", F.col("count").alias("pages"))
             .where(~F.col("group").rlike("[/?]") | (F.col("pages") >= MIN_GROUP)))
    known = (counts.where("subtree <> 0").join(bounded_broadcast(sizes), "group")
             .where(F.col("count") >= MIN_SHARE * F.col("pages")).groupBy("group").agg(F.collect_set("subtree").alias("templates")))
    known = tables.written(known, "known")
    templates = (sited.select("groups").distinct().select("groups", F.explode("groups").alias("group")).join(bounded_broadcast(known), "group")
                 .groupBy("groups").agg(F.array_distinct(F.flatten(F.collect_list("templates"))).alias("templates")))
    templates = tables.written(templates, "templates")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, known in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist()):
                root = parse(page or "")
                if known:
                    subtrees(root)
                texts.append(main_text(root, frozenset(known or ())))
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    return sited.join(bounded_broadcast(templates), "groups", "left").select(
        F.col("page_id").cast("long"), "url", "html", "templates").mapInArrow(extracted, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    return extract_text(tables.read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
