"""Main text of web pages, with wrappers induced from pages of the same host.

Every page is parsed to a tree. The trees of a host are matched from the top
down: two elements are in the same place if their tags and class words agree
and their parents are in the same place. Neighbours with the same signature,
such as paragraphs, share a place. For each place the pages that show a text
there are counted, over the whole host and over its pages of one layout (the
same upper tree). A text that most of the pages with the place show is
template; what varies is content. The counts are exact, whatever the number of
pages, places and layouts and however the pages are spread over tasks.

Where most pages of a host or layout have the same main text, they are copies
of one page rather than of a template, and their constant texts stay.

Elements that seldom hold an article's text are left out as well: menus, page
headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments, by element, role or class name, however long they are. A form or a name
does not count if the element holds an article, or if the page has no other text
than in such elements and this one holds most of it. If the page marks its article
or main part, only that is read.

Character references are decoded, white space within a block becomes one space,
and blocks are joined by an empty line. Null and empty pages have an empty text.
Hosts with few pages have no template. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millgain.llm.urlrules import host_and_path
from millgain.sources.store import materialize

#: Pages that a host needs for a template, and the share of them that must show a text in the same place.
LEAST_PAGES, CONSTANT = 8, 0.8
#: Levels of the tree that tell a host's layouts apart.
UPPER = 2
#: Place that stands for a page's main text as a whole.
MAIN = 0
#: Rows that a task gathers before it passes them on.
MOST_ROWS = 100_000

#: A comment, a declaration, or the start of a tag with its name.
_OPENING = re.compile(r"<(?:(!--)|([!?])|(/?)([a-z][^\s/>]*))", re.I)
#: The rest of a tag; a quoted value may hold the character that ends one.
_REST = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
#: Elements whose content is no markup, with the tag that ends each.
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style noscript template iframe textarea title svg".split()}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: A value without quotes at the end, to which a final slash belongs.
_BARE = re.compile(r"""=[^\s"']*$""")
_WORDS = re.compile("[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
#: Elements that close an open one of the given kinds when they start.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
NOT_CONTENT = frozenset("aside button dialog footer head menu nav object select".split())
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


class Node:
    """An element: tag, words of its class, id and role, and child elements and texts in order.

    ``place`` is a hash of the signatures from the root down, ``text`` one of all text below (0 if there is none).
    """

    __slots__ = ("tag", "names", "parts", "depth", "place", "text", "constant", "varying", "has_main", "plain", "beside")

    def __init__(self, tag: str, names: tuple[str, ...] = (), parent: Node | None = None):
        self.tag, self.names, self.parts, self.text = tag, names, [], 0
        self.depth = parent.depth + 1 if parent else 0
        self.place = _place(parent.place if parent else 1, tag, names)
        self.constant, self.varying, self.has_main = False, 0, False
        self.plain = self.beside = 0


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


@lru_cache(maxsize=100_000)
def _place(parent: int, tag: str, names: tuple[str, ...]) -> int:
    return _hash(".".join((str(parent), tag, *names)))


def tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is an end tag, name and attributes of every tag; comments and scripts have no name.

    Every character is looked at a few times at most, in broken pages too: the first tag with an unclosed quote ends
    the reading of quotes.
    """
    at, quotes = 0, True
    while found := _OPENING.search(html, at):
        start, at = found.span()
        if found[1]:
            end = html.find("-->", at)
            at = len(html) if end < 0 else end + 3
            yield start, at, False, "", ""
            continue
        rest = _REST.match(html, at) if quotes and not found[2] else None
        quotes = quotes and (rest is not None or found[2] is not None)
        end = rest.end() if rest else html.find(">", at) + 1
        if not end:
            return
        tag, attributes, at = (found[4] or "").lower(), html[at: end - 1], end
        if tag in _RAW and not found[3]:
            closing = _RAW[tag].search(html, at)
            tag, at = "", closing.end() if closing else len(html)
        yield start, at, bool(found[3]), tag, attributes


def parse(html: str) -> list[Node]:
    """The page's elements, parents first; unclosed and misplaced tags are taken as browsers do, in the main."""
    root = Node("html")
    nodes, path, at = [root], [root], 0
    opened: Counter = Counter()

    def close(i: int) -> None:
        opened.subtract([node.tag for node in path[i:]])
        del path[i:]

    for start, end, closing, tag, attributes in tags(html):
        if start > at:
            path[-1].parts.append(html[at:start])
        at = end
        if not tag or tag in ("html", "body"):
            continue
        if closing:
            if opened[tag] > 0:
                close(next(i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag))
            continue
        if tag not in INLINE:
            # A block ends an open paragraph, with any inline elements still open in it.
            kinds = CLOSES.get(tag, {"p"})
            i = len(path) - 1 if any(opened[kind] > 0 for kind in kinds) else 0
            while i > 0 and (path[i].tag in INLINE or path[i].tag in kinds):
                if path[i].tag in kinds:
                    close(i)
                i -= 1
        names = tuple(sorted({w for m in _NAMES.finditer(attributes) for w in _WORDS.findall(
            (m[2] or m[3] or m[4] or "").lower())})) if len(attributes) > 5 and tag != "a" else ()
        node = Node(tag, names, path[-1])
        nodes.append(node)
        path[-1].parts.append(node)
        if tag not in VOID and not (attributes.endswith("/") and not _BARE.search(attributes)):
            path.append(node)
            opened[tag] += 1
    if at < len(html):
        path[-1].parts.append(html[at:])
    for node in reversed(nodes):
        texts = [p if isinstance(p, str) else str(p.text) for p in node.parts if (p.strip() if isinstance(p, str) else p.text)]
        node.text = _hash("<".join(texts)) if texts else 0
    return nodes


def layout(nodes: list[Node]) -> int:
    """Hash of the places in the upper tree."""
    return _hash(" ".join(map(str, sorted({n.place for n in nodes if n.depth <= UPPER and n.tag not in INLINE}))))


def _is_main(node: Node) -> bool:
    return (node.tag in ("article", "main") or node.tag == "div" and "main" in node.names) and not (
        {"comment", "comments"} & set(node.names))


def _named(node: Node) -> bool:
    """Whether the element is a form or has a name of something beside the article, and holds no article."""
    return not node.has_main and (node.tag == "form" or node.tag not in ("article", "main") and
                                  not NOT_CONTENT_NAMES.isdisjoint(node.names))


def weigh(nodes: list[Node], constant: set[int]) -> None:
    """Mark the elements whose text is template, and sum up what varies below and beside each element.

    ``plain`` is the varying text below an element but for named elements in it; ``beside`` is the same for the rest
    of the page.
    """
    for node in reversed(nodes):
        node.constant = node.depth > 0 and node.tag not in INLINE and node.place ^ node.text in constant
        node.varying, node.plain, node.has_main = 0, 0, _is_main(node)
        for part in node.parts:
            if isinstance(part, str):
                node.varying += len(part.strip())
                node.plain += len(part.strip())
            elif not part.constant and part.tag not in NOT_CONTENT:
                node.varying += part.varying
                node.plain += 0 if _named(part) else part.plain
                node.has_main |= part.has_main
    nodes[0].beside = 0
    for node in nodes:
        for part in node.parts:
            if not isinstance(part, str):
                counted = not part.constant and part.tag not in NOT_CONTENT and not _named(part)
                part.beside = node.beside + node.plain - (part.plain if counted else 0)


def skipped(node: Node, page: Node, in_article: bool = False) -> bool:
    if node.constant or node.tag in NOT_CONTENT or node.tag == "header" and not in_article:
        return True
    return _named(node) and (node.beside > 0 or 2 * node.varying <= page.varying)


def main_parts(page: Node) -> list[Node]:
    """The elements marked as article or main part, or the whole page if there are none."""
    found, todo = [], [page]
    while todo:
        node = todo.pop()
        if _is_main(node):
            found.append(node)
        elif node.tag not in ("article", "main"):
            todo.extend(p for p in reversed(node.parts) if not isinstance(p, str) and not skipped(p, page))
    return found or [page]


def main_text(page: Node) -> str:
    """The blocks of the article, or of the whole page if it marks none."""
    blocks, line = [], []

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            blocks.append(text)
        line.clear()

    for top in main_parts(page):
        todo = [None, *reversed(top.parts)]
        while todo:
            part = todo.pop()
            if part is None:
                end_block()
            elif isinstance(part, str):
                line.append(part)
            elif part.tag == "br":
                line.append(" ")
            elif skipped(part, page, top is not page):
                end_block() if part.tag not in INLINE else line.append(" ")
            else:
                if part.tag not in INLINE:
                    end_block()
                    todo.append(None)
                todo.extend(reversed(part.parts))
    return "\n\n".join(blocks)


def _shown_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page, each place once without a text and once with each text that it shows."""
    for batch in batches:
        hosts = batch.column("host")
        pages, layouts, places, texts = [], [], [], []

        def rows() -> pa.RecordBatch:
            sizes = [len(p) for p in places]
            return pa.RecordBatch.from_pydict({
                "host": hosts.take(pa.array(np.repeat(pages, sizes), pa.int64())),
                "layout": pa.array(np.repeat(np.array(layouts, np.int64), sizes)),
                "place": pa.array([p for some in places for p in some], pa.int64()),
                "text": pa.array([t for some in texts for t in some], pa.int64())})

        gathered = 0
        for number, html in enumerate(batch.column("html").to_pylist()):
            nodes = parse(html)
            weigh(nodes, set())
            blocks = [n for n in nodes if n.tag not in INLINE and n.tag not in VOID]
            shown = {(n.place, n.place ^ n.text) for n in blocks if n.text} | {(n.place, None) for n in blocks}
            shown |= {(MAIN, None), (MAIN, _hash(" ".join(str(n.text) for n in main_parts(nodes[0]))))}
            pages.append(number)
            layouts.append(layout(nodes))
            places.append([place for place, _ in shown])
            texts.append([text for _, text in shown])
            gathered += len(shown)
            if gathered >= MOST_ROWS:
                yield rows()
                gathered = 0
                for held in (pages, layouts, places, texts):
                    held.clear()
        if pages:
            yield rows()


def _constant(counts: DataFrame, *group: str) -> DataFrame:
    """The texts that most pages of a group show in a place; none for groups of copies."""
    pages = counts.filter("text is null").select(*group, "place", F.col("n").alias("pages")).filter(F.col("pages") >= LEAST_PAGES)
    found = (counts.filter("text is not null").filter(F.col("n") >= CONSTANT * LEAST_PAGES).join(pages, [*group, "place"])
             .filter(F.col("n") >= CONSTANT * F.col("pages")).select(*group, "place", "text"))
    return found.join(found.filter(F.col("place") == MAIN).select(*group), [*group], "left_anti")


def wrappers(pages: DataFrame) -> DataFrame:
    """Per host and layout, the constant texts of its places."""
    shown = pages.filter("host is not null and html != ''").select("host", "html").mapInArrow(
        _shown_texts, "host string, layout long, place long, text long")
    # Written, as it is read several times and the pages should be parsed once.
    counts = materialize(shown.groupBy("host", "layout", "place", "text").agg(F.count("*").alias("n")), "page-places")
    of_host = _constant(counts.groupBy("host", "place", "text").agg(F.sum("n").alias("n")), "host")
    found = counts.join(of_host, ["host", "place", "text"]).select("host", "layout", "text").union(
        _constant(counts, "host", "layout").select("host", "layout", "text"))
    return found.groupBy("host", "layout").agg(F.collect_set("text").alias("constant"))


def _layouts(pages: pa.Array) -> pa.Array:
    return pa.array([layout(parse(html)) for html in pages.to_pylist()], pa.int64())


def _extract(pages: pa.Array, constant: pa.Array) -> pa.Array:
    out = []
    for html, texts in zip(pages.to_pylist(), constant):
        nodes = parse(html)
        weigh(nodes, set(texts.as_py() or ()))
        out.append(main_text(nodes[0]))
    return pa.array(out, pa.string())


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` as struct ``row``, with the main text in ``text``."""
    host, _ = host_and_path(pages[url_col])
    packed = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"), host.alias("host"),
                          F.coalesce(pages[html_col], F.lit("")).alias("html"))
    # Written first, so that Spark knows their size and leaves the pages where they are while it is small.
    found = materialize(wrappers(packed), "wrappers")
    layouts, extract = F.arrow_udf(_layouts, T.LongType()), F.arrow_udf(_extract, T.StringType())
    return (packed.withColumn("layout", layouts("html")).join(found, ["host", "layout"], "left")
            .select("row", extract("html", "constant").alias("text")))
