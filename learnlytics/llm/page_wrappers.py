"""Main text of web pages, through wrappers inferred per host.

Pages of one host come from a few templates. A *wrapper* is the union-free expression that describes
them: aligning the pages' streams of tags, elements that only some pages have become optional, runs of
the same element become one repeated group, and text that differs becomes a slot. The wrapper shows
where a host keeps its articles: the region that an article element marks, or else the smallest one
that holds all running text outside links and asides. Each page's text is then read from that region.

Wrappers merge in any order, so every page takes part: tasks merge the pages they read, then the
partial wrappers meet per host in two steps. A wrapper's size follows the template, not the pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.common import map_rows
from learnlytics.llm.url_filter import host_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that are part of the running text around them.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track".split())
#: Elements that end where another of the kind, or their parent, ends or goes on.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words in their class, id or role, that hold no article text.
ASIDE_TAGS = set("head nav header footer aside form button select dialog menu".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer login masthead menu "
    "modal nav navbar navigation newsletter notice popup promo related reply share sharing sidebar social sponsor sponsored subscribe".split()
)
ARTICLE_TAGS = {"article", "main"}
ARTICLE_WORDS = {"article", "articlebody", "main", "post"}
#: Nodes of the wrappers that a task holds before it hands them on.
HELD_NODES = 200_000


def _names(key: str) -> set[str]:
    return set(re.split(r"[^a-z]+", key.partition(".")[2]))


def _aside(key: str, inside: bool) -> bool:
    """Whether an element holds something else than the article; an article may have a header."""
    tag = key.partition(".")[0]
    return (tag in ASIDE_TAGS and not (inside and tag == "header")) or bool(_names(key) & ASIDE_WORDS)


def _article(key: str) -> bool:
    return key.partition(".")[0] in ARTICLE_TAGS or bool(_names(key) & ARTICLE_WORDS)


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The page's text in blocks: the elements around each, the text, and its characters in links.
    An element is named by its tag, class, id and role; digits in names don't tell elements apart."""
    path: list[str] = []
    tags: list[str] = []
    text: list[str] = []
    links = linked = at = 0

    def block() -> Iterator[tuple[tuple[str, ...], str, int]]:
        nonlocal linked
        found = " ".join(unescape("".join(text)).split())
        if found:
            yield tuple(path), found, min(linked, len(found))
        text.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            text.append(html[at : token.start()])
            linked += (token.start() - at) * bool(links)
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag == "br":
            text.append(" ")
        elif tag in INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if tag == "a" else links
        elif tag in EMPTY:
            if tag == "hr":
                yield from block()
        elif token[2]:
            yield from block()
            if tag in tags:
                keep = len(tags) - 1 - tags[::-1].index(tag)
                del tags[keep:], path[keep:]
        else:
            yield from block()
            links = 0
            while tags and (tags[-1] == "p" or tags[-1] in CLOSES.get(tag, ())):
                tags.pop(), path.pop()
            tags.append(tag)
            names = " ".join(a or b or c for a, b, c in NAMED.findall(token[4])) if token[4] else ""
            path.append(f"{tag}.{re.sub('[0-9]+', '0', names.lower())}" if names else tag)
    text.append(html[at:])
    yield from block()


def _node() -> dict:
    """Pages with the element, whether it repeats, characters of text and in links, its constant text
    (null: a slot), and its children in order."""
    return {"pages": 1, "more": False, "chars": 0, "links": 0, "text": None, "in": {}}


def page_wrapper(html: str) -> dict:
    """The wrapper of a single page."""
    root, last = _node(), ()
    for path, text, links in blocks(html):
        node = root
        for depth, key in enumerate(path):
            known = node["in"].get(key)
            if known is None:
                known = node["in"][key] = _node()
            elif depth == len(path) - 1 or path[: depth + 1] != last[: depth + 1]:
                known["more"] = True
            node = known
        node["text"] = text[:80] if not node["chars"] else None
        node["chars"] += len(text)
        node["links"] += links
        last = path
    return root


def merge(one: dict, other: dict) -> dict:
    """Align two wrappers: what both have merges, what one has becomes optional."""
    one["pages"] += other["pages"]
    one["more"] |= other["more"]
    one["chars"] += other["chars"]
    one["links"] += other["links"]
    if one["text"] != other["text"]:
        one["text"] = None
    for key, node in other["in"].items():
        one["in"][key] = merge(one["in"][key], node) if key in one["in"] else node
    return one


def expression(node: dict, pages: int | None = None) -> str:
    """A wrapper in the notation of regular expressions: ? optional, + repeated, # a text slot."""
    pages = pages or node["pages"]
    out = (node["text"] or "#") if node["chars"] else ""
    for key, child in node["in"].items():
        inner = f"<{key}>{expression(child, pages)}</{key.partition('.')[0]}>"
        sign = {(True, True): "*", (True, False): "?", (False, True): "+"}.get((child["pages"] < pages, child["more"]), "")
        out += f"({inner}){sign}" if sign else inner
    return out


def article_region(wrapper: dict) -> list[str]:
    """The path of the region that holds the articles: the marked element with most text, or else the
    deepest one outside which there are only links and asides."""

    def words(node: dict, inside: bool = False) -> int:
        own = max(0, node["chars"] - 2 * node["links"])
        return own + sum(words(child, inside) for key, child in node["in"].items() if not _aside(key, inside))

    marked: list[tuple[int, list[str]]] = []

    def search(node: dict, path: list[str]) -> None:
        for key, child in node["in"].items():
            if _aside(key, False):
                continue
            if _article(key) and words(child, True):
                marked.append((words(child, True), [*path, key]))
            else:
                search(child, [*path, key])

    search(wrapper, [])
    if marked:
        return max(marked)[1]
    path, node = [], wrapper
    while True:
        inner = [(words(child), key) for key, child in node["in"].items() if not _aside(key, False) and child["in"]]
        if not inner or max(inner)[0] < words(node):
            return path
        path.append(max(inner)[1])
        node = node["in"][path[-1]]


def read_region(html: str, region: list[str] | None) -> str:
    """The page's text in the region, a line per block; asides inside it are left out. A page that has
    nothing there follows another template and is read by its own wrapper."""

    def read(region: tuple[str, ...]) -> list[str]:
        size, inside = len(region), any(map(_article, region))
        return [text for path, text, _ in found if path[:size] == region and not any(_aside(key, inside or any(map(_article, path[:i]))) for i, key in enumerate(path[size:], size))]

    found = list(blocks(html))
    lines = read(tuple(region)) if region is not None else []
    return "\n".join(lines or read(tuple(article_region(page_wrapper(html)))))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """`host, wrapper` (as JSON) from every page (url, html); pages without a host share one."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict] = {}
        nodes, part = 0, TaskContext.get().partitionId()

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held)), pa.array([part // 64] * len(held), pa.int32()), pa.array(list(map(json.dumps, held.values())))], ["host", "part", "wrapper"])

        for batch in batches:
            for host, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                wrapper = page_wrapper(html or "")
                if host in held:
                    merge(held[host], wrapper)
                else:
                    held[host] = wrapper
                    nodes += 20
            if nodes > HELD_NODES:
                yield done()
                held, nodes = {}, 0
        if held:
            yield done()

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(json.loads, rows["wrapper"])
        for other in others:
            merge(first, other)
        return rows.head(1).assign(wrapper=json.dumps(first))

    schema = "host string, part int, wrapper string"
    parts = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(partial, schema)
    return parts.groupBy("host", "part").applyInPandas(together, schema).groupBy("host").applyInPandas(together, schema).select("host", "wrapper")


def extract_text(pages: DataFrame) -> DataFrame:
    """`page_id, url, text, n_chars` for each row of `pages` (page_id, url, html): the main text, one
    line per block, empty when there is none. A null html is empty."""

    def regions(hosts: list, wrappers: list) -> Iterator[tuple]:
        for host, wrapper in zip(hosts, wrappers, strict=True):
            yield host, article_region(json.loads(wrapper))

    def read(ids: list, urls: list, pages: list, regions: list) -> Iterator[tuple]:
        for page_id, url, html, region in zip(ids, urls, pages, regions, strict=True):
            text = read_region(html or "", region)
            yield page_id, url, text, len(text)

    found = map_rows(host_wrappers(pages), regions, "host string, region array<string>")
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(found, "host", "left")
    return map_rows(rows.select("page_id", "url", "html", "region"), read, "page_id bigint, url string, text string, n_chars bigint")
