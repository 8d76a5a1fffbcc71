"""Main text of web pages, without the template that the pages of a site share.

A page is read into text blocks. The subtree of every container, page furniture
included, is hashed, Spark counts on how many pages of a host each hash occurs,
and subtrees that recur on many pages are deleted. Containers that hold most of
a page's text are its content and stay. Furniture that differs from page to page
is known by its tag, role or class, and where a page marks its article, only
that counts.
"""

from __future__ import annotations

import hashlib
import html
import re
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)
                       |<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
                   re.I | re.S | re.X)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements that start a new text block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html head li main menu nav ol option p pre search section select
summary table tbody td tfoot th thead tr ul""".split())
# Elements that close an open one of the same group when they start.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Containers whose subtrees may belong to a site's template; paragraphs and headings are prose.
CONTAINERS = frozenset("""aside details dialog div dl fieldset figure footer form header menu nav ol search section table
ul""".split())

# Elements, roles, and class names or ids that mark page furniture.
FURNITURE_TAGS = frozenset("aside button dialog footer form head menu nav search select".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
                            "search".split())
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing
sidebar social sponsor sponsored subscribe toolbar widget""".split())

# Furniture that has no article of the page inside, whatever it holds.
NEVER_CONTENT = frozenset("aside dialog footer head menu nav search".split())


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        marks = FURNITURE_ROLES if name.lower() == "role" else FURNITURE_NAMES
        if not marks.isdisjoint(value.strip("\"'").lower().split()):
            return True
    return False


def read_page(page: str, wrappers: int = 0) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Text blocks of a page's content, and its containers as (subtree hash, first block, end block).

    Containers outside the content have no blocks; they only count as occurrences of their subtree.
    An element that looks like furniture but holds all text of the page is a wrapper: the page is
    then read again with one more of its outermost such elements taken as content.
    """
    blocks: list[str] = []
    in_main: list[bool] = []
    containers, trail, text = [], [], []
    size, passed = 0, 0  # of all text so far, and wrappers taken as content
    suspects, spans = {}, []  # where elements that may be wrappers began, by depth; where they began and ended
    # Open elements: tag, whether furniture, whether in an article, first block, start in the trail.
    opened = [("", False, False, 0, 0)]

    def end_block():
        nonlocal size
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            size += len(words) * (opened[-1][0] != "head")
            trail.append(words)
            if not opened[-1][1]:
                blocks.append(words)
                in_main.append(opened[-1][2])

    def close(n):
        while len(opened) > n:
            end_block()
            tag, furniture, _, first, start = opened.pop()
            if len(opened) in suspects:
                spans.append((suspects.pop(len(opened)), size))
            trail.append("/" + tag)
            if tag in CONTAINERS and (len(blocks) > first or furniture and len(trail) > start + 2):
                digest = hashlib.blake2b("\0".join(trail[start:]).encode("utf-8", "replace"), digest_size=8).digest()
                containers.append((int.from_bytes(digest, "little", signed=True), first, len(blocks)))

    at = 0
    for found in TOKEN.finditer(page):
        text.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif found[2]:
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == tag), 0)
            if depth:
                close(depth)
        else:
            if tag in BLOCKS:
                if opened[-1][0] == "p" or opened[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
                    close(len(opened) - 1)
                end_block()
            _, furniture, article, _, _ = opened[-1]
            hidden = furniture or is_furniture(tag, found[4], article)
            if hidden and tag in ("article", "main") and not article:
                # What holds the article is no furniture, whatever its name; comments after it may be articles too.
                outer = next((o[3] for o in opened if o[1]), len(blocks))
                hidden = any(o[0] in NEVER_CONTENT for o in opened) or tag == "article" and any(in_main[:outer])
            if hidden and not furniture and tag not in NEVER_CONTENT and passed < wrappers:
                hidden, passed = False, passed + 1
            if tag not in VOID and (tag in BLOCKS or hidden):
                if hidden and not furniture:
                    end_block()
                    if tag not in NEVER_CONTENT:
                        suspects[len(opened)] = size
                opened.append((tag, hidden, article or tag in ("article", "main"), len(blocks), len(trail)))
                trail.append(tag)
    text.append(page[at:])
    close(1)
    end_block()
    if size and not blocks and (0, size) in spans:
        return read_page(page, wrappers + 1)
    if any(in_main):
        place = [0]
        for kept in in_main:
            place.append(place[-1] + kept)
        containers = [(h, place[a], place[b]) for h, a, b in containers]
        blocks = [b for b, kept in zip(blocks, in_main) if kept]
    total = sum(map(len, blocks))
    return blocks, [c for c in containers if c[1] == c[2] or 2 * sum(map(len, blocks[c[1]:c[2]])) < total]


def host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def _read(batches):
    for part in slices(batches, "html"):
        pages = [read_page((p or b"").decode("utf-8", "replace")) for p in utf8(part, "html")]
        yield pa.RecordBatch.from_arrays(
            [part.column("page_id"), part.column("url"), part.column("page_key"),
             pa.array(map(host, part.column("url").to_pylist()), pa.string()),
             pa.array([p[0] for p in pages], pa.list_(pa.string())),
             pa.array([[dict(zip(("hash", "first", "end"), c)) for c in [(None, 0, 0), *p[1]]] for p in pages],
                      CONTAINER_LIST)],  # the one without a hash stands for the page, so pages are counted as well
            ["page_id", "url", "page_key", "host", "blocks", "containers"])


CONTAINER_LIST = pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))


def extract_text(pages: DataFrame, *, min_pages: int = 3, min_share: float = 0.1) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Gives ``page_id``, ``url`` and ``text``: the blocks in page order, joined by
    a blank line, with character references decoded and white space inside a
    block turned into single spaces. A container subtree is deleted if it occurs
    on ``min_share`` of the pages of a host; of a host with few pages, on ten or on
    half of them, and on ``min_pages`` at least. Null or empty pages, and pages
    without content, have an empty text; pages with a null or unreadable
    address count as one host; repeated rows stay; other columns are ignored.
    """
    key = F.struct(F.xxhash64("page_id", "url", "html").alias("a"), F.xxhash64("html", "url", F.lit(1)).alias("b"))
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", key.alias("page_key")).mapInArrow(
        _read, "page_id long, url string, page_key struct<a: long, b: long>, host string, blocks array<string>, "
               "containers array<struct<hash: long, first: int, end: int>>")
    # Pages without containers in their content are final as read; only the others meet the counts, so most text is
    # never shuffled.
    is_open = F.exists("containers", lambda c: c["first"] < c["end"])
    final = read.where(~is_open).select("page_id", "url", "blocks")
    open_pages = read.where(is_open)
    found = read.select("page_key", "host", F.explode("containers").alias("c")).select("page_key", "host", "c.*")
    counts = found.select("host", "hash", "page_key").distinct().groupBy("host", "hash").count().where(
        F.col("count") >= min_pages)
    host_pages = counts.where("hash is null").select("host", F.col("count").alias("pages"))
    template = counts.where("hash is not null").join(host_pages, "host").where(
        F.col("count") >= F.greatest(F.least(F.lit(10.0), F.col("pages") / 2), min_share * F.col("pages"))).select("host", "hash")
    deleted = found.where("first < end").join(template, ["host", "hash"]).groupBy("page_key").agg(
        F.collect_set(F.struct("first", "end")).alias("deleted"))
    kept = F.filter("blocks", lambda _, i: ~F.exists(
        F.coalesce("deleted", F.array()), lambda d: (d["first"] <= i) & (i < d["end"])))
    cleaned = open_pages.join(deleted, "page_key", "left").select("page_id", "url", kept.alias("blocks"))
    return final.unionByName(cleaned).select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))
