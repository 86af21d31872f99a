"""Main text of web pages by minimum-cut labelling.

A page's text falls into blocks.  A linear classifier rates each block by the
elements it stands in, its length and its links; the rating becomes the block's
capacity to the content or the boilerplate terminal.  Neighbouring blocks, and
blocks near each other in the element tree, are joined by smoothness edges.
The minimum cut keeps blocks together that belong together.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.tables import pieces, read

#: Elements whose content is no text of the page: those that hold no tags and go on to their end tag, and ordinary ones.
RAW = ("script", "style", "title", "textarea", "iframe")
LEFT_OUT = {"noscript", "template", "select", "option", "button", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Classifier weights of the elements around a block, and of the words in their class and id.
ELEMENTS = {"article": 4.0, "main": 4.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "menu": -9.0, "dialog": -9.0, "form": -5.0}
GOOD_WORDS = {"article", "content", "entry", "main", "post", "story", "text"}
BAD_WORDS = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
             "cookie", "cookies", "copyright", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
             "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "recommended", "related", "replies",
             "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: A name with one of these tells what a page has or lacks, as in "has-sidebar", not what the element is.
STATE_WORDS = {"closed", "disabled", "enabled", "free", "has", "layout", "no", "not", "open", "with", "without"}
GOOD_WORD, BAD_WORD, LENGTH, SHORT, LINKS = 2.0, -9.0, 0.45, -0.5, -4.0
ADJACENT, NEAR = 0.4, 1.2
#: Share of a page from which a form counts as its frame.
WRAPPER = 0.6

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_RAW_END = {name: re.compile(f"</{name}\\s*>", re.I) for name in RAW}


@dataclass
class Block:
    text: str
    rating: float
    parent: int
    depth: int


def _weight(name: str, attributes: str, inside: float) -> float:
    """What an element adds to the rating of the blocks in it."""
    weight = ELEMENTS.get(name, 0.0)
    if name == "header" and inside <= 0:
        weight = -9.0
    if attributes and name not in ("html", "body"):
        if _HIDDEN.search(attributes):
            return -9.0
        names = [set(re.split(r"[^a-z0-9]+", name)) for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()]
        if any(words & BAD_WORDS and not words & STATE_WORDS for words in names):
            weight += BAD_WORD
        elif any(words & GOOD_WORDS for words in names):
            weight += GOOD_WORD
    return weight


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is an end tag, name and attributes of each tag; no name for what holds neither text nor tags."""
    at, drawing = 0, False
    while tag := _TAG.search(page, at):
        start, at = tag.span()
        ending, name = bool(tag[1]), (tag[2] or "").lower()
        if name == "svg" or drawing:
            # Only drawings have elements that end in their start tag.
            empty = bool(name) and not ending and tag[3].endswith("/")
            if name == "svg" and not empty:
                drawing = not ending
            name = "" if empty else name
        if not ending and name in _RAW_END:
            end = _RAW_END[name].search(page, at)
            at, name = end.end() if end else len(page), ""
        yield start, at, ending, name, tag[3] or ""


def _ended(tags: list[tuple[int, int, bool, str, str]]) -> set[int]:
    """Where the left-out elements start that have an end tag of their own."""
    ended, opened = set(), {name: [] for name in LEFT_OUT}
    for start, _, ending, name, _ in tags:
        if name in LEFT_OUT:
            if not ending:
                opened[name].append(start)
            elif opened[name]:
                ended.add(opened[name].pop())
    return ended


def _wrappers(tags: list[tuple[int, int, bool, str, str]], size: int) -> set[int]:
    """Where forms start that hold most of a page: some sites put whole pages into one."""
    opened, found = [], set()
    for start, end, ending, name, _ in tags:
        if name == "form" and not ending:
            opened.append(start)
        elif name == "form" and opened and end - opened[-1] > WRAPPER * size:
            found.add(opened.pop())
        elif name == "form" and opened:
            opened.pop()
    return found


def blocks(page: str) -> list[Block]:
    """The rated text blocks of a page, in order; markup errors are tolerated."""
    found: list[Block] = []
    stack = [("", 0.0, False, 0, False)]  # element, rating of its surroundings, in a link, number, left out
    parts: list[str] = []
    linked = number = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            holder = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE)
            rating = stack[holder][1] + SHORT + LENGTH * math.log2(1 + words) + LINKS * min(1.0, linked / len(text))
            found.append(Block(text, rating, stack[holder][3], holder))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][4]:
            parts.append(text)
            linked += len(text) * stack[-1][2]

    at = loose = 0  # loose: the place in the stack of a left-out element without end tag
    tags = list(_tags(page))
    ended, wrappers = _ended(tags), _wrappers(tags, len(page))
    for start, end, ending, name, attributes in tags:
        add(page[at:start])
        at = end
        if not name:
            continue
        flows = name in INLINE or name in LEFT_OUT
        if loose >= len(stack):
            loose = 0
        if loose and (not flows or name == stack[loose][0]):
            # It holds no more than the text up to the next block.
            del stack[loose:]
            loose = 0
        hidden = stack[-1][4]
        if not flows and not hidden:
            close()
        if ending:
            # Only look up as far as the nearest element that an end tag can't cross.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
                if name in INLINE and stack[i][0] not in INLINE and i != loose:
                    break
            if hidden and not flows and not stack[-1][4]:
                close()
        elif name not in VOID:
            if name in ("p", "li") or not flows and stack[-1][0] in INLINE:
                # A new paragraph ends an open one together with what was left open in it.
                i = len(stack) - 1
                while i and stack[i][0] in INLINE:
                    i -= 1
                if i and stack[i][0] == "p" or i and name == "li" == stack[i][0]:
                    del stack[i:]
            number += 1
            rating = stack[-1][1]
            if name in LEFT_OUT and start not in ended:
                loose = loose or len(stack)
            stack.append((name, rating + _weight("div" if start in wrappers else name, attributes, rating), name == "a" or stack[-1][2], number,
                          name in LEFT_OUT or stack[-1][4]))
    add(page[at:])
    close()
    return found


def minimum_cut(ratings: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Label nodes true or false at least cost: a node pays its rating's size against its sign, an edge its weight if cut."""
    near: list[dict[int, float]] = [{} for _ in ratings]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    rest, label = list(ratings), [None] * len(ratings)
    # A node that outweighs all its edges keeps its own side; its neighbours then feel it as part of their rating.
    waiting = deque(range(len(ratings)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(rest[i]) >= sum(near[i].values()):
            label[i] = rest[i] > 0
            for j, weight in near[i].items():
                rest[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    # The others: send flow from positive to negative nodes along shortest paths until none is left.
    flow = [dict(x) for x in near]
    sources = deque(i for i in range(len(rest)) if label[i] is None and rest[i] > 0)
    while sources:
        start = sources[0]
        before, queue, end = {start: start}, deque([start]), None
        while queue and end is None:
            i = queue.popleft()
            for j, room in flow[i].items():
                if room > 1e-9 and j not in before:
                    before[j] = i
                    if rest[j] < -1e-9:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            for i in before:  # all that is still reachable lies on the content side
                label[i] = True
            sources.popleft()
            continue
        path = [end]
        while path[-1] != start:
            path.append(before[path[-1]])
        path.reverse()
        sent = min(rest[start], -rest[end], *(flow[a][b] for a, b in zip(path, path[1:])))
        for a, b in zip(path, path[1:]):
            flow[a][b] -= sent
            flow[b][a] += sent
        rest[start] -= sent
        rest[end] += sent
        if rest[start] <= 1e-9:
            sources.popleft()
    return [bool(x) for x in label]


def main_text(page: str | None) -> str:
    """The page's content blocks in order, joined by single spaces; empty if there are none."""
    found = blocks(page or "")
    edges: dict[tuple[int, int], float] = {}
    last_in: dict[int, int] = {}
    for i, block in enumerate(found):
        if i:
            before = found[i - 1]
            apart = 0 if before.parent == block.parent else 1 + abs(before.depth - block.depth)
            edges[i - 1, i] = ADJACENT + NEAR / (1 + apart)
        if last_in.get(block.parent, i - 1) < i - 1:
            edges[last_in[block.parent], i] = NEAR
        last_in[block.parent] = i
    keep = minimum_cut([block.rating for block in found], edges)
    return " ".join(block.text for block, kept in zip(found, keep) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every whole page.

    ``pages`` needs ``page_id, url, html``; other columns are ignored.  A null
    or empty page, and one of boilerplate alone, gives an empty text.  Returns
    ``page_id, url, text``.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = pa.array(map(main_text, batch.column("html").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
