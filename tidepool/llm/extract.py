"""Main text of web pages, found as a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A classifier gives each block its cost of being called content
or boilerplate, from where it stands in the page, its links and its length. These costs are the
capacities to the two terminals of a graph. Edges between neighbouring blocks, stronger the closer
they are in the element tree, make it costly to part them. The minimum cut, found as a maximum flow,
is the cheapest labelling as a whole: a short line among paragraphs stays with them.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidepool.sources.tables import read_input

# Elements whose text is never shown, or isn't text.
HIDDEN = frozenset("script style noscript template head title svg math canvas iframe object audio video select textarea".split())
# Elements that end when the text of the page says so, whatever stands in them.
RAW = frozenset("script style textarea title iframe noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
# Elements that an opening tag of the same group ends, as authors leave out their end tags.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
# What elements and the words of their class, id and role say about the blocks inside, as the
# difference of the costs: below 0 speaks for boilerplate.
TAG_COST = {"nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0, "button": -12.0,
            "header": -5.0, "article": 4.0, "main": 3.0}
NAME_COST = {
    -12.0: frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
                     "notice notices alert comment comments disqus reply replies respond sidebar nav navbar navigation menu breadcrumb "
                     "breadcrumbs footer share sharing social newsletter subscribe subscription signup login popup modal related "
                     "recommended widget pagination pager toolbar masthead contentinfo complementary search hidden".split()),
    3.0: frozenset("article content post entry story body text main".split()),
}
# With one of these, a name tells of the layout around a block and not what it is, as no-sidebar does.
LAYOUT_WORDS = frozenset("no not with without has free layout enabled disabled".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDES = re.compile(r"""\s(?:hidden(?=[\s=/>]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_PARTS = re.compile(r"""<!--.*?(?:-->|\Z)|<![^>]*>?|<\?[^>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)(?:>|(?=<)|\Z)""", re.S)
_WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_LINK_COST, _PER_WORD, _MOST_FOR_WORDS, _BASE = -4.0, 0.05, 2.0, -0.5
_NEAR, _PER_STEP = 2.0, 0.5
# Elements around a block that count for its distance to others.
_DEPTH = 24


def name_cost(attributes: str) -> float:
    """What the names in the attributes of an element say about the blocks inside."""
    words: set[str] = set()
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            parts = {word.lower() for word in _WORD.findall(name)}
            words |= set() if parts & LAYOUT_WORDS else parts
    return sum(cost for cost, names in NAME_COST.items() if words & names)


@dataclass
class Block:
    """Text between two block-level tags, its letters inside links, the elements right around it from
    the outermost in, and what all elements around it say in sum."""

    text: str
    linked: int
    path: tuple[int, ...]
    stands: float


def blocks_of(page: str) -> list[Block]:
    """Visible text blocks of a page in order. Markup that is broken or cut off never fails."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, float, bool]] = [("", 0, 0.0, False)]  # tag, number, cost, hidden
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, number, at = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            inside = tuple(e[1] for e in stack[-_DEPTH:] if e[0] not in INLINE)
            blocks.append(Block(text, min(linked, len(text)), inside, stack[-1][2]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][3]:
            parts.append(text)
            if in_link:
                linked += len(text.strip())

    while at < len(page):
        if (tag := _PARTS.search(page, at)) is None:
            rest = page[at:]
            add(re.sub(r"<[/a-zA-Z!][^<]*\Z", "", rest))  # a tag that the end of the page cuts off
            break
        add(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close_block()
        if tag[1]:
            if name == "a":
                in_link = 0
            if opened[name]:
                while (ended := stack.pop()[0]) != name:
                    opened[ended] -= 1
                opened[name] -= 1
            continue
        if name in VOID:
            continue
        closed = CLOSED_BY.get(name, {"p"} if name in ENDS_PARAGRAPH else ())
        if closed:
            # looks no further than the element that holds the list, table or paragraph
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in closed:
                    opened.subtract(e[0] for e in stack[depth:])
                    del stack[depth:]
                    break
                if stack[depth][0] not in INLINE:
                    break
        attributes = tag[3]
        # what wrappers are called says nothing about the main part of a page
        cost = (0.0 if name == "main" else stack[-1][2]) + TAG_COST.get(name, 0.0)
        if attributes and name not in ("html", "body"):
            cost += name_cost(attributes)
        number += 1
        hidden = stack[-1][3] or name in HIDDEN or bool(attributes and _HIDES.search(attributes))
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if not attributes.endswith("/") or name not in ("svg", "math", "path"):
            stack.append((name, number, cost, hidden))
            opened[name] += 1
        if name == "a":
            in_link = 1
    close_block()
    return blocks


def content_cost(block: Block) -> float:
    """What calling the block boilerplate costs more than calling it content."""
    words = min(_MOST_FOR_WORDS, _PER_WORD * (block.text.count(" ") + 1))
    return _BASE + block.stands + words + _LINK_COST * block.linked / len(block.text)


def closeness(a: Block, b: Block) -> float:
    """Cost of parting two neighbours: less for each step between them in the element tree."""
    shared = set(a.path) & set(b.path)
    steps = len(a.path) + len(b.path)
    if shared:
        steps -= a.path.index(max(shared)) + b.path.index(max(shared)) + 2
    return _NEAR / (1 + _PER_STEP * steps)


def min_cut(terminal: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    ``terminal`` has each node's capacity from the source, or below 0 to the sink. Flow is pushed
    along shortest paths from nodes that still have some to nodes that take some, until none is
    left. Nodes that a tie leaves open go to the sink's side.
    """
    near: list[list[int]] = [[] for _ in terminal]
    to, room = [], []
    for a, b, capacity in edges:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    spare = list(terminal)
    # Nodes from which no path leads to the sink any more; none ever will again.
    stuck = [False] * len(spare)
    for start in range(len(spare)):
        while spare[start] > 1e-9 and not stuck[start]:
            came, queue, end = {start: -1}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for edge in near[node]:
                    if room[edge] > 1e-9 and to[edge] not in came and not stuck[to[edge]]:
                        came[to[edge]] = edge
                        if spare[to[edge]] < -1e-9:
                            end = to[edge]
                            break
                        queue.append(to[edge])
            if end < 0:
                for node in came:
                    stuck[node] = True
                break
            path, node = [], end
            while came[node] >= 0:
                path.append(came[node])
                node = to[came[node] ^ 1]
            flow = min(spare[start], -spare[end], *(room[e] for e in path))
            for edge in path:
                room[edge] -= flow
                room[edge ^ 1] += flow
            spare[start] -= flow
            spare[end] += flow
    side = [s > 1e-9 for s in spare]
    queue = deque(i for i, s in enumerate(side) if s)
    while queue:
        for edge in near[queue.popleft()]:
            if room[edge] > 1e-9 and not side[to[edge]]:
                side[to[edge]] = True
                queue.append(to[edge])
    return side


def main_text(page: str | None) -> str:
    """The article of a page: its content blocks in order, joined by one space."""
    blocks = blocks_of(page or "")
    costs = [content_cost(b) for b in blocks]
    edges = [(i, i + 1, closeness(a, b)) for i, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    # siblings that something else parts, such as an advert between two paragraphs
    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        if last.get(block.path[:-1], i - 1) < i - 1:
            j = last[block.path[:-1]]
            edges.append((j, i, closeness(blocks[j], block) / 2))
        last[block.path[:-1]] = i
    return " ".join(b.text for b, content in zip(blocks, min_cut(costs, edges)) if content)


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_text(html_column: Column) -> Column:
    """Main text of pages; empty for NULL, for empty pages and for pages without an article."""
    return _main_text(html_column.cast("string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_input(spark, folder, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
