"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. What a block is and where it stands gives it a cost for being called boilerplate and
one for being called content: the capacities to the two terminals of a graph. Neighbouring blocks, and blocks close in
the document tree, are tied by smoothness edges. The minimum cut is the cheapest labelling of the whole page, so a short
line amid an article stays with it although it looks like a menu entry on its own.

Names such as ``sidebar`` or ``comments`` mark boilerplate, but also frames around a whole page that has such a part. So
an article within a named frame counts if it outweighs all text outside of such frames.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements whose content is no text of the page.
HIDDEN = "script style noscript template title svg math iframe object canvas video audio select datalist option textarea button"
# Elements that never hold article text, wherever they stand.
APART = {"nav", "footer", "aside", "dialog", "menu"}
MAIN = {"article", "main"}
INLINE = {*"a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter q ruby rp rt s samp small span "
          "strike strong sub sup time tt u var wbr br link meta source track area base col embed param".split()}
# An open element of the first kind ends where one of the second begins.
ENDS = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Words in a class, id or role that name boilerplate, and words that name content.
BAD = {*"ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert "
       "popup modal overlay paywall subscribe subscription newsletter signup login sidebar aside menu menubar nav navbar navigation "
       "breadcrumb breadcrumbs pagination pager related recommended recommendations footer masthead toolbar "
       "comment comments respond replies reply disqus discussion complementary contentinfo".split()}
# Words that name boilerplate as well as parts of an article, such as ``side-by-side``. In an article they are only a cost.
DOUBTFUL = {*"side widget share sharing social tags search".split()}
GOOD = {*"article content entry post story main body text".split()}

# What follows the name in a tag. Quotes count only at the start of a value.
REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))*+"""
TOKEN = re.compile(
    rf"<!--(?:.*?-->|.*)|<(?:svg|math)(?=[\s/>]){REST}(?<=/)>|<({'|'.join(HIDDEN.split())})(?=[\s/>])(?:.*?</\1\s*>|.*)|<[!?][^>]*(?:>|$)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({REST}>|[^>]*(?:>|$))", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Capacities. What an element says of itself outweighs all smoothness edges of a block together.
CERTAIN, INSIDE, BESIDE, SIBLING = 1000, 60, 12, 8
# An article in a named frame counts if it has more than this many times the text of any article outside.
OUTWEIGHS = 2
# A doubtful name takes away most of what being in the article counts for, and has a cost that all text of the element
# together can outweigh.
DOUBTED, DOUBT = 10, 15


class Place(NamedTuple):
    """Where text stands: above 0 ``lean`` means content, below 0 boilerplate."""

    lean: int = 0
    # The words of each frame around it that is named like boilerplate, from the outermost on.
    frames: tuple[frozenset[str], ...] = ()
    # Number of the outermost element within the last frame that says it is content.
    story: int = 0
    # Number of the outermost element with a doubtful name within the article.
    doubtful: int = 0


class Block(NamedTuple):
    text: str
    linked: int
    parent: int
    place: Place


def _within(name: str, attributes: str, number: int, outer: Place) -> Place:
    """The place of text in an element that stands at ``outer``."""
    if outer.lean <= -CERTAIN or name in ("body", "html"):
        return outer
    if name in APART or name == "header" and outer.lean <= 0:
        return Place(-CERTAIN)
    words = set()
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "aria-hidden" and value.strip().lower() == "true" or key == "style" and NO_DISPLAY.search(value):
            return Place(-CERTAIN)
        if key in ("class", "id", "role"):
            words.update(w.lower() for w in PART.findall(value))
    if outer.doubtful:
        return Place(-CERTAIN) if BAD & words else outer
    if DOUBTFUL & words and not BAD & words and outer.story and name not in MAIN:
        return Place(DOUBTED, outer.frames, outer.story, number)
    if name == "form" or (BAD | DOUBTFUL) & words:
        return Place(INSIDE * (name in MAIN), (*outer.frames, frozenset(words)), number * (name in MAIN))
    if name in MAIN or GOOD & words:
        return Place(INSIDE, outer.frames, outer.story or number)
    return outer


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order, without markup; white space within a block is one space."""
    found: list[Block] = []
    # Open elements: name, own number, place of their text.
    stack = [("", 0, Place())]
    number, at, parts, linked, in_link = 0, 0, [], 0, False

    def close() -> None:
        nonlocal parts, linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                found.append(Block(text, min(linked, len(text)), stack[-1][1], stack[-1][2]))
            parts, linked = [], 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at : token.start()]
            parts.append(piece)
            linked += in_link * len(piece)
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        ending = token[2] == "/"
        if name in INLINE:
            if name == "a":
                in_link = not ending
            elif name == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if ending:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        while (last := stack[-1][0]) in ENDS and (ENDS[last] is None or name in ENDS[last]):
            stack.pop()
        if name not in ("hr", "frame") and not token[0].endswith("/>"):
            number += 1
            stack.append((name, number, _within(name, token[4], number, stack[-1][2])))
    if at < len(page):
        parts.append(page[at:])
    close()
    return found


def leans(blocks: list[Block]) -> list[int]:
    """How each block leans once it is known which frames hold the article of the page."""
    size: Counter[tuple[tuple[frozenset[str], ...], int]] = Counter()
    for block in blocks:
        if block.place.lean > -CERTAIN and (block.place.story or not block.place.frames):
            size[block.place.frames, block.place.story] += len(block.text) - block.linked
    outside = max((n for (frames, _), n in size.items() if not frames), default=0)
    (around, _), most = max(size.items(), key=lambda x: x[1], default=(((), 0), 0))
    if most <= OUTWEIGHS * outside:
        around = ()
    # Frames around the article's own count as well.
    counts = lambda place: not place.frames or place.story and place.frames == around[: len(place.frames)]
    return [block.place.lean if counts(block.place) else -CERTAIN for block in blocks]


def costs(block: Block, lean: int) -> tuple[int, int]:
    """(cost of calling the block boilerplate, cost of calling it content)."""
    if lean <= -CERTAIN:
        return 0, CERTAIN
    words = block.text.count(" ") + 1
    content = lean + min(words, 40) + 10 * (block.text[-1] in ".!?…:;\"”»")
    return content, 15 + 60 * block.linked // len(block.text)


def minimum_cut(source: list[int], sink: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of capacities is cut. Edges (a, b, capacity) go both ways."""
    excess = [a - b for a, b in zip(source, sink)]
    around: list[dict[int, int]] = [{} for _ in source]
    for a, b, capacity in edges:
        around[a][b] = around[a].get(b, 0) + capacity
        around[b][a] = around[b].get(a, 0) + capacity
    # Flow goes from nodes that lean to the source to nodes that lean to the sink. Each search finds how far every node is
    # from the former; then all shortest paths are filled at once.
    while True:
        far = {i: 0 for i, x in enumerate(excess) if x > 0}
        starts, queue, goal = list(far), list(far), None
        for i in queue:
            if goal is not None and far[i] >= goal:
                break
            for j, capacity in around[i].items():
                if capacity and j not in far:
                    far[j] = far[i] + 1
                    queue.append(j)
                    if excess[j] < 0:
                        goal = far[j]
        if goal is None:
            return [i in far for i in range(len(source))]
        # Neighbours not yet tried: one that leads nowhere is not entered again in this turn.
        untried = {i: list(around[i]) for i in far}
        for start in starts:
            path = [start]
            while path and excess[start] > 0:
                i = path[-1]
                if excess[i] < 0:
                    steps = list(zip(path, path[1:]))
                    flow = min(excess[start], -excess[i], *(around[a][b] for a, b in steps))
                    excess[start] -= flow
                    excess[i] += flow
                    for a, b in steps:
                        around[a][b] -= flow
                        around[b][a] += flow
                    path = [start]
                elif untried[i] and far[i] < goal:
                    j = untried[i][-1]
                    if around[i][j] and far.get(j) == far[i] + 1:
                        path.append(j)
                    else:
                        untried[i].pop()
                else:
                    path.pop()
                    if path:
                        untried[path[-1]].pop()


def main_text(page: str | None) -> str:
    blocks = blocks_of(page or "")
    if not blocks:
        return ""
    lean = leans(blocks)
    source, sink = map(list, zip(*map(costs, blocks, lean)))
    edges, latest, doubtful = [], {}, {}
    for i, block in enumerate(blocks):
        # Elements that speak for themselves are islands: nothing ties them to what surrounds them.
        if lean[i] <= -CERTAIN:
            continue
        if element := block.place.doubtful:
            # The element is a node of its own, and its text goes where it goes.
            if element not in doubtful:
                doubtful[element] = len(source)
                source.append(0)
                sink.append(DOUBT)
            edges.append((doubtful[element], i, CERTAIN))
            continue
        if i and lean[i - 1] > -CERTAIN and not blocks[i - 1].place.doubtful:
            edges.append((i - 1, i, BESIDE))
        if block.parent in latest:
            edges.append((latest[block.parent], i, SIBLING))
        latest[block.parent] = i
    return "\n".join(b.text for b, content in zip(blocks, minimum_cut(source, sink, edges)) if content)


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns and ``text``: the article of each page, one line for each block; empty if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments, scripts and styles are left out. A null
    or cut-off page is read as far as it goes. Further columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(len(keep))], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(keep))), texts], names=[*keep, "text"])

    rows = pages.select(*keep, F.col(html_column).alias("_html"))
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(extract, f"{kinds}, text string")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
