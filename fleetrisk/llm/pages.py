"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A classifier gives each block its cost for either label;
neighbours, above all those with one parent, have a cost for different labels. The cheapest
labelling is a minimum cut, found as a maximum flow.

The classifier sees length, links, punctuation, tags and class names. It learns from pages that
mark their article with ``article`` or ``main``: text inside is content, text outside isn't.
Without such pages, it keeps the costs in ``USUAL``.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.tables import read

PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCK_TAGS = set(
    "html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr blockquote pre article section main aside nav header footer form "
    "fieldset figure figcaption address details summary hr menu dialog button select".split()
)
#: An open tag that a new tag of its row closes.
CLOSED_BY = {"p": BLOCK_TAGS - {"button", "select"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
OUTSIDE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "select"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "tr", "figcaption", "dd"}
OUTSIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|menu|nav\w*|breadcrumbs?|sidebar|side|footer|"
    r"comments?|replies|respond|share|social|related|recommend\w*|popup|modal|overlay|newsletter|subscribe|login|search|widget|toolbar|pagination|pager)(?:$|[\s_-])",
    re.I,
)
INSIDE = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|content|main|body|text)(?:$|[\s_-])", re.I)
#: Names that say what a layout has or lacks, not what an element is.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S+", re.I)

#: What a block is judged by, each with its greatest value.
TRAITS = {"always": 1, "length": 8, "linked tenths": 10, "sentence": 1, "text tag": 1, "outside tags": 2, "outside names": 2, "inside names": 1}
#: Log odds of content at the greatest value of each trait, before anything is learned.
USUAL = (0.5, 1.5, -6.0, 0.5, 1.0, -16.0, -12.0, 1.0)
#: Log odds that a page's own ``article`` or ``main`` adds inside and takes away outside.
MARKED = 4.0
#: Text without links, in characters, that shows a part of a page to be more than a notice.
CORE_LENGTH = 250


@dataclass
class Element:
    """An element: the one around it, whether its tag or names speak for text outside or inside the article."""

    tag: str
    above: int
    outside_tag: bool = False
    outside_name: bool = False
    inside_name: bool = False

    @property
    def hints(self) -> int:
        return self.outside_tag + self.outside_name

    @property
    def marks(self) -> bool:
        return self.tag in ("article", "main")


@dataclass
class Block:
    """A block of text: its element, the element it shares with its neighbours, and how much of it is links.

    ``field`` is set beside a form field. ``traits`` are the values of ``TRAITS``; ``side`` is 1 in
    the part that the page marks as its article, -1 outside of it, and 0 where the page says nothing.
    """

    text: str
    element: int
    parent: int
    linked: float
    field: bool
    traits: tuple[int, ...] = ()
    side: int = 0


def described(tag: str, attrs: str, above: int, in_article: bool) -> Element:
    names = LAYOUT.sub("", " ".join(a or b or c for a, b, c in NAMED.findall(attrs))) if "=" in attrs else ""
    outside = bool(OUTSIDE.search(names))
    return Element(tag, above, tag in OUTSIDE_TAGS or (tag == "header" and not in_article), outside, not outside and bool(INSIDE.search(names)))


def parsed(page: str) -> tuple[list[Element], list[Block]]:
    """Elements and text blocks of a page in order, references decoded and white space reduced."""
    elements, blocks = [Element("", 0)], []
    stack, opened = [0], Counter()
    pieces: list[str] = []
    links: list[str] = []
    field = False
    link_depth = 0  # how many elements were open at the start of the current link; 0 outside links

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            at = stack[-1]
            linked = len(" ".join(html.unescape("".join(links)).split())) / len(text)
            blocks.append(Block(text, at, elements[at].above if elements[at].tag in TEXT_TAGS else at, min(1.0, linked), field))
        pieces.clear()
        links.clear()

    def leave() -> str:
        tag = elements[stack.pop()].tag
        opened[tag] -= 1
        return tag

    for part in PARTS.finditer(page):
        if part["text"]:
            pieces.append(part["text"])
            if link_depth:
                links.append(part["text"])
            continue
        tag = (part["tag"] or "").lower()
        if tag == "a":
            link_depth = 0 if part["close"] or "href" not in part["attrs"].lower() else len(stack)
        elif tag in ("br", "td", "th"):
            pieces.append(" ")
        elif tag == "label" or (tag == "input" and "hidden" not in part["attrs"].lower()):
            field = True
        if tag not in BLOCK_TAGS:
            continue
        close_block()
        field = False
        if part["close"]:
            while opened[tag] and leave() != tag:
                pass
        else:
            while tag in CLOSED_BY.get(elements[stack[-1]].tag, ()):
                leave()
            if tag != "hr":
                elements.append(described(tag, part["attrs"], stack[-1], bool(opened["article"] or opened["main"])))
                stack.append(len(elements) - 1)
                opened[tag] += 1
        if link_depth > len(stack):
            link_depth = 0
    close_block()
    return elements, blocks


def around_core(elements: list[Element], blocks: list[Block]) -> set[int]:
    """The elements around the core of a page, the part with most text that isn't links.

    Hints against a part count for less text, signs of an article for more. What surrounds the
    core is a wrapper, whatever it is called; without enough text there is no core.
    """
    hints, inside = [0], [False]
    for e in elements[1:]:
        hints.append(min(hints[e.above] + e.hints, 9))
        inside.append(inside[e.above] or e.marks or e.inside_name)
    sizes: Counter[int] = Counter()
    for b in blocks:
        sizes[b.parent] += round(len(b.text) * (1 - b.linked)) * (10 if inside[b.parent] else 1)
    core = max(sizes, key=lambda k: sizes[k] / 10 ** hints[k], default=0)
    found = set()
    while core and sizes and max(sizes.values()) >= CORE_LENGTH:
        found.add(core)
        core = elements[core].above
    return found


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with all that the classifier needs."""
    elements, blocks = parsed(page)
    wrappers = around_core(elements, blocks)
    marked = any(elements[k].marks for k in wrappers)
    tags, names, inside, sides = [0], [0], [0], [-1 if marked else 0]
    for k, e in enumerate(elements[1:], 1):
        hinted = e.hints and k not in wrappers
        tags.append(min(2, tags[e.above] + (e.outside_tag and k not in wrappers)))
        names.append(min(2, names[e.above] + (e.outside_name and k not in wrappers)))
        inside.append(int(inside[e.above] or e.inside_name))
        side = sides[e.above]
        if marked and e.marks and not tags[k] + names[k]:
            side = 1
        elif hinted:
            side = min(side, 0)
        sides.append(side)
    for b in blocks:
        k = b.element
        length, ends = min(8, len(b.text).bit_length() - 1), b.text.rstrip("\"')»”’")[-1:] in tuple(".!?…。！？")
        b.traits = (1, length, round(10 * b.linked), int(ends), int(elements[k].tag in TEXT_TAGS), min(2, tags[k] + b.field), names[k], inside[k])
        b.side = sides[k]
    return blocks


def content_side(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A positive score is the capacity from the source, a negative one that to the sink;
    ``ties`` join two nodes both ways. Flow is pushed along shortest paths, level by level.
    """
    n = len(scores)
    source, sink = n, n + 1
    ends: list[int] = []
    room: list[int] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def edge(a: int, b: int, there: float, back: float) -> None:
        for x, y, c in ((a, b, there), (b, a, back)):
            out[x].append(len(ends))
            ends.append(y)
            room.append(round(c * 1000))

    for k, s in enumerate(scores):
        edge(source, k, s, 0) if s > 0 else edge(k, sink, -s, 0)
    for a, b, c in ties:
        edge(a, b, c, c)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                if room[e] and level[ends[e]] < 0:
                    level[ends[e]] = level[x] + 1
                    queue.append(ends[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        left = [0] * (n + 2)
        path: list[int] = []
        x = source
        while True:
            if x == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if not room[e])
                x = ends[path[full] ^ 1]
                del path[full:]
            elif left[x] < len(out[x]):
                e = out[x][left[x]]
                if room[e] and level[ends[e]] == level[x] + 1:
                    path.append(e)
                    x = ends[e]
                else:
                    left[x] += 1
            elif path:
                x = ends[path.pop() ^ 1]
                left[x] += 1
            else:
                break


def main_text(page: str, costs: Sequence[float] = USUAL) -> str:
    """The article of a page: its blocks joined by an empty line; empty for a page without one.

    ``costs`` are log odds of content at the greatest value of each of ``TRAITS``.
    """
    found = text_blocks(page)
    each = [c / top for c, top in zip(costs, TRAITS.values())]
    ties = [(k, k + 1, 1.5 if a.parent == b.parent else 0.3) for k, (a, b) in enumerate(zip(found, found[1:]))]
    last: dict[int, int] = {}
    for k, block in enumerate(found):  # the nearest earlier block of the same parent
        if last.get(block.parent, k - 1) < k - 1:
            ties.append((last[block.parent], k, 1.0))
        last[block.parent] = k
    keep = content_side([sum(c * x for c, x in zip(each, b.traits)) + MARKED * b.side for b in found], ties)
    return "\n\n".join(b.text for b, kept in zip(found, keep) if kept)


def fitted(traits: np.ndarray, content: np.ndarray, counts: np.ndarray, pull: float = 0.01) -> list[float]:
    """Logistic regression by Newton steps; ``pull`` draws the costs to ``USUAL``, which hold where nothing is learned."""
    usual = np.array(USUAL)
    costs, weight = usual.copy(), counts / max(counts.sum(), 1)
    x = traits.reshape(-1, len(usual)) / np.array(list(TRAITS.values()))
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ costs, -30, 30)))
        slope = x.T @ (weight * (chance - content)) + pull * (costs - usual)
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + pull * np.eye(len(usual))
        costs = costs - np.linalg.solve(bend, slope)
    return [round(float(c), 6) for c in costs]


def learned_costs(pages: DataFrame, max_pages: int = 2000) -> list[float]:
    """Costs learned from the pages that mark their article, among at most ``max_pages`` page ids in the order of a hash.

    Blocks are counted by their traits on executors, so what reaches the driver has a fixed bound.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [b for page in batch.column("html") for b in text_blocks(page.as_py())]
            seen = Counter((b.traits, b.side > 0) for b in blocks if b.side or b.traits[5] + b.traits[6])
            columns = [pa.array([list(t) for t, _ in seen], pa.list_(pa.int32())), pa.array([c for _, c in seen], pa.bool_()), pa.array(seen.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["traits", "content", "n"])

    ids = pages.where("page_id is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    sample = pages.where("html is not null").join(F.broadcast(ids), "page_id", "left_semi").select("html")
    counted = sample.mapInArrow(examples, "traits array<int>, content boolean, n long").groupBy("traits", "content").agg(F.sum("n").alias("n"))
    rows = sorted(counted.collect())
    return fitted(np.array([r.traits for r in rows], float), np.array([r.content for r in rows], float), np.array([r.n for r in rows], float))


def extract_text(pages: DataFrame, costs: Sequence[float] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page; a null page has an empty text.

    ``costs`` are learned from ``pages`` if not given.
    """
    costs = learned_costs(pages) if costs is None else costs

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(p.as_py(), costs) for p in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page of ``pages``."""
    return extract_text(read(spark, data_dir, "pages"))
