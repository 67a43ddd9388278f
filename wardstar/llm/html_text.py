"""Main text of web pages from flat text blocks.

A page becomes a flat list of text blocks in page order. Each block is described by its word
count and link density, those of the blocks before and after it, and the kind of page part it
stands in. A decision tree, trained on a small table of labelled blocks, tells main text from
menus, adverts, notices and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tags that begin and end a text block.
BLOCK_TAGS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
# Tags whose content is never text of the page.
SILENT_TAGS = set("""applet annotation annotation-xml audio button canvas embed head iframe noscript object script select style svg
    template textarea title video""".split())
# Tags that have no end tag.
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags and words in class, id or role that say what a part of the page is for. Some wrap whole pages as often as a
# sign-up box (wrap). Others hold readers' comments or teasers of other articles (side), so an article in them isn't
# the page's.
PART_TAGS = {"article": "text", "main": "text", "nav": "side", "aside": "side", "footer": "side", "header": "rest",
             "form": "wrap", "dialog": "rest", "menu": "side"}
SIDE_WORDS = set("""breadcrumb breadcrumbs comment comments disqus footer menu nav navbar navigation pager pagination
    related replies reply respond sidebar""".split())
REST_WORDS = set("""ad ads advert advertisement alert banner consent cookie cookies gdpr masthead modal newsletter
    notice popup promo promoted share sharing signup social sponsor sponsored subscribe toolbar""".split())
WRAP_WORDS = {"form", "widget"}
TEXT_WORDS = set("article articlebody content entry main post story text".split())
# Words that say nothing of what a part is for. In an article, a name with any other word beside a listed one, such as
# menu-of-the-day or share-price, is about the article's subject.
LAYOUT_WORDS = set("""area bar block body bottom box button buttons col column container group holder inner item items js
    left link links list outer page panel primary reader readers right row secondary section site thread title top user
    users wp wrap wrapper""".split())
KNOWN_WORDS = SIDE_WORDS | REST_WORDS | WRAP_WORDS | TEXT_WORDS | LAYOUT_WORDS

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)",
                   re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
# Names such as has-sidebar or comments-open tell how a page is set up, not what the element holds.
STATE = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled))(?!\S)")

# Labelled blocks: words and link density of the block before, of the block itself and of the one after it,
# the part it stands in (text: an article or the like; side: menus, comments and the like; rest: notices, adverts and
# the like; wrap: forms and widgets; none: no such part),
# and whether it is main text (1) or not (0).
LABELLED_BLOCKS = """
0 0.0   1 1.0   1 1.0   side 0
1 1.0   1 1.0   1 1.0   side 0
1 1.0   2 1.0   8 0.0   side 0
2 1.0   9 0.0  10 0.0   side 0
1 1.0   6 0.0   7 0.0   side 0
9 0.0  10 0.0  10 0.0   text 1
8 0.0   1 0.0   1 0.0   text 1
10 0.0 12 0.0  25 0.0   text 1
12 0.0 60 0.0  48 0.0   text 1
60 0.0  3 0.0  90 0.0   text 1
40 0.0  1 0.0   2 0.0   text 1
75 0.0 140 0.1 33 0.0   text 1
33 0.0 20 0.3  80 0.0   text 1
90 0.0  4 1.0  70 0.0   text 1
80 0.0 45 0.0  12 0.1   text 1
70 0.0  2 0.0  11 0.0   text 1
1 1.0  7 0.0  60 0.0   text 1
2 1.0  3 0.0   5 0.0   text 1
1 1.0  12 0.0  0 0.0   text 1
60 0.1  8 0.0  40 0.0  text 1
40 0.1  2 0.0   0 0.0  text 1
9 0.3  15 0.0  12 0.2  text 1
20 0.2 18 0.2  50 0.0  text 1
4 1.0  22 0.0  30 0.1  text 1
6 0.5   5 0.4   9 0.0  text 1
1 0.0   3 0.0   1 1.0  text 1
9 0.0  12 0.0   2 1.0  text 1
1 1.0   5 0.0   2 1.0  text 1
4 1.0   2 0.0   0 0.0  text 1
1 1.0   3 0.0   3 0.0  text 1
12 0.0  5 1.0  20 0.0  text 1
4 1.0   6 0.5  12 0.0  text 1
2 1.0   9 0.3  30 0.0  text 1
1 1.0  13 0.2   1 1.0  text 1
3 1.0   4 0.3   0 0.0  text 1
6 1.0  40 1.0   3 0.0  text 1
20 0.6 80 1.0   9 1.0  text 1
6 0.0   6 1.0  20 0.1  text 1
3 0.0   1 1.0   8 0.0  text 1
1 0.0   3 1.0   1 0.3  text 1
0 0.0   2 1.0   4 0.0  text 1
20 0.6 40 0.6   0 0.0  text 1
3 1.0  60 0.7   5 1.0  text 1
30 0.0  8 1.0  15 0.0  text 1
30 0.0  5 1.0   4 0.0  text 1
12 0.0  6 1.0   0 0.0  text 1
9 0.0   3 1.0   2 1.0  text 1
1 1.0   1 1.0   1 1.0  text 1
2 1.0   3 1.0   2 1.0  text 1
3 1.0   2 1.0   0 0.0  text 1
6 1.0   8 1.0   7 1.0  text 1
45 0.0 11 0.1   0 0.0   side 0
50 0.0 30 0.0  22 0.0   side 0
30 0.0 64 0.0   9 0.0   side 0
12 0.0 120 0.0 15 0.0   side 0
160 0.0 12 0.0  0 0.0   side 0
85 0.0  14 0.1  0 0.0   side 0
64 0.0  48 0.0 52 0.0   side 0
52 0.0  90 0.1 75 0.0   side 0
110 0.0  3 0.0 60 0.0   side 0
0 0.0   2 1.0   2 1.0   none 0
2 1.0   1 1.0   3 1.0   none 0
3 1.0   5 0.8  40 0.0   none 0
2 1.0  45 0.0  60 0.0   none 1
45 0.0 70 0.0  52 0.1   none 1
70 0.0  6 0.0  88 0.0   none 1
60 0.0 25 0.0  30 0.0   none 1
88 0.0 35 0.1   4 1.0   none 1
0 0.0  50 0.0   0 0.0   none 1
0 0.0   8 0.0   0 0.0   none 1
35 0.1  4 1.0   5 1.0   none 0
4 1.0   6 0.5   3 0.0   none 0
6 0.5   3 0.0   0 0.0   none 0
1 1.0   4 0.0   2 1.0   none 0
1 1.0   7 0.0  60 0.0   none 1
2 1.0   3 0.0  35 0.0   none 1
3 1.0  12 0.0  45 0.1   none 1
1 1.0   3 0.0   0 0.0   none 0
2 1.0   2 0.0   0 0.0   none 0
1 1.0   5 0.0   2 0.0   none 0
1 1.0   8 0.0   0 0.0   none 0
2 1.0  10 0.0   2 1.0   none 0
1 1.0  12 0.1   0 0.0   none 0
50 0.0 60 0.0   0 0.0   none 1
40 0.0  9 0.0   0 0.0   none 1
70 0.0 30 0.0   2 0.0   none 1
9 0.0  20 0.0   0 0.0   none 1
3 0.0  10 0.0   0 0.0   none 1
0 0.0   2 0.0   2 1.0   none 1
50 0.0  3 0.0   1 1.0   none 1
1 0.0   6 0.0   0 0.0   none 1
6 0.0   3 0.1   3 0.3   none 1
0 0.0   4 0.0   5 0.0   none 1
0 0.0   1 0.0   3 0.0   none 1
2 0.0  12 0.1   6 0.0   none 1
12 0.0 40 0.0   2 1.0   none 1
0 0.0  20 0.1   1 1.0   none 1
30 0.0 10 0.0   1 1.0   none 1
8 0.1 150 0.1   3 1.0   none 1
60 0.0  7 0.0   4 1.0   none 1
3 0.0  15 0.0   6 0.6   none 1
1 1.0  25 0.1   2 1.0   none 1
50 0.0  3 0.0  12 0.0   none 1
30 0.0  2 0.0   0 0.0   none 1
12 0.0  4 0.0   9 0.0   none 1
8 0.0   3 0.0   5 0.0   none 1
1 1.0  50 0.0   0 0.0   none 1
1 1.0  40 0.0   1 1.0   none 1
60 0.1  9 0.0  50 0.0   none 1
40 0.2 14 0.0  30 0.0   none 1
0 0.0   9 0.0   2 1.0   rest 0
6 1.0  12 0.0   7 0.0   rest 0
9 0.0  30 0.1   1 1.0   rest 0
2 1.0  55 0.0   8 0.0   rest 0
40 0.0 60 0.1   2 1.0   rest 0
80 0.0  3 1.0  90 0.0   rest 0
5 0.0 130 0.6  20 1.0   rest 0
7 0.0  90 0.0  80 0.0   rest 1
90 0.0 110 0.1 75 0.0   rest 1
1 1.0 150 0.0   0 0.0   rest 1
6 0.0   3 0.0   2 0.0   wrap 0
0 0.0   5 0.0   1 0.0   wrap 0
1 1.0   4 0.0   0 0.0   wrap 0
3 0.0  12 0.0   1 0.0   wrap 0
1 1.0   1 1.0   1 1.0   wrap 0
40 0.0  2 1.0   3 1.0   wrap 0
1 1.0   6 0.0  45 0.0   wrap 1
0 0.0   3 0.0  30 0.0   wrap 1
6 0.0  45 0.0  30 0.1   wrap 1
45 0.0 30 0.1   4 0.0   wrap 1
30 0.1  4 0.0  60 0.0   wrap 1
60 0.0 25 0.0   0 0.0   wrap 1
45 0.0  9 0.0   2 1.0   wrap 1
1 1.0  70 0.0   1 1.0   wrap 1
2 0.0  60 0.0   0 0.0   wrap 1
6 0.0  40 0.0   1 1.0   wrap 1
0 0.0  80 0.1   0 0.0   wrap 1
"""
PARTS = {"side": -3.0, "rest": -2.0, "wrap": -1.0, "none": 0.0, "text": 1.0}


@dataclass
class Block:
    text: str
    words: int
    link_words: int
    part: str


@dataclass
class Open:
    """An element that has begun: its tag, and what it makes of the page part, silence and links inside."""

    tag: str
    part: str
    silent: bool
    link: bool


@dataclass
class Pieces:
    """Text since the last block border, by page part."""

    plain: list[str] = field(default_factory=list)
    linked: int = 0


def part_of(tag: str, attributes: str, outside: str) -> str:
    """The kind of page part inside an element. Menus, comments and the like end only with ``main``; an
    article is also text inside notices and the like, and anything named as text is in forms and widgets."""
    if tag == "main":
        return "text"
    if outside == "side":
        return outside
    words = set()
    for found in NAMES.findall(attributes) if "=" in attributes else ():
        for name in STATE.sub(" ", "".join(found).lower()).split():
            own = WORD.findall(name)
            if outside != "text" or KNOWN_WORDS.issuperset(own):
                words.update(own)
    own = PART_TAGS.get(tag)
    if own == "side" or words & SIDE_WORDS:
        return "side"
    if own == "rest" and not (tag == "header" and outside == "text") or words & REST_WORDS:
        return "rest"
    if own == "text" or words & TEXT_WORDS and outside != "rest":
        return "text"
    return "wrap" if outside != "rest" and (own == "wrap" or words & WRAP_WORDS) else outside


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order. Character references are decoded and white space is
    turned into single spaces. Tags that never close end with an element around them."""
    blocks: list[Block] = []
    stack = [Open("", "none", False, False)]
    pieces = Pieces()

    def close(part: str) -> None:
        nonlocal pieces
        text = " ".join("".join(pieces.plain).split())
        if text:
            blocks.append(Block(text, text.count(" ") + 1, pieces.linked, part))
        pieces = Pieces()

    def say(raw: str) -> None:
        top = stack[-1]
        if raw and not top.silent:
            text = html.unescape(raw) if "&" in raw else raw
            pieces.plain.append(text)
            if top.link:
                pieces.linked += len(text.split())

    at = 0
    while found := TOKEN.search(page, at):
        say(page[at : found.start()])
        at = found.end()
        ends, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            close(stack[-1].part)
        elif tag == "br":
            pieces.plain.append(" ")
        if ends:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag in ("script", "style", "textarea", "title"):  # their content is no markup
            stop = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else len(page)
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            top = stack[-1]
            if tag == "body":
                del stack[1:]
                top = stack[0]
            elif tag in ("p", "li", "td", "tr", "dt", "dd", "option") and top.tag == tag:
                stack.pop()  # a new one ends the last
                top = stack[-1]
            stack.append(Open(tag, part_of(tag, attributes, top.part) if tag != "body" else "none",
                              top.silent or tag in SILENT_TAGS, top.link or tag == "a"))
    say(page[at:])
    close(stack[-1].part)
    return blocks


@dataclass
class Node:
    """A split of a decision tree (column < bound goes left), or a leaf with its answer."""

    answer: bool
    column: int = -1
    bound: float = 0.0
    left: Node | None = None
    right: Node | None = None


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> Node:
    """A decision tree by least Gini impurity; ties go to the first column and lowest bound."""
    share = labels.mean()
    leaf = Node(bool(share >= 0.5))
    if depth == 0 or share in (0.0, 1.0):
        return leaf
    best = (2 * share * (1 - share) * len(labels) - 1e-9, -1, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for bound in (values[:-1] + values[1:]) / 2:
            left = rows[:, column] < bound
            impurity = sum(2 * s.mean() * (1 - s.mean()) * len(s) for s in (labels[left], labels[~left]))
            if impurity < best[0] - 1e-9:
                best = (impurity, column, float(bound))
    if best[1] < 0:
        return leaf
    left = rows[:, best[1]] < best[2]
    return Node(leaf.answer, best[1], best[2], grow(rows[left], labels[left], depth - 1),
                grow(rows[~left], labels[~left], depth - 1))


def decide(node: Node, row: np.ndarray) -> bool:
    while node.left is not None:
        node = node.left if row[node.column] < node.bound else node.right
    return node.answer


def train(table: str = LABELLED_BLOCKS) -> Node:
    """The decision tree for a table of labelled blocks."""
    rows = [line.split() for line in table.strip().splitlines()]
    features = np.array([[PARTS[r[6]], *map(float, r[:6])] for r in rows])
    return grow(features, np.array([int(r[7]) for r in rows]))


def main_text(page: str, tree: Node) -> str:
    """The main text of a page, its blocks joined by an empty line; empty if there is none."""
    blocks = blocks_of(page)
    if not blocks:
        return ""
    sizes = np.array([[b.words, b.link_words / b.words] for b in blocks])
    none = np.zeros((1, 2))
    rows = np.column_stack([[PARTS[b.part] for b in blocks], np.concatenate([none, sizes[:-1]]), sizes,
                            np.concatenate([sizes[1:], none])])
    return "\n\n".join(b.text for b, row in zip(blocks, rows) if decide(tree, row))


def text_column(page: Column) -> Column:
    """The main text of an HTML page; empty for a null or empty page."""
    tree = train()

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py() or "", tree) for p in pages], pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()(page)


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = pages.select("page_id", "url", text_column(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
