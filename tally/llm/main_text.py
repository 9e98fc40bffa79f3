"""The main text of web pages: flat blocks of text, classified by a small decision tree.

A page is cut into blocks wherever a tag starts a new line.  The tree sees how many words a block has, how
many of them are links, the same for the blocks before and after it, and in what kind of section it lies.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment, an element whose content isn't text, a tag, or the rest of a page that breaks off in a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
# Tags within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another of their kind begins.
OPEN_ENDED = frozenset("dd dt li option p td th tr".split())
ASIDE_TAGS = frozenset("aside dialog footer form header head menu nav".split())
TEXT_TAGS = frozenset("article main".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
# Words in an element's class, id or role that tell what it holds.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus discussion disclaimer footer form gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo promotion related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
TEXT_NAMES = frozenset("article content entry main post story".split())
ASIDE, UNKNOWN, TEXT = -1, 0, 1

# Labelled blocks of typical pages, one page per line.  A block is a sign for its section (- aside,
# = unknown, + text), its words, the share of them that are links in tenths, and y if it is main text.
LABELLED = """
-1/10 -1/10 -2/10 -6/0 +9/0y +40/0y +2/0y +85/1y +1/0y +30/0y -12/0 -5/10
-1/10 -1/10 -30/0 +4/0y +1/0y +3/0y +1/0y +60/0y -25/0 -40/1 -14/2
-3/10 -2/10 +12/0y +120/0y +45/3y +6/0y +70/0y +3/10 +4/10 +5/10 -9/0
-8/0 +7/0y +1/0y -60/0 -45/0 -3/0 -90/2
-2/10 +5/0y +14/0y +8/0y +9/0y +11/2y +10/0y +50/0y -4/10 -20/0
-50/0 -50/5 +2/0y +2/0y +2/0y -2/0
=1/10 =1/10 =2/10 =1/10 =8/0y =55/0y =90/1y =4/0y =70/0y =30/0y =3/10 =4/10 =5/10 =6/2
=2/10 =3/10 =2/10 =6/0y =35/0y =28/1y =44/0y =2/10 =2/10 =7/0 =3/0
=1/10 =4/5 =2/10 =1/10 =3/0 =2/10 =5/8 =1/10
=12/10 =10/10 =11/9 =15/10 =9/10 =20/8
-4/0 =10/0y =65/0y =38/0y -35/0 =5/10 =4/10
-1/10 +3/0y +200/0y +4/9 +3/10 +6/10 -5/0 -70/0
+1/0y +6/0y +25/5y +5/0y
"""


@dataclass(frozen=True)
class Block:
    text: str
    words: int
    linked: float
    section: int


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page that hold text, in order, with character references decoded."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, int]] = []  # elements and the section they are or lie in
    section, links, at = UNKNOWN, 0, 0

    def close_block() -> None:
        words = unescape("".join(pieces)).split()
        if words:
            in_links = len(unescape(" ".join(linked)).split())
            blocks.append(Block(" ".join(words), len(words), min(1.0, in_links / len(words)), section))
        pieces.clear()
        linked.clear()

    for found in MARKUP.finditer(html):
        if found.start() > at:
            pieces.append(html[at : found.start()])
            if links:
                linked.append(pieces[-1])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if found[2] else 1
        if tag not in INLINE:
            close_block()
        if tag in VOID:
            continue
        if found[2]:
            place = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if place is not None:
                if section != (open_[place - 1][1] if place else UNKNOWN):
                    close_block()
                del open_[place:]
        else:
            if open_ and tag not in INLINE and (open_[-1][0] == "p" or open_[-1][0] == tag in OPEN_ENDED):
                open_.pop()
            around = open_[-1][1] if open_ else UNKNOWN
            kind = _kind(tag, found[4], around)
            if kind != section:
                close_block()
            open_.append((tag, kind))
        section = open_[-1][1] if open_ else UNKNOWN
    pieces.append(html[at:])
    close_block()
    return blocks


def _kind(tag: str, attributes: str, around: int) -> int:
    """The kind of section that an element is, or that it lies in."""
    if around == ASIDE and tag not in TEXT_TAGS:
        return ASIDE
    names = {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    if around == TEXT:
        # An article's own header holds its title.
        names.discard("header")
        tag = "" if tag == "header" else tag
    if tag in ASIDE_TAGS or names & ASIDE_NAMES and tag != "body" or HIDDEN.search(attributes):
        return ASIDE
    return TEXT if tag in TEXT_TAGS or names & TEXT_NAMES and tag != "body" else around


def features(blocks: list[tuple[int, float, int]]) -> np.ndarray:
    """Per block its section, and words and share of links of itself and of the blocks around it."""
    table = np.array(blocks, float).reshape(-1, 3)
    around = np.vstack([np.zeros(2), table[:, :2], np.zeros(2)])
    return np.hstack([table[:, 2:], table[:, :2], around[:-2], around[2:]])


@lru_cache(maxsize=1)
def classifier() -> tuple:
    """The decision tree grown on the labelled blocks."""
    sections = {"-": ASIDE, "=": UNKNOWN, "+": TEXT}
    rows, labels = [], []
    for page in LABELLED.split("\n"):
        found = re.findall(r"([-=+])(\d+)/(\d+)(y?)", page)
        rows.append(features([(int(n), int(share) / 10, sections[s]) for s, n, share, _ in found]))
        labels += [y == "y" for *_, y in found]
    return grow(np.vstack(rows), np.array(labels))


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple:
    """A tree of ``(feature, limit, tree up to the limit, tree beyond it)`` with ``(answer,)`` as leaves."""
    if labels.all() or not labels.any():
        return (bool(labels[0]),)

    def mixed(side: np.ndarray) -> float:
        return len(side) * side.mean() * (1 - side.mean())

    splits = [
        (mixed(labels[low]) + mixed(labels[~low]), feature, (values[i] + values[i + 1]) / 2)
        for feature in range(rows.shape[1])
        for values in [np.unique(rows[:, feature])]
        for i in range(len(values) - 1)
        for low in [rows[:, feature] <= values[i]]
    ]
    if not splits:
        return (bool(labels.mean() >= 0.5),)
    _, feature, limit = min(splits)
    low = rows[:, feature] <= limit
    return feature, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


def is_main(tree: tuple, row: list[float]) -> bool:
    while len(tree) > 1:
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree[0]


def extract(html: str | None) -> str:
    """The main text of a page, its blocks joined by a space; empty for NULL or a page without any."""
    blocks = blocks_of(html or "")
    rows = features([(b.words, b.linked, b.section) for b in blocks]).tolist()
    tree = classifier()
    return " ".join(b.text for b, row in zip(blocks, rows) if is_main(tree, row))


def main_text(html: Column) -> Column:
    """The main text of each page's whole html."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(extract)

    return texts(html)
