"""The main text of web pages: flat text blocks, classified by a decision tree.

A page is cut at its block elements into runs of text. Each block is described by
its words and link density, those of its neighbours, and the kind of element it stands
in. If an element around it has a name that speaks of menus, adverts or comments, the
share of the page in elements of that name counts too: where it is nearly all, the name
says little. A decision tree, trained on the small labelled table below whenever a job
starts, tells article text from menus, notices, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from vigil.llm.text import utf8_texts

#: Elements whose content is no text of the page.
UNSEEN = frozenset("script style noscript template svg math iframe object textarea select button title canvas audio video".split())
#: Those that go on to the end of a page if their end tag is missing. Of the others, only the tag is passed over.
RAW = frozenset("script style textarea title".split())
#: Elements that don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements whose end tag may be missing, and those that have none: they hold no other blocks for us.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option html body head hr input link meta source".split())
ASIDE = frozenset("nav footer aside dialog menu header".split())
MAIN = frozenset("article main".split())
#: Words in class, id and role attributes that speak for the surroundings of a text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disclaimer disqus footer form header login menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
#: With one of these, "header" names the headline of a text.
TEXT_NAMES = frozenset("article entry post story".split())

#: A tag, in which ">" may stand between the quotes of a value, and one whose quotes are broken.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*+(?:"[^"]*"|'[^']*')?)*+)>""")
BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
TAG_NAME = re.compile(r"</?[a-zA-Z]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Made-up pages as people labelled them, a block as (1 for main text, words, words
#: in links, element it stands in: "main", "aside" or "" for neither). A fifth value is
#: the share of the page in elements named like the closest one that is named like
#: surroundings, 1 without one.
LABELLED = [
    [(0, 1, 1, "aside"), (0, 1, 1, "aside"), (0, 2, 2, "aside"), (0, 9, 0, "aside"), (1, 6, 0, "main"), (1, 80, 2, "main"),
     (1, 1, 0, "main"), (1, 3, 0, "main"), (1, 45, 0, "main"), (0, 12, 0, "aside")],
    [(0, 3, 3, "aside"), (0, 4, 4, "aside"), (1, 2, 0, "main"), (1, 1, 0, "main"), (1, 120, 8, "main"), (1, 2, 2, "main"),
     (0, 40, 0, "aside"), (0, 25, 1, "aside"), (0, 3, 0, "aside")],
    [(0, 2, 2, ""), (0, 1, 1, ""), (0, 3, 3, ""), (1, 7, 0, ""), (1, 60, 1, ""), (1, 33, 0, ""), (1, 90, 4, ""), (0, 4, 3, ""),
     (0, 2, 2, ""), (0, 5, 1, "")],
    [(0, 8, 7, ""), (1, 9, 0, ""), (1, 28, 0, ""), (1, 4, 0, ""), (1, 52, 3, ""), (0, 6, 6, ""), (0, 6, 5, ""), (0, 30, 0, "aside")],
    [(0, 15, 0, "aside"), (0, 70, 0, "aside"), (1, 5, 0, "main"), (1, 14, 0, "main"), (1, 9, 9, "main"), (1, 200, 0, "main"),
     (0, 90, 2, "aside"), (0, 1, 0, "aside")],
    [(1, 40, 0, ""), (1, 22, 0, ""), (1, 70, 1, "")],
    [(1, 3, 0, "")],
    [(0, 2, 2, ""), (0, 3, 2, ""), (0, 1, 1, "")],
    [(0, 20, 18, ""), (0, 35, 30, ""), (1, 64, 2, ""), (1, 18, 0, ""), (0, 11, 10, "")],
    # Paragraphs with many links between other paragraphs; notices without a link between menus.
    [(0, 1, 1, ""), (0, 2, 2, ""), (0, 4, 0, ""), (0, 1, 1, ""), (1, 8, 0, ""), (1, 4, 0, ""), (1, 70, 2, ""), (1, 45, 12, ""),
     (1, 60, 0, ""), (1, 38, 17, ""), (1, 80, 6, ""), (0, 3, 3, ""), (0, 5, 0, ""), (0, 2, 2, ""), (0, 1, 1, "")],
    [(0, 2, 2, ""), (0, 9, 0, ""), (0, 3, 3, ""), (1, 5, 0, ""), (1, 90, 40, ""), (1, 50, 18, ""), (1, 110, 25, ""), (1, 30, 12, ""),
     (1, 75, 9, ""), (0, 4, 4, ""), (0, 7, 0, ""), (0, 2, 2, "")],
    [(0, 1, 1, ""), (0, 3, 0, ""), (0, 2, 2, ""), (0, 12, 6, ""), (0, 14, 5, ""), (0, 10, 4, ""), (0, 2, 2, ""), (0, 6, 0, ""), (0, 1, 1, "")],
    [(0, 30, 12, ""), (0, 3, 3, ""), (0, 28, 14, ""), (0, 2, 2, ""), (1, 6, 0, ""), (1, 40, 3, ""), (1, 3, 0, ""), (1, 55, 20, ""), (1, 35, 0, "")],
    # Short last sentences before a menu, notices at the end of a page, and links in the short blocks of an article.
    [(0, 2, 2, ""), (1, 7, 0, ""), (1, 60, 1, ""), (1, 5, 0, ""), (0, 2, 2, ""), (0, 6, 0, "")],
    [(0, 1, 1, ""), (1, 9, 0, ""), (1, 70, 3, ""), (1, 40, 0, ""), (1, 11, 0, ""), (0, 3, 3, ""), (0, 4, 0, "")],
    [(1, 50, 2, ""), (1, 3, 0, ""), (0, 1, 1, ""), (0, 3, 0, ""), (0, 1, 1, "")],
    # One long paragraph among menus.
    [(0, 2, 2, ""), (1, 80, 2, ""), (0, 2, 2, "")],
    [(0, 1, 1, ""), (1, 45, 0, "")],
    [(0, 3, 3, ""), (1, 120, 14, ""), (0, 1, 1, ""), (0, 5, 0, "")],
    [(0, 1, 1, ""), (1, 35, 3, ""), (0, 1, 1, ""), (0, 8, 0, ""), (0, 3, 3, "")],
    [(0, 2, 2, ""), (1, 60, 15, ""), (0, 2, 2, "")],
    [(1, 6, 0, "main"), (1, 12, 2, "main"), (1, 15, 4, "main"), (1, 8, 3, "main"), (1, 2, 2, "main"), (1, 5, 0, "main"), (1, 1, 1, "main"),
     (1, 10, 5, "main"), (1, 3, 0, "main"), (1, 4, 4, "main"), (1, 7, 2, "main"), (1, 3, 3, "main")],
    # Adverts, notices and comments by name, and wrappers of whole pages with such names.
    [(0, 12, 0, "", 0.1), (1, 8, 0, "main"), (0, 3, 0, "main", 0.01), (1, 80, 2, "main"), (1, 11, 1, "main"), (0, 17, 0, "main", 0.25),
     (0, 60, 0, "main", 0.5), (0, 17, 0, "", 0.25), (0, 1, 0, "", 0.01)],
    [(0, 12, 0, "", 0.02), (1, 60, 1, ""), (1, 9, 0, ""), (1, 45, 0, ""), (0, 40, 0, "", 0.1), (0, 300, 4, "", 0.75), (0, 70, 0, "", 0.75),
     (0, 5, 0, "", 0.75), (0, 25, 0, "", 0.05)],
    [(0, 2, 2, "", 0.85), (1, 7, 0, "", 0.85), (1, 80, 3, "", 0.85), (1, 50, 0, "", 0.85), (1, 3, 0, "", 0.85), (1, 35, 0, "", 0.85),
     (0, 2, 2, "", 0.85), (0, 1, 1, "", 0.85)],
    [(0, 2, 2, "", 0.85), (1, 7, 0, "main", 0.85), (1, 80, 3, "main", 0.85), (1, 4, 0, "main", 0.85), (1, 50, 0, "main", 0.85)],
]


@dataclass(frozen=True)
class Block:
    text: str
    words: int
    linked: int
    place: str
    share: float


def tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, "/" of an end tag, name and attributes of each tag. What a reader
    doesn't see (comments, scripts and the like) comes as one tag without a name. Every
    character is read a few times at most, however broken the page is."""
    at, last, balanced = 0, page.rfind(">"), True
    endless: set[str] = set()
    while 0 <= (start := page.find("<", at)) <= last or page.startswith("<!--", start):
        at = start + 1
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, "", "", ""
        elif page.startswith(("<!", "<?"), start):
            at = page.find(">", start) + 1
            yield start, at, "", "", ""
        elif TAG_NAME.match(page, start):
            tag = TAG.match(page, start) if balanced else None
            if tag is None:  # a quote without an end: from here on, quotes mean nothing
                balanced, tag = False, BROKEN_TAG.match(page, start)
            at, name = tag.end(), tag[2].lower()
            if name in UNSEEN and not tag[1]:
                if not (name in ("svg", "math") and tag[3].endswith("/")) and name not in endless:
                    close = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
                    if close:
                        at = close.end()
                    elif name in RAW:
                        at = len(page)
                    else:
                        endless.add(name)
                yield start, at, "", "", ""
            else:
                yield start, at, tag[1], name, tag[3]


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order. Character references
    are decoded and white space is one space."""
    blocks: list[tuple[str, int, int, str, frozenset[str]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    open_elements: list[tuple[str, str, frozenset[str], frozenset[str]]] = []
    n_open: Counter[str] = Counter()
    # Words outside links and surroundings: all, and those in elements named like
    # surroundings, by name. A name that holds most of a page says little about a block.
    plain, named_words, open_names = 0, Counter(), Counter()
    outermost = ("", "", frozenset(), frozenset())

    def end_block() -> None:
        nonlocal linked, plain
        words = html.unescape("".join(parts)).split()
        if words:
            _, place, names, _ = open_elements[-1] if open_elements else outermost
            blocks.append((" ".join(words), len(words), linked, place, names))
            if place != "aside":
                unlinked = max(0, len(words) - linked)
                plain += unlinked
                for name in open_names:
                    named_words[name] += unlinked
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text.split()) if in_link else 0

    def close_element() -> str:
        element, _, _, own_names = open_elements.pop()
        n_open[element] -= 1
        for name in own_names:
            open_names[name] -= 1
            if not open_names[name]:
                del open_names[name]
        return element

    for start, end, closing, name, attributes in tags(page):
        add(page[at:start])
        at = end
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        end_block()
        if name in LOOSE:
            continue
        if not closing:
            _, place, names, _ = open_elements[-1] if open_elements else outermost
            given = " ".join(found[1] or found[2] or found[3] or "" for found in NAMES.finditer(attributes)).lower()
            words = set(re.split(r"[\W_]+", given))
            if name in MAIN and place != "aside":
                place = "main"
            if place == "main" or words & TEXT_NAMES:
                words.discard("header")
            if name in ASIDE and not (name == "header" and place == "main"):
                place = "aside"
            own_names = frozenset(words & ASIDE_NAMES | ({name} if name == "form" else set()))
            open_names.update(own_names)
            n_open[name] += 1
            open_elements.append((name, place, own_names or names, own_names))
        elif n_open[name]:
            while close_element() != name:
                pass
    add(page[at:])
    end_block()
    share = lambda names: min((named_words[name] / plain for name in names), default=1.0) if plain else 1.0
    return [Block(*block, share(names)) for *block, names in blocks]


def features(blocks: list[tuple[int, int, str, float]]) -> np.ndarray:
    """For each block ``(words, words in links, place, share)``: its words, its link density,
    both of the block before and after (0 where there is none), its place and share."""
    own = np.array([[words, min(1, linked / words)] for words, linked, *_ in blocks], dtype=float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([{"aside": -1, "main": 1}.get(place, 0) for _, _, place, _ in blocks], dtype=float)
    return np.column_stack([own, around[:-2], around[2:], place, [share for *_, share in blocks]])


Tree = tuple  # (label,) or (column, limit, tree up to the limit, tree above it)


def grow(x: np.ndarray, y: np.ndarray, depth: int = 12) -> Tree:
    """A decision tree that splits where the Gini impurity falls most."""
    label = bool(2 * y.sum() >= len(y))
    if depth == 0 or y.all() or not y.any():
        return (label,)
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            sides = y[x[:, column] <= limit], y[x[:, column] > limit]
            best = min(best, (sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), column, limit), key=lambda b: b[0])
    _, column, limit = best
    if column is None:
        return (label,)
    low = x[:, column] <= limit
    return (column, limit, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1))


def classify(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The tree's label for each row of features."""
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    column, limit, low, high = tree
    return np.where(x[:, column] <= limit, classify(low, x), classify(high, x))


@cache
def trained_tree() -> Tree:
    x = np.vstack([features([(*block[1:], 1.0)[:4] for block in page]) for page in LABELLED])
    return grow(x, np.array([block[0] for page in LABELLED for block in page], dtype=bool))


def main_text(page: str, tree: Tree) -> str:
    """The blocks of a page that the tree takes for main text, one on each line."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    kept = classify(tree, features([(block.words, block.linked, block.place, block.share) for block in blocks]))
    return "\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract(page: Column) -> Column:
    """The main text of each HTML page; empty for NULL, empty and textless pages."""
    tree = trained_tree()

    @arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(value.decode("utf-8", "replace"), tree) for value in utf8_texts(pages)], pa.string())

    return texts(page)


def extract_pages(pages: DataFrame, html_col: str = "html", text_col: str = "text", n_chars_col: str = "n_chars") -> DataFrame:
    """``pages`` with the main text and its length in characters in place of the HTML.
    Columns of ``pages`` that have the names of the new ones are replaced. Repeated rows
    are each returned, and an empty table gives an empty result."""
    new = {html_col.lower(), text_col.lower(), n_chars_col.lower()}
    rest = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]
    found = pages.select(*rest, extract(F.col(f"`{html_col}`")).alias(text_col))
    return found.withColumn(n_chars_col, F.char_length(F.col(f"`{text_col}`")).cast("long"))
