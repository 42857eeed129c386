"""Main text of web pages, by classifying flat text blocks.

A page is cut into blocks of text at block-level tags. Each block is described by its
number of words and share of linked words, by those of its neighbours, by the region of
the page it stands in, and by whether an element around it is named like page furniture.
A decision tree, trained on the small labelled table below,
tells article text from menus, notices, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never page text.
_HIDDEN = "script|style|noscript|template|title|textarea|select|button|svg|iframe|object|canvas|math"
# A tag's attributes. A quote opens a value right after "=" only; elsewhere it is a character like any other.
_ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/>]){_ATTRIBUTES}(?<=/)>"  # closes itself
    rf"|<({_HIDDEN})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_HIDDEN_END = re.compile(rf"(?:-->|</(?:{_HIDDEN})\s*>)\Z", re.IGNORECASE)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MAIN, _OPEN, _SIDE = 2, 1, 0  # regions: article, none in particular, page furniture
_SIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
_SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscri\w*|signup|login|share|sharing|social|related|recommend\w*|comments?|repl(?:y|ies)|disqus|sidebar|"
    r"menu|nav\w*|breadcrumbs?|footer|header|masthead|widget|toolbar|pag(?:er|ination)|tags|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names that say what an element holds or lacks, not what it is.
_HOLDS = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]\S*", re.IGNORECASE)
# Ids and labels of sections repeat their headings, which may be about anything; these are furniture still.
_SIDE_SECTIONS = re.compile(r"comments?|disqus_thread|newsletter|sidebar|cookie-(?:notice|consent)", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAMED = re.compile(r"\b(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# How an element's name counts: not at all, as furniture, or as furniture around an <article>,
# which is then the page's text if no other is.
_PLAIN, _FURNITURE, _WRAPPED = 0, 1, 2

# Labelled blocks: region; words and link share of the block, the one before and the one
# after; 1 if the block is main text.
LABELLED_BLOCKS = (
    (2, 9, 0.0, 6, 1.0, 80, 0.0, 1), (2, 80, 0.0, 9, 0.0, 60, 0.0, 1), (2, 1, 0.0, 40, 0.0, 55, 0.0, 1),
    (2, 60, 0.1, 80, 0.0, 12, 0.0, 1), (2, 3, 1.0, 30, 0.0, 45, 0.0, 1), (2, 14, 0.5, 2, 0.0, 9, 1.0, 1),
    (2, 2, 0.0, 1, 0.0, 1, 0.0, 1), (2, 25, 0.0, 0, 0.0, 0, 0.0, 1), (2, 5, 0.0, 12, 0.0, 15, 0.0, 1),
    (0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 12, 0.0, 1, 1.0, 9, 0.0, 0),
    (0, 45, 0.0, 1, 1.0, 9, 0.0, 0), (0, 70, 0.0, 60, 0.0, 40, 0.0, 0), (0, 20, 0.2, 60, 0.0, 0, 0.0, 0),
    (0, 3, 0.0, 2, 0.0, 4, 0.0, 0), (0, 8, 1.0, 8, 1.0, 8, 1.0, 0), (0, 120, 0.05, 30, 0.0, 25, 0.0, 0),
    (1, 90, 0.0, 8, 0.0, 70, 0.0, 1), (1, 40, 0.05, 90, 0.0, 60, 0.0, 1), (1, 25, 0.0, 60, 0.0, 30, 0.0, 1),
    (1, 8, 0.0, 2, 1.0, 75, 0.0, 1), (1, 6, 0.0, 50, 0.0, 64, 0.0, 1), (1, 12, 0.0, 45, 0.1, 38, 0.0, 1),
    (1, 30, 0.2, 25, 0.0, 20, 0.1, 1), (1, 22, 0.0, 3, 0.0, 2, 1.0, 1), (1, 18, 0.1, 35, 0.0, 4, 1.0, 1),
    (1, 2, 1.0, 0, 0.0, 18, 0.0, 0), (1, 6, 1.0, 3, 1.0, 60, 0.0, 0), (1, 3, 1.0, 40, 0.0, 0, 0.0, 0),
    (1, 1, 1.0, 70, 0.0, 55, 0.0, 0), (1, 10, 0.9, 50, 0.0, 45, 0.0, 0), (1, 4, 0.8, 20, 0.0, 90, 0.0, 0),
    (1, 2, 1.0, 2, 1.0, 3, 1.0, 0), (1, 5, 1.0, 0, 0.0, 2, 1.0, 0), (1, 4, 0.0, 2, 1.0, 3, 1.0, 0),
    (1, 20, 0.9, 15, 0.8, 18, 0.9, 0), (1, 35, 0.8, 2, 1.0, 30, 0.7, 0), (1, 6, 0.0, 3, 0.0, 4, 0.0, 0),
    (1, 3, 0.0, 5, 0.0, 2, 1.0, 0), (1, 8, 0.0, 4, 1.0, 0, 0.0, 0), (1, 9, 0.7, 60, 0.0, 6, 1.0, 0),
)

# The same for blocks in an element named like furniture: long text next to long text is an article's.
LABELLED_NAMED_BLOCKS = (
    (2, 9, 0.0, 80, 0.0, 60, 0.0, 0), (2, 17, 0.0, 9, 0.0, 0, 0.0, 0), (2, 35, 0.0, 70, 0.0, 90, 0.0, 0),
    (2, 70, 0.0, 3, 0.0, 4, 0.0, 0), (2, 300, 0.0, 4, 0.0, 6, 0.0, 0), (2, 90, 0.9, 80, 0.0, 70, 0.0, 0),
    (2, 90, 0.0, 80, 0.0, 5, 0.0, 1), (2, 80, 0.0, 4, 0.0, 75, 0.0, 1), (2, 55, 0.05, 150, 0.0, 120, 0.0, 1),
    (1, 13, 0.0, 0, 0.0, 1, 1.0, 0), (1, 6, 0.5, 40, 0.0, 45, 0.0, 0), (1, 35, 0.0, 60, 0.0, 80, 0.0, 0),
    (1, 70, 0.0, 3, 0.0, 2, 1.0, 0), (1, 250, 0.0, 6, 0.0, 3, 0.0, 0), (1, 70, 0.9, 60, 0.9, 65, 0.9, 0),
    (1, 75, 0.0, 80, 0.0, 4, 0.0, 1), (1, 65, 0.0, 5, 0.0, 70, 0.0, 1), (1, 55, 0.1, 170, 0.0, 90, 0.0, 1),
)


def grow_tree(rows, least: int = 2):
    """A decision tree for rows of numbers ending in a 0/1 label: ``(feature, limit, low, high)`` or a label."""
    ones = sum(r[-1] for r in rows)
    if ones in (0, len(rows)) or len(rows) < least:
        return int(2 * ones >= len(rows))
    impurity = lambda part: (n := sum(r[-1] for r in part)) * (len(part) - n) / len(part)
    best = None
    for k in range(len(rows[0]) - 1):
        values = sorted({r[k] for r in rows})
        for limit in ((a + b) / 2 for a, b in zip(values, values[1:])):
            low, high = [r for r in rows if r[k] <= limit], [r for r in rows if r[k] > limit]
            cost = impurity(low) + impurity(high)
            if best is None or cost < best[0] - 1e-12:
                best = cost, k, limit, low, high
    if best is None:
        return int(2 * ones >= len(rows))
    _, k, limit, low, high = best
    return k, limit, grow_tree(low, least), grow_tree(high, least)


@cache
def block_tree():
    """Decides by the name first (the last feature), then by the rest."""
    return len(LABELLED_BLOCKS[0]) - 1, 0.5, grow_tree(LABELLED_BLOCKS), grow_tree(LABELLED_NAMED_BLOCKS)


def _decide(tree, features) -> int:
    while not isinstance(tree, int):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def _is_furniture(tag: str, attributes: str) -> bool:
    """Whether an element's names are those of page furniture."""
    names = [(kind.lower(), a or b or c) for kind, a, b, c in _NAMED.findall(attributes)]
    if tag in _HEADINGS or tag == "section":
        titles = [name for kind, name in names if kind in ("id", "aria-label")]
        if tag == "section" and any(map(_SIDE_SECTIONS.fullmatch, titles)):
            return True
        names = [(kind, name) for kind, name in names if kind in ("class", "role")]
    joined = " ".join(name for _, name in names)
    return bool(joined and _SIDE_NAMES.search(joined) and _SIDE_NAMES.search(_HOLDS.sub("", joined)))


def _region(tag: str, attributes: str, outer: tuple[int, int]) -> tuple[int, int]:
    """The region that an element opens inside ``outer``, and how names count there."""
    region, named = outer
    if region == _SIDE or tag in _SIDE_TAGS or (tag == "header" and region != _MAIN):
        return _SIDE, named
    if tag == "main":
        return _MAIN, _PLAIN
    if attributes and tag not in ("body", "html") and _is_furniture(tag, attributes):
        named = _FURNITURE
    elif tag == "article" and named == _FURNITURE and region != _MAIN:
        named = _WRAPPED
    return (_MAIN if tag == "article" else region), named


def text_blocks(page: str) -> list[tuple[tuple[int, int], int, float, str]]:
    """The page's blocks in order: region and how names count, words, share of linked words, text."""
    blocks: list[tuple[tuple[int, int], int, float, str]] = []
    stack: list[tuple[str, tuple[int, int]]] = []
    parts: list[str] = []
    region, linked, in_link, at = (_OPEN, _PLAIN), 0, False, 0
    opened: Counter[str] = Counter()  # the tags in the stack
    last = page.rfind(">") + 1  # no tag ends beyond it, so none is looked for there

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append((region, len(words), min(linked / len(words), 1.0), " ".join(words)))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page, 0, last):
        if token.start() > at:
            text = page[at : token.start()]
            parts.append(text)
            if in_link:
                linked += len(text.split())
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            if at == last and (token[1] or token[0].startswith("<!--")) and not _HIDDEN_END.search(token[0]):
                at = len(page)  # hidden to the page's end
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                parts.append(" ")
            if tag in _VOID or tag == "a" or not (token[4] or token[2]):
                continue
            if not token[2] and _region(tag, token[4], region) == region:
                continue
            if token[2] and not opened[tag]:
                continue
        close()
        if token[2]:
            while opened[tag]:
                name, region = stack.pop()
                opened[name] -= 1
                if name == tag:
                    break
        elif tag not in _VOID and tag not in ("html", "body"):
            inner = _region(tag, token[4], region)
            if tag not in ("p", "li") or inner != region:
                stack.append((tag, region))
                opened[tag] += 1
                region = inner
    parts.append(page[at:])
    close()
    return blocks


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by empty lines; empty if there are none."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *((words, links) for _, words, links, _ in blocks), (0, 0.0)]
    tree = block_tree()
    # A wrapped article beside a plain one is a teaser or a comment.
    furniture = {_FURNITURE} | ({_WRAPPED} if any(place == (_MAIN, _PLAIN) for place, *_ in blocks) else set())
    return "\n\n".join(
        text
        for k, ((region, named), words, links, text) in enumerate(blocks)
        if _decide(tree, (region, words, links, *sizes[k], *sizes[k + 2], named in furniture))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Append ``text``, the main text of each whole ``html``, to ``pages``.

    Character references are decoded and white space inside a block becomes one space. A
    null or blank page gives an empty text. Unclosed and unknown tags are accepted. A column
    already named ``text`` is replaced; an empty table stays empty.
    """

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(lambda p: main_text(p) if isinstance(p, str) else "").astype(object)

    return pages.withColumn("text", extract(F.col("html").cast("string")))
