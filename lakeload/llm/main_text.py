"""The main text of web pages, from flat text blocks and a decision tree.

A page is cut into blocks of text at its block-level tags. Each block is described by its number of words and
its link density, by those of the blocks before and after it, and by the page region it lies in. A decision
tree, trained on the small labelled table below, says which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>|<[!?/][^>]*>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_FORM_END = re.compile("</form", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Elements within a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text.
SKIPPED = set("canvas iframe math noscript object script style svg template textarea title".split())
#: Elements, and parts of class, id and role names, that stand for something other than the article.
ASIDE_TAGS = set("aside button dialog footer form head header label menu nav option select".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement alert alerts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
MAIN_TAGS = {"article", "main"}
MAIN_NAMES = {"article", "content", "entry", "main", "post", "story"}
#: Names of what readers wrote; an article inside is theirs.
READER_NAMES = set("comment comments disqus replies reply".split())
#: Words of names that tell a state or a layout ("has-sidebar", "comments-open"), not what the element is.
STATES = set("closed disabled enabled has hide is no off on open show with without".split())

#: Labelled blocks: words, link density; the same of the block before and the block after; region (1 article,
#: -1 other parts, 0 not marked); whether the block is main text.
LABELLED_BLOCKS = [
    # in a marked article: headings, long and short paragraphs, paragraphs with links
    (8, 0.0, 0, 0.0, 60, 0.0, 1, 1),
    (60, 0.0, 8, 0.0, 45, 0.1, 1, 1),
    (1, 0.0, 30, 0.0, 25, 0.0, 1, 1),
    (3, 0.0, 3, 0.0, 0, 0.0, 1, 1),
    (25, 0.4, 40, 0.0, 30, 0.0, 1, 1),
    (6, 1.0, 50, 0.0, 40, 0.0, 1, 1),
    (12, 0.0, 2, 1.0, 50, 0.0, 1, 1),
    (5, 0.0, 40, 0.0, 2, 1.0, 1, 1),
    (2, 0.0, 0, 0.0, 0, 0.0, 1, 1),
    (14, 0.2, 2, 0.0, 1, 0.0, 1, 1),
    (9, 0.3, 1, 0.0, 4, 0.0, 1, 1),
    (4, 0.5, 12, 0.2, 6, 0.1, 1, 1),
    (20, 0.15, 0, 0.0, 3, 0.3, 1, 1),
    (3, 0.3, 2, 0.0, 2, 0.4, 1, 1),
    (7, 0.8, 9, 0.1, 12, 0.0, 1, 1),
    (11, 0.0, 5, 1.0, 0, 0.0, 1, 1),
    (6, 0.1, 3, 0.4, 5, 0.8, 1, 1),
    # lists of links in an article
    (2, 1.0, 2, 1.0, 2, 1.0, 1, 0),
    (4, 1.0, 3, 1.0, 5, 1.0, 1, 0),
    (3, 0.9, 4, 1.0, 2, 1.0, 1, 0),
    # menus, adverts, notices, comments and footers in parts marked as such
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0),
    (14, 0.0, 1, 1.0, 9, 0.0, -1, 0),
    (45, 0.0, 20, 0.0, 30, 0.0, -1, 0),
    (80, 0.0, 60, 0.0, 12, 0.0, -1, 0),
    (12, 0.0, 50, 0.0, 0, 0.0, -1, 0),
    (6, 0.3, 10, 0.0, 3, 0.0, -1, 0),
    (30, 0.2, 2, 1.0, 25, 0.0, -1, 0),
    (60, 0.0, 80, 0.0, 70, 0.0, -1, 0),
    (25, 0.0, 40, 0.0, 25, 0.0, -1, 0),
    (90, 0.0, 8, 0.0, 30, 0.1, -1, 0),
    (8, 0.0, 30, 0.0, 60, 0.0, -1, 0),
    (20, 0.1, 35, 0.0, 45, 0.0, -1, 0),
    (3, 0.0, 25, 0.0, 22, 0.0, -1, 0),
    # unmarked parts: running text, and short blocks beside it
    (70, 0.0, 10, 0.0, 50, 0.0, 0, 1),
    (35, 0.1, 40, 0.0, 60, 0.0, 0, 1),
    (18, 0.0, 30, 0.0, 20, 0.0, 0, 1),
    (12, 0.2, 45, 0.0, 30, 0.1, 0, 1),
    (8, 0.0, 2, 1.0, 60, 0.0, 0, 1),
    (4, 0.0, 35, 0.0, 40, 0.0, 0, 1),
    (7, 0.0, 25, 0.0, 3, 0.0, 0, 1),
    (55, 0.0, 3, 1.0, 2, 1.0, 0, 1),
    # unmarked parts: headings, short as they are, stand before running text
    (2, 0.0, 1, 1.0, 40, 0.0, 0, 1),
    (3, 0.0, 0, 0.0, 45, 0.0, 0, 1),
    (2, 0.0, 50, 0.0, 35, 0.0, 0, 1),
    # unmarked parts: links, and short blocks among short ones
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0),
    (5, 0.9, 50, 0.0, 3, 1.0, 0, 0),
    (20, 0.8, 3, 1.0, 15, 0.9, 0, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0),
    (2, 0.0, 4, 0.0, 3, 0.0, 0, 0),
    (6, 0.0, 3, 0.0, 2, 0.5, 0, 0),
    (4, 0.6, 6, 0.0, 0, 0.0, 0, 0),
    (1, 0.0, 2, 1.0, 0, 0.0, 0, 0),
    (1, 1.0, 0, 0.0, 45, 0.0, 0, 0),
    (2, 1.0, 40, 0.0, 2, 1.0, 0, 0),
]


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree (feature, limit, tree up to the limit, tree above it), split by Gini impurity until pure."""
    if len(set(labels)) == 1:
        return bool(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit, low
    if best is None:  # equal rows with different labels
        return bool(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, float(limit), grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


@cache
def block_tree() -> tuple | bool:
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_main(tree: tuple | bool, block: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if block[feature] <= limit else high
    return tree


def names_of(attributes: str) -> set[str]:
    """The words of an element's class, id and role names. An article's own header ("entry-header") counts as the article."""
    words: set[str] = set()
    for found in _NAMES.findall(attributes) if "=" in attributes else ():
        for name in "".join(found).split():
            parts = {part.lower() for part in _PARTS.findall(name)}
            if not parts & STATES:
                words |= parts - {"header"} if parts & MAIN_NAMES else parts
    return words


def region_of(tag: str, attributes: str, outer: int) -> int:
    """The region of an element: 1 article, 0 not marked, -1 other parts, -2 what readers wrote.

    Other parts stay so inside, but for an article in them: whether it is one is left to its blocks' words and links.
    An article's own header belongs to it.
    """
    if outer == -2 or tag == "body":
        return min(outer, 0)
    names = names_of(attributes)
    if names & READER_NAMES:
        return -2
    if outer < 0:
        return 0 if tag in MAIN_TAGS and not names & ASIDE_NAMES else outer
    own_header = tag == "header" and (outer > 0 or names & MAIN_NAMES)
    if names & ASIDE_NAMES or tag in ASIDE_TAGS and not own_header:
        return -1
    return 1 if tag in MAIN_TAGS or names & MAIN_NAMES else outer


def text_blocks(page: str) -> list[tuple[str, float, int]]:
    """(text, link density, region) of each block with text. White space is single spaces; references are decoded."""
    blocks: list[tuple[str, float, int]] = []
    open_tags: list[tuple[str, int, bool]] = []  # name, region, whether it is in a link
    parts: list[str] = []
    region = linked = at = form_end = 0
    links = False

    def close_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), min(1.0, linked / len(words)), max(region, -1)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked += len(text.split())

    while found := _TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in SKIPPED and not found[1] and not found[0].endswith("/>"):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            close_block()
        elif tag in ("br", "img"):
            parts.append(" ")
        if tag in VOID:
            continue
        if found[1]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    del open_tags[k:]
                    break
        else:
            if tag == "body":
                open_tags.clear()
            elif tag not in INLINE:  # a new block ends an open paragraph, and an item the one before it
                last = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] not in INLINE), -1)
                if last >= 0 and open_tags[last][0] in ("p", tag if tag in ("li", "td", "th", "tr", "dd", "dt", "option") else "p"):
                    del open_tags[last:]
            if tag == "a":  # a link ends at the next one
                open_tags = [(name, part, False) for name, part, _ in open_tags if name != "a"]
            _, around, linking = open_tags[-1] if open_tags else ("", 0, False)
            linking = linking or tag == "a" and "href" in (found[3] or "").lower()
            kind = tag
            if tag == "form" and at > form_end:  # a form around most of the page is its frame, not a part of it
                end = _FORM_END.search(page, at)
                form_end = end.start() if end else len(page)
                kind = "div" if 2 * (form_end - at) > len(page) else tag
            open_tags.append((tag, region_of(kind, found[3] or "", around), linking))
        outer = open_tags[-1][1] if open_tags else 0
        if outer != region:
            close_block()
            region = outer
        links = bool(open_tags) and open_tags[-1][2]
    add(page[at:])
    close_block()
    return blocks


def main_text(page: str) -> str:
    """The article's blocks in page order, one to a line."""
    blocks, tree = text_blocks(page), block_tree()
    shapes = [(0, 0.0), *((text.count(" ") + 1, density) for text, density, _ in blocks), (0, 0.0)]
    return "\n".join(text for k, (text, _, region) in enumerate(blocks) if is_main(tree, (*shapes[k + 1], *shapes[k], *shapes[k + 2], region)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text: the main text of every page, from its whole html. Null and empty pages have an empty text."""
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(_extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
