"""Main text of web pages, block by block.

A page is read as a flat list of text blocks, without building a tree. Each
block is described by its word count and link density, those of its neighbours,
and whether it lies in a part that is marked as article or as page furniture. A
decision tree, trained on the small labelled table below, keeps or drops it.

Marks are hints. A form, or a part whose name sounds like page furniture, that
holds more than half of the page's own text is a wrapper around the page. Where
an article part holds most of that text, what stands beside it does not belong
to it. Elements left open hide what browsers hide, and no more.
"""

from __future__ import annotations

import re
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table

# Elements whose contents are never text of the page: these take in everything up to their end tag or the
# end of the page ...
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
# ... and these hide their contents only if they are closed.
_END = re.compile(r"</(template|noscript|select|button|svg|object)\s*>", re.IGNORECASE)
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""")
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements that run within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
SPACING = frozenset("br td th".split())
# Elements, and names in class, id and role, that set parts of a page apart.
ARTICLE_TAGS = frozenset("article main".split())
FURNITURE_TAGS = frozenset("nav aside footer form menu dialog".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disclaimer footer gdpr header login masthead menu nav navbar navigation newsletter notice "
    "pagination popup promo promotion related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
_NOT_ITSELF = frozenset("has no with without".split())
# Of these, names that an article's own heading bears, and whole names that say what a part holds.
HEADING_NAMES = frozenset("header masthead".split())
GUEST_NAMES = frozenset("ad ads advertisement comments promo related replies sponsored".split())
GUEST_TAGS = frozenset("aside dialog footer menu nav".split())
# Names that on an article itself tell what stands beside it.
LAYOUT_NAMES = frozenset("banner footer header menu nav navbar sidebar toolbar".split())
_HOLDERS = frozenset("div section table ul ol dl header figure fieldset center blockquote".split()) \
    | ARTICLE_TAGS | FURNITURE_TAGS


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    words: int
    linked: int
    article: int
    furniture: bool
    heading: bool
    item: bool


#: Labelled blocks. Words and share of linked words of the block, the one before and the one after;
#: then 1 if inside an article part (-1 if beside the page's article), inside page furniture, a heading;
#: last 1 if it is main text. The neighbours of a list item are those of its list.
LABELLED_BLOCKS = (
    # articles: long and short paragraphs, headings, link-rich paragraphs
    (85, .00, 60, .00, 90, .00, 1, 0, 0, 1), (1, .00, 70, .00, 45, .00, 1, 0, 0, 1),
    (9, .00, 4, 1.0, 50, .00, 1, 0, 1, 1), (3, .00, 2, .00, 2, .00, 1, 0, 0, 1),
    (30, .60, 40, .00, 25, .10, 1, 0, 0, 1), (12, .00, 9, .00, 12, .40, 1, 0, 0, 1),
    (2, 1.0, 60, .00, 70, .00, 1, 0, 0, 1), (150, .05, 0, .00, 0, .00, 1, 0, 0, 1),
    (5, .00, 0, .00, 0, .00, 1, 0, 1, 1), (240, .00, 12, .00, 8, .50, 1, 0, 0, 1),
    # menus, adverts, notices, comments and footers, inside articles or not
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0, 0), (12, .00, 1, 1.0, 9, .00, 0, 1, 0, 0),
    (14, .00, 80, .00, 0, .00, 0, 1, 0, 0), (60, .00, 75, .00, 40, .00, 0, 1, 0, 0),
    (25, .20, 90, .00, 60, .00, 1, 1, 0, 0), (110, .00, 8, .00, 95, .00, 0, 1, 0, 0),
    (3, .00, 50, .00, 12, .00, 1, 1, 1, 0), (40, .00, 30, .00, 0, .00, 1, 1, 0, 0),
    (2, .00, 100, .00, 2, 1.0, 0, 1, 1, 0), (180, .00, 20, .00, 15, .00, 0, 1, 0, 0),
    # pages without such marks: paragraphs stand among text, furniture among links and short lines
    (45, .00, 60, .00, 55, .00, 0, 0, 0, 1), (22, .05, 48, .00, 70, .02, 0, 0, 0, 1),
    (18, .00, 35, .00, 3, .80, 0, 0, 0, 1), (70, .10, 3, 1.0, 65, .00, 0, 0, 0, 1),
    (8, .00, 2, 1.0, 60, .00, 0, 0, 1, 1), (6, .00, 55, .00, 40, .00, 0, 0, 0, 1),
    (120, .02, 0, .00, 0, .00, 0, 0, 0, 1), (16, .00, 7, .00, 52, .00, 0, 0, 0, 1),
    (5, .00, 45, .00, 80, .00, 0, 0, 1, 1), (33, .15, 28, .00, 5, .00, 0, 0, 0, 1),
    (4, .00, 0, .00, 40, .00, 0, 0, 1, 1), (6, .00, 3, 1.0, 25, .05, 0, 0, 1, 1),
    (3, .00, 2, .00, 60, .00, 0, 0, 1, 1), (7, .00, 5, .80, 110, .00, 0, 0, 1, 1),
    (2, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0, 0), (4, .75, 1, 1.0, 2, 1.0, 0, 0, 0, 0),
    (5, .00, 2, 1.0, 3, 1.0, 0, 0, 0, 0), (20, .90, 5, 1.0, 8, .80, 0, 0, 0, 0),
    (7, .00, 3, .00, 2, .50, 0, 0, 0, 0), (40, .85, 3, .00, 35, .90, 0, 0, 0, 0),
    (3, .00, 4, .00, 0, .00, 0, 0, 0, 0), (9, .50, 50, .00, 2, 1.0, 0, 0, 0, 0),
    (4, .00, 1, 1.0, 2, .00, 0, 0, 1, 0), (6, .00, 5, .60, 0, .00, 0, 0, 0, 0),
    (2, 1.0, 0, .00, 3, .00, 0, 0, 0, 0), (1, 1.0, 60, .00, 0, .00, 0, 0, 0, 0),
    (1, .00, 45, .00, 40, .00, 0, 0, 0, 1), (2, .00, 60, .00, 30, .00, 0, 0, 0, 1),
    (1, .00, 35, .00, 70, .00, 0, 0, 0, 1), (4, .00, 25, .00, 0, .00, 0, 0, 0, 1),
    (5, 1.0, 0, .00, 40, .00, 0, 0, 0, 0), (3, .70, 70, .00, 30, .00, 0, 0, 0, 0),
    (6, 1.0, 90, .00, 0, .00, 0, 0, 0, 0), (1, 1.0, 0, .00, 8, .00, 0, 0, 0, 0),
    # beside the page's article
    (18, .00, 80, .00, 0, .00, -1, 0, 0, 0), (45, .00, 60, .00, 55, .00, -1, 0, 0, 0),
    (7, .00, 0, .00, 90, .00, -1, 0, 1, 0), (120, .02, 0, .00, 0, .00, -1, 0, 0, 0),
    (25, .05, 48, .00, 70, .02, -1, 0, 0, 0), (4, .00, 30, .00, 40, .00, -1, 0, 0, 0),
)


@cache
def block_tree() -> tuple:
    """The decision tree grown from the labelled blocks: (feature, limit, low side, high side) or a label."""
    table = np.array(LABELLED_BLOCKS, dtype=float)

    def impurity(labels: np.ndarray) -> float:
        share = labels.mean()
        return len(labels) * share * (1 - share)

    def grow(rows: np.ndarray, depth: int) -> tuple | bool:
        labels = rows[:, -1]
        if depth == 0 or labels.min() == labels.max():
            return bool(labels.mean() >= 0.5)
        splits = []
        for feature in range(rows.shape[1] - 1):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] < limit
                splits.append((impurity(labels[low]) + impurity(labels[~low]), -abs(feature - 7), feature, limit))
        if not splits:
            return bool(labels.mean() >= 0.5)
        _, _, feature, limit = min(splits)
        low = rows[:, feature] < limit
        return feature, float(limit), grow(rows[low], depth - 1), grow(rows[~low], depth - 1)

    return grow(table, 6)


def _part_of(tag: str, marks: str, around: list[str]) -> str:
    """What an element opens: an article part, furniture, guest furniture, a suspect wrapper, or '' for neither.

    ``around`` has the kinds of the parts that hold it. Names of wrappers often
    tell the page's layout, so an article inside furniture is an article again;
    only guests, such as comments and related pages, keep the articles they hold.
    """
    if tag == "main":
        return "article"
    if tag in GUEST_TAGS:
        return "guest"
    inside_article = "article" in around
    if tag == "header" and not inside_article:
        return "furniture"
    kind = "article" if tag in ARTICLE_TAGS else "suspect" if tag in FURNITURE_TAGS else ""
    is_article = kind == "article"
    if is_article and next((k for k in reversed(around) if k in ("article", "guest")), kind) == "guest":
        return "guest"
    for found in _MARKS.finditer(marks) if marks and tag not in ("body", "html") else ():
        for name in (found[2] or found[3] or found[4] or "").lower().split():
            # Longer names on an article tell its topic or layout.
            pieces = [name] if is_article else re.split(r"[^a-z]+", name)
            known = FURNITURE_NAMES.intersection(pieces)
            if inside_article:
                known -= HEADING_NAMES
            if is_article:
                known -= LAYOUT_NAMES
            if pieces[0] not in _NOT_ITSELF and known:
                return "guest" if name in GUEST_NAMES else "suspect"
    return kind


def _settle_suspects(kinds: list[str], blocks: list[tuple[list[int], int]]) -> None:
    """Turn each suspect part into furniture, or into none if it holds most of the page's own text.

    ``blocks`` lists the parts around each block, and how many of its words are no links.
    """
    held, total = [0] * len(kinds), 0
    for parts, words in blocks:
        if not any(kinds[p] in ("guest", "furniture") for p in parts):
            total += words
            for part in parts:
                held[part] += words
    for part, kind in enumerate(kinds):
        if kind == "suspect":
            kinds[part] = "" if 2 * held[part] > total else "furniture"


@cache
def _closed(tag: str) -> re.Pattern:
    return re.compile(rf"<{tag}\b(?:[^>]*[^>/])?>.*?</{tag}\s*>", re.DOTALL | re.IGNORECASE)


def _visible(html: str) -> str:
    """A page without the elements that show no text."""
    html = _HIDDEN.sub(" ", html)
    for tag in sorted({end[1].lower() for end in _END.finditer(html)}):
        # Behind the last end tag nothing is closed, so nothing there needs a search.
        last = max((end.end() for end in _END.finditer(html) if end[1].lower() == tag), default=0)
        html = _closed(tag).sub(" ", html[:last]) + html[last:]
    return html


def text_blocks_of(html: str) -> list[Block]:
    """All non-empty text blocks of a page in order, with white space made single."""
    html = _visible(html)
    found_blocks: list[tuple[str, int, bool, bool, list[int]]] = []
    pieces: list[tuple[str, bool]] = []
    kinds: list[str] = []                  # of all parts of the page
    open_parts: list[tuple[str, int]] = []  # tags and places in kinds
    marked: list[int] = []                 # those of them that are of some kind
    linked, heading, item, at = False, False, False, 0

    def close() -> None:
        text = " ".join("".join(p for p, _ in pieces).split())
        if text:
            found_blocks.append((text, sum(len(p.split()) for p, link in pieces if link), heading, item, list(marked)))
        pieces.clear()

    for found in _TAG.finditer(html):
        if found.start() > at:
            pieces.append((unescape(html[at:found.start()]), linked))
        at = found.end()
        tag = (found[2] or "").lower()
        if tag == "a":
            linked = not found[1]
        if not tag or tag in INLINE:
            continue
        if tag in SPACING:
            pieces.append((" ", False))
            continue
        close()
        heading = not found[1] and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        item = not found[1] and tag == "li"
        if tag in _HOLDERS:
            linked = False
            if not found[1]:
                open_parts.append((tag, len(kinds)))
                kinds.append(_part_of(tag, found[3], [kinds[part] for part in marked]))
                if kinds[-1]:
                    marked.append(len(kinds) - 1)
            else:
                for i in range(len(open_parts) - 1, -1, -1):
                    if open_parts[i][0] == tag:
                        while marked and marked[-1] >= open_parts[i][1]:
                            marked.pop()
                        del open_parts[i:]
                        break
    pieces.append((unescape(html[at:]), linked))
    close()

    sizes = [text.count(" ") + 1 for text, *_ in found_blocks]
    _settle_suspects(kinds, [(b[4], max(0, size - b[1])) for b, size in zip(found_blocks, sizes)])
    around = [[kinds[part] for part in b[4] if kinds[part]] for b in found_blocks]
    furniture = [bool(k) and k[-1] != "article" for k in around]
    own = sum(size for size, aside in zip(sizes, furniture) if not aside)
    inside = sum(size for size, aside, k in zip(sizes, furniture, around) if not aside and "article" in k)
    beside = -1 if 2 * inside > own else 0
    return [Block(text, size, links, 1 if "article" in k else beside, aside, is_heading, is_item)
            for (text, links, is_heading, is_item, _), size, k, aside in zip(found_blocks, sizes, around, furniture)]


def _neighbours(blocks: list[Block]) -> list[tuple[int, float]]:
    """Words and link density of the block before each block; list items look past their list."""
    seen, before = [], (0, 0.0)
    for i, block in enumerate(blocks):
        if i and not (block.item and blocks[i - 1].item):
            before = blocks[i - 1].words, min(1.0, blocks[i - 1].linked / blocks[i - 1].words)
        seen.append(before)
    return seen


def main_text(html: str | None) -> str:
    """The blocks that the tree keeps, joined by empty lines; '' for NULL, empty and textless pages."""
    blocks = text_blocks_of(html or "")
    kept = []
    for block, before, after in zip(blocks, _neighbours(blocks), reversed(_neighbours(blocks[::-1]))):
        features = (block.words, min(1.0, block.linked / block.words), *before, *after,
                    block.article, block.furniture, block.heading)
        node = block_tree()
        while not isinstance(node, bool):
            node = node[2] if features[node[0]] < node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(html: Column) -> Column:
    """Main text of an HTML column."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
