"""Main text of web pages from flat text blocks.

A page is read as a flat row of text blocks.  A decision tree decides block by
block whether it belongs to the article, from its place in the markup, its
number of words, its share of linked words and the same two figures of the
blocks before and after it.  The tree is trained on the small table below.  On
pages that do not mark their article, short lines stay with the text they stand in.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.sources.tables import table_path

# Places: -1 in a part marked as something else than the article, 1 in the
# article, 0 where the markup does not say.
# place, words, linked share, words and share before, words and share after, in the article
LABELLED_BLOCKS = [
    # menus, headers, footers, adverts, comments and the like, long or short
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 2, 1.0, 1, 1.0, 2, 1.0, 0), (-1, 14, 0.0, 2, 1.0, 8, 0.0, 0),
    (-1, 45, 0.0, 60, 0.0, 0, 0.0, 0), (-1, 90, 0.0, 70, 0.0, 80, 0.0, 0), (-1, 6, 0.0, 120, 0.0, 4, 0.5, 0),
    (-1, 3, 0.0, 30, 0.0, 25, 0.0, 0), (-1, 30, 0.2, 25, 0.0, 30, 0.1, 0),
    # articles that are marked as such: headings, long and short paragraphs
    (1, 7, 0.0, 5, 1.0, 80, 0.0, 1), (1, 1, 0.0, 0, 0.0, 60, 0.0, 1), (1, 85, 0.0, 8, 0.0, 90, 0.0, 1),
    (1, 2, 0.0, 75, 0.0, 3, 0.0, 1), (1, 3, 0.0, 2, 0.0, 12, 0.0, 1), (1, 60, 0.3, 50, 0.0, 40, 0.1, 1),
    (1, 12, 0.0, 10, 0.0, 20, 0.0, 1), (1, 1, 0.0, 1, 0.0, 1, 0.0, 1), (1, 5, 1.0, 70, 0.0, 60, 0.0, 1),
    (1, 25, 0.6, 40, 0.0, 35, 0.0, 1), (1, 4, 0.0, 3, 1.0, 2, 1.0, 1),
    (1, 40, 0.4, 12, 0.0, 8, 0.0, 1), (1, 12, 0.5, 3, 0.0, 5, 0.0, 1), (1, 8, 1.0, 20, 0.0, 6, 0.0, 1), (1, 9, 1.0, 0, 0.0, 0, 0.0, 1),
    (1, 30, 0.7, 2, 0.0, 1, 0.0, 1),
    # lists of links inside an article, such as its sources; menus there are marked as such
    (1, 3, 1.0, 4, 1.0, 3, 1.0, 1), (1, 5, 1.0, 2, 1.0, 4, 1.0, 1), (1, 2, 1.0, 6, 1.0, 2, 1.0, 1),
    # unmarked pages: text stands out by length and few links
    (0, 70, 0.0, 6, 0.0, 80, 0.0, 1), (0, 40, 0.1, 60, 0.0, 50, 0.0, 1), (0, 22, 0.0, 45, 0.0, 3, 0.0, 1),
    (0, 6, 0.0, 2, 1.0, 70, 0.0, 1), (0, 5, 0.0, 60, 0.0, 55, 0.0, 1), (0, 9, 0.0, 40, 0.0, 38, 0.0, 1),
    (0, 4, 0.0, 3, 0.0, 22, 0.0, 1), (0, 2, 0.0, 22, 0.0, 24, 0.0, 1),
    (0, 3, 0.0, 1, 1.0, 18, 0.0, 1), (0, 25, 0.0, 0, 0.0, 0, 0.0, 1), (0, 35, 0.2, 4, 0.0, 2, 1.0, 1),
    (0, 2, 1.0, 0, 0.0, 2, 1.0, 0), (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 12, 0.8, 10, 0.9, 14, 0.9, 0),
    (0, 3, 0.0, 2, 1.0, 2, 1.0, 0), (0, 4, 0.0, 3, 0.0, 2, 0.0, 0), (0, 40, 0.9, 5, 1.0, 30, 0.9, 0),
    (0, 1, 1.0, 1, 1.0, 10, 0.0, 0), (0, 2, 1.0, 20, 0.0, 1, 1.0, 0), (0, 3, 1.0, 2, 1.0, 25, 0.0, 0), (0, 2, 1.0, 4, 1.0, 0, 0.0, 0),
    (0, 6, 0.0, 3, 0.5, 5, 0.0, 0), (0, 5, 1.0, 50, 0.0, 4, 1.0, 0), (0, 7, 0.3, 8, 0.0, 4, 0.0, 0),
    # unmarked text with some links: the article's last lines before a menu, but not captions between texts
    (0, 5, 0.4, 20, 1.0, 1, 1.0, 1), (0, 13, 0.2, 3, 0.0, 8, 0.5, 1), (0, 14, 0.2, 3, 0.0, 5, 0.5, 1), (0, 8, 0.3, 3, 1.0, 2, 0.7, 1),
    (0, 13, 0.4, 20, 1.0, 2, 0.7, 1), (0, 40, 0.4, 20, 0.0, 3, 0.5, 1), (0, 12, 0.49, 0, 1.0, 80, 0.7, 1),
    (0, 14, 0.3, 20, 1.0, 3, 0.4, 0), (0, 4, 0.5, 0, 0.0, 20, 0.7, 0), (0, 13, 0.4, 0, 0.0, 20, 0.0, 0), (0, 40, 0.4, 20, 1.0, 12, 0.0, 0),
    (0, 13, 0.2, 3, 1.0, 40, 0.2, 0), (0, 5, 0.49, 20, 1.0, 3, 0.49, 0), (0, 1, 0.4, 45, 0.0, 40, 0.22, 0),
]

# Words that make a text where a page has short lines only.
SHORTEST_TEXT = 5

# Elements that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
# Of these, elements that hold a line or paragraph of what they stand in.
LINE_TAGS = frozenset("address blockquote caption center dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text of the page.
HIDDEN_TAGS = frozenset("button canvas datalist head iframe noscript object select svg template".split())
OTHER_TAGS = frozenset("aside dialog footer form menu nav".split())
ARTICLE_TAGS = frozenset(("article", "main"))
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form navigation search".split())
# Words in class and id names that mark parts beside the article.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice notification popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe subscription toolbar widget widgets".split())
# Names of adverts, which are also cut out of paragraphs.
ADVERT_NAMES = frozenset("ad ads advert advertisement adverts promo sponsor sponsored".split())
# Of the other names, those of parts that hold articles of their own, such as comments and teasers.
OTHER_ARTICLES = frozenset("comment comments disqus related".split())
# Elements that may stand in a head; any other tag and any text ends it, since </head> may be left out.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
# A start tag of one of these ends an open element of the same group.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "option": {"option"}}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-z!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text between two block-level tags.

    ``frames`` are the open parts that may either lie beside the article or be a
    frame around it, and ``box`` is the element whose lines these are.
    """

    place: int
    frames: tuple[int, ...] = ()
    box: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _beside(tag: str, more: str, in_article: bool) -> int:
    """-3 for a part that is surely beside the article, 0 for no such part.  A part
    told only by its name or by being a form may be a frame around the article: -1,
    or -2 if its name says that it holds other articles, so only <main> counts there.
    """
    if tag in OTHER_TAGS and tag != "form" or tag == "header" and not in_article:
        return -3
    found = -(tag == "form")
    if not more or tag in ARTICLE_TAGS or tag in ("body", "html"):
        return found
    for name, *values in _NAMES.findall(more):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id"):
            # Both cookieNotice and cookie-notice hold the word notice.
            words = OTHER_NAMES.intersection(_WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(values)).lower()))
            # A part named just sidebar is one; has-sidebar names a frame around it and the article.
            if words & OTHER_ARTICLES or "sidebar" in value.split():
                found = -2
            found = min(found, -bool(words))
        elif name == "role" and value == "form":
            found = min(found, -1)
        elif name == "role" and value in OTHER_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return -3
        elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return -3
    return found


def _cut_out(more: str) -> bool:
    """Whether an element within a line is an advert or not shown."""
    return _beside("span", more, True) == -3 or any(
        name.lower() in ("class", "id") and ADVERT_NAMES.intersection(_WORD.findall("".join(values).lower())) for name, *values in _NAMES.findall(more))


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order."""
    blocks, at = [Block(0)], 0
    stack: list[tuple] = []  # a tag and the state outside its element
    place, links, hidden, frames, box = 0, 0, False, (), 0  # place below -1 as in _beside
    held: dict[int, int] = {}  # words in each possible frame
    titled: set[int] = set()  # possible frames that hold the page's title

    def say(text: str) -> None:
        if hidden and stack[-1][0] == "head" and text.strip():
            close(len(stack) - 1)
        if text and not hidden:
            text = html.unescape(text) if "&" in text else text
            # A part's place is that of its text, so an advert inside a paragraph is cut out of it.
            if blocks[-1].place != max(place, -1) and text.strip():
                blocks.append(Block(max(place, -1), frames, box))
            blocks[-1].parts.append(text)
            if links:
                blocks[-1].linked += len(text.split())

    def close(depth: int) -> None:
        nonlocal place, links, hidden, frames, box
        _, place, links, hidden, frames, box = stack[depth]
        del stack[depth:]

    for found in _MARKUP.finditer(page):
        say(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag and not found["end"] and tag not in HEAD_TAGS and stack and stack[-1][0] == "head":
            close(len(stack) - 1)
        if tag == "br":
            say(" ")
        if tag in BLOCK_TAGS:
            blocks.append(Block(max(place, -1), frames, box))
        if not tag or tag in EMPTY_TAGS:
            continue
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
        else:
            ends = IMPLIED_ENDS.get(tag, ())
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in ends or stack[depth][0] == "p" and tag in BLOCK_TAGS:
                    close(depth)
                    break
                if stack[depth][0] in BLOCK_TAGS:
                    break
            stack.append((tag, place, links, hidden, frames, box))
            links += tag == "a"
            hidden = hidden or tag in HIDDEN_TAGS
            if tag not in BLOCK_TAGS:
                hidden = hidden or bool(found["more"]) and _cut_out(found["more"])
                continue
            if tag not in LINE_TAGS:
                box = found.start()
            if tag == "h1":
                titled.update(frames)
            beside = _beside(tag, found["more"], place > 0) if place > -3 else 0
            if beside:
                if place <= 0 and beside > -3:
                    frames = (*frames, found.start() * 2 + (beside == -2))
                place = min(place, beside)
            elif tag in ARTICLE_TAGS and place > (-3 if tag == "main" else -2):
                place = 1
        if tag in BLOCK_TAGS:
            blocks[-1].place, blocks[-1].frames, blocks[-1].box = max(place, -1), frames if place > -3 else (), box
    say(page[at:])
    blocks = [b for b in blocks if b.text()]
    if not any(b.place > 0 for b in blocks):
        # A part with most of the page's words is a frame; one that may hold other articles only if the title is in it.
        sizes = [b.text().count(" ") + 1 for b in blocks]
        for block, words in zip(blocks, sizes):
            for frame in block.frames:
                held[frame] = held.get(frame, 0) + words
        around = {f for f, words in held.items() if 2 * words > sum(sizes) and (f % 2 == 0 or f in titled)}
        for block in blocks:
            if block.frames and around.issuperset(block.frames):
                block.place = 0
    return blocks


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree as nested ``(column, limit, below, above)``; a leaf is the
    more frequent label.  Splits lower the Gini impurity most."""

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean()) if len(part) else 0.0

    if labels.min() == labels.max():
        return bool(labels[0])
    splits = [(impurity(labels[rows[:, c] < limit]) + impurity(labels[rows[:, c] >= limit]), c, limit)
              for c in range(rows.shape[1]) for limit in (np.unique(rows[:, c])[1:] + np.unique(rows[:, c])[:-1]) / 2]
    if not splits:
        return bool(labels.mean() >= 0.5)
    _, column, limit = min(splits)
    below = rows[:, column] < limit
    return column, limit, grow_tree(rows[below], labels[below]), grow_tree(rows[~below], labels[~below])


def trained_tree():
    table = np.array(LABELLED_BLOCKS, float)
    # Markup that names a block's place is surer than counts, so those rows count ten times.
    table = np.repeat(table, np.where(table[:, 0] == 0, 1, 10), axis=0)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(page: str, tree) -> str:
    """The article's blocks joined by line breaks; empty if the page has none."""
    blocks = text_blocks(page)
    texts = [b.text() for b in blocks]
    marked = any(b.place > 0 for b in blocks)
    figures = [(0, 0.0)]
    for block, text in zip(blocks, texts):
        words = text.count(" ") + 1
        figures.append((words, min(block.linked / words, 1.0)))
    figures.append((0, 0.0))
    kept, by_box = [], {}
    for i, block in enumerate(blocks):
        # Where an article is marked, unmarked text lies beside it.
        place = block.place or -int(marked)
        row, node = (place, *figures[i + 1], *figures[i], *figures[i + 2]), tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] < node[1] else node[3]
        kept.append(bool(node))
        if not place:
            words = by_box.setdefault(block.box, [0, 0])
            words[node] += row[1]
    most = max(by_box.values(), key=sum, default=None) if not any(kept) else None
    for i, block in enumerate(blocks):
        # Lines without many links stay with the text around them.  On a page of
        # short lines only, the text is where most of them are.
        if not marked and not block.place and not kept[i] and figures[i + 1][1] < 0.5:
            words = by_box[block.box]
            kept[i] = words[1] > words[0] or words is most and sum(words) >= SHORTEST_TEXT
    return "\n".join(text for text, keep in zip(texts, kept) if keep)


def extract_main_text(page: Column) -> Column:
    """Main text of an HTML column; NULL pages and pages without one give ''."""
    tree = trained_tree()

    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", tree) for p in pages], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
