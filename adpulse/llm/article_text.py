"""HTML extraction: the main text of a page from its flat text blocks.

A page is cut into text blocks at its block-level tags.  Each block is
described by its word count and link density, those of the blocks before and
after it, and the kind of container it stands in.  A decision tree, trained on
the small labelled table below, says which blocks are main text.

Containers are told by tags and by words in class, id and role.  Such words also
name layouts, as in ``content with-sidebar``: an element that holds most of a page's
words outside links is taken for one, and does not make its content an aside.

A null or empty page, and one without main text, give an empty text.  Pages
that repeat are each extracted.  Broken markup never fails: a tag without an
end is text, an unclosed element ends with its parent.  The time that a page takes
grows with its length, whatever its markup.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.tables import load

# Blocks labelled by hand (1: main text).  Columns: words and percent of words
# in links of the block before, the block itself and the block after; container
# (0 none, 1 article or main, 2 menu, footer, advert, form, comments and the
# like); label.
LABELLED_BLOCKS = """
0 0 6 100 9 0 2 0
0 0 1 100 1 100 2 0
1 100 1 100 1 100 2 0
1 100 12 0 9 0 2 0
9 0 25 0 80 0 2 0
120 0 40 0 0 0 2 0
80 0 7 14 0 0 2 0
60 0 90 2 70 0 2 0
12 0 11 0 95 0 1 1
11 0 95 0 3 0 1 1
95 0 3 0 60 0 1 1
60 0 2 0 44 1 1 1
44 1 160 4 8 50 1 1
0 0 240 0 0 0 1 1
70 0 9 100 65 0 1 1
30 0 14 60 52 0 1 1
12 0 1 0 6 0 1 1
2 0 2 0 3 0 1 1
5 0 4 0 130 0 1 1
130 0 6 0 5 0 1 1
7 0 3 0 0 0 1 1
0 0 5 0 7 0 1 1
6 0 8 0 2 0 1 1
3 100 7 0 4 0 1 1
150 0 4 0 140 0 1 1
3 0 2 0 150 0 1 1
8 0 7 0 6 0 1 1
4 0 6 10 3 100 1 1
60 0 5 100 6 100 1 0
5 100 6 100 7 100 1 0
7 100 8 100 4 100 1 0
6 100 4 100 55 0 1 0
9 100 12 100 3 0 1 0
5 0 3 100 4 100 1 0
80 0 7 100 50 0 1 1
50 0 4 100 60 0 1 1
60 0 3 100 80 0 1 1
90 0 12 100 40 0 1 1
40 0 8 100 0 0 1 1
60 0 50 0 6 100 1 1
7 100 60 0 50 0 1 1
70 0 110 0 95 0 2 0
110 0 95 0 40 0 2 0
45 0 60 3 0 0 2 0
200 0 38 0 52 0 2 0
0 0 75 0 9 0 2 0
33 0 140 2 61 0 2 0
58 0 31 0 47 5 2 0
160 0 48 0 0 0 2 0
0 0 3 100 4 100 0 0
4 100 5 100 3 100 0 0
3 100 8 90 70 0 0 0
5 100 4 0 6 100 0 0
6 100 7 0 2 100 0 0
2 0 3 0 2 0 0 0
0 0 4 0 3 100 0 0
3 0 5 0 0 0 0 0
90 0 3 0 0 0 0 0
8 100 85 1 90 0 0 1
85 1 90 0 4 0 0 1
90 0 35 3 70 0 0 1
70 0 28 0 6 100 0 1
35 3 120 8 0 0 0 1
0 0 60 0 0 0 0 1
64 0 12 0 88 0 0 1
88 0 6 0 75 2 0 1
5 100 22 0 48 0 0 1
45 5 30 70 20 80 0 0
20 80 40 65 8 100 0 0
"""

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead "
    "title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never page text.
SILENT_TAGS = frozenset("audio button canvas head iframe noscript object script select style svg template textarea title video".split())
ASIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in class, id and role that name parts around the article.
ASIDE_WORDS = (
    r"ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|"
    r"alert|popup|modal|overlay|newsletter|subscribe|signup|login|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|"
    r"sidebar|aside|widget|related|recommended|share|sharing|social|comments?|commentlist|replies|respond|disqus|footer|"
    r"header|masthead|toolbar|search|copyright|complementary|contentinfo"
)
ASIDE_NAMES = re.compile(rf"(?i)(?:^|[\s_-])(?:{ASIDE_WORDS})(?=$|[\s_-])")
# Names that are never those of a layout: one of the words alone, or the start of one for comments and notices.
PLAIN_ASIDE = re.compile(rf"(?i)(?:^|\s)(?:(?:{ASIDE_WORDS})(?=$|\s)|(?:comments?|replies|respond|disqus|cookies?|consent|gdpr|ads?)[_-])")
COMMENT_NAMES = re.compile(r"(?i)(?:^|\s)(?:comments?|reply|replies)(?:$|[\s_-])")
# Names with such words that say nothing about what is inside, and those of an article's title.
HARMLESS = re.compile(r"(?i)[\w-]*\b(?:with|without|has|no)[_-][\w-]+|\b(?:entry|post|article|story)[_-]header\b")
ARTICLE_TAGS = frozenset(("article", "main"))
LAYOUT_TAGS = frozenset(("form", "header"))
TAG_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
TAG_END = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
NAMING = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
NONE, ARTICLE, ASIDE, LAYOUT, HEADER = range(5)
# An element with this share of a page's words outside links may be a layout.
LAYOUT_SHARE = 2 / 3


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """The page in pieces: text before a tag, the tag's name in lower case (with its slash) and its attributes.

    Content that is never page text is left out.  Once a quote is not closed, tags end at the next bracket,
    and what was looked for in vain once is not looked for again, so no part of the page is read over and over.
    """
    at, start, quotes, missing = 0, 0, True, set()
    while (sign := html.find("<", at)) >= 0:
        if html.startswith("<!--", sign):
            end = html.find("-->", sign + 4)
            yield html[start:sign], "", ""
            start = at = end + 3 if end >= 0 else len(html)
            continue
        name = TAG_NAME.match(html, sign + 1)
        if not name and html[sign + 1 : sign + 2] not in ("!", "?"):
            at = sign + 1
            continue
        after = name.end() if name else sign + 1
        end = TAG_END.match(html, after) if quotes and name else None
        quotes = quotes and (end is not None or not name)
        stop = end.end() if end else html.find(">", after) + 1
        if not stop:
            break
        tag = name[0].lower() if name else ""
        yield html[start:sign], tag, html[after : stop - 1]
        start = at = stop
        if tag in SILENT_TAGS and tag not in missing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            if not end:
                missing.add(tag)
                # An unclosed head ends where the body starts; other unclosed elements hide nothing.
                body = re.compile(r"<body", re.I).search(html, at) if tag == "head" else None
                start = at = body.start() if body else len(html) if tag in ("script", "style") else at
            else:
                start = at = end.end()
    yield html[start:], "", ""


def text_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """Blocks in page order: text, words, words in links, container."""
    blocks, parts, links = [], [], []
    # Of each element that may be a container: what it looks like, the element around it, words outside links.
    kinds, outer, words = [NONE], [0], [0]
    open_tags: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    element, in_link = 0, False

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            count, linked = text.count(" ") + 1, len(unescape("".join(links)).split())
            blocks.append((text, count, linked, element))
            words[element] += max(0, count - linked)
        parts.clear()
        links.clear()

    for text, tag, attributes in markup(html):
        if text:
            parts.append(text)
            if in_link:
                links.append(text)
        name = tag.removeprefix("/")
        if name == "a":
            in_link = tag == name
        elif name == "br" or tag in SILENT_TAGS:
            parts.append(" ")
            links.append(" ")
        elif name in BLOCK_TAGS:
            close_block()
            if tag != name:
                while opened[name]:
                    last, element = open_tags.pop()
                    opened[last] -= 1
                    if last == name:
                        break
                in_link = False
            elif name not in VOID_TAGS and name != "p":
                open_tags.append((name, element))
                opened[name] += 1
                kind = _kind(name, attributes)
                if kind != NONE:
                    kinds.append(kind)
                    outer.append(element)
                    words.append(0)
                    element = len(kinds) - 1
    close_block()
    for i in range(len(kinds) - 1, 0, -1):
        words[outer[i]] += words[i]
    containers = [NONE]
    for kind, around, held in zip(kinds[1:], outer[1:], words[1:]):
        above = containers[around]
        if kind == LAYOUT:
            kind = above if held >= LAYOUT_SHARE * words[0] else ASIDE
        elif kind == HEADER:
            # The header of an article holds its title, unlike that of a page.
            kind = above if above == ARTICLE or held >= LAYOUT_SHARE * words[0] else ASIDE
        containers.append(ASIDE if above == ASIDE else kind)
    return [(text, count, linked, containers[e]) for text, count, linked, e in blocks]


def _kind(name: str, attributes: str) -> int:
    """What an element looks like by its tag and names."""
    names = HARMLESS.sub(" ", " ".join("".join(m) for m in NAMING.findall(attributes))) if "=" in attributes else ""
    if name in ARTICLE_TAGS:
        return ASIDE if COMMENT_NAMES.search(names) else ARTICLE
    if name in ASIDE_TAGS and name not in LAYOUT_TAGS or name not in ("html", "body") and PLAIN_ASIDE.search(names):
        return ASIDE
    if name not in ("html", "body") and ASIDE_NAMES.search(names) or name == "form":
        return LAYOUT
    return HEADER if name == "header" else NONE


def block_features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Words and link percentage of each block and its neighbours, its container, and how far it belongs to a list of links."""
    own = np.zeros((len(blocks) + 2, 2))
    own[1:-1, 0] = [b[1] for b in blocks]
    own[1:-1, 1] = [100 * min(1, b[2] / b[1]) for b in blocks]
    return with_link_lists(np.column_stack([own[:-2], own[1:-1], own[2:], [b[3] for b in blocks]]))


def with_link_lists(x: np.ndarray) -> np.ndarray:
    """Add the link percentage that a block shares with a neighbour: high in lists of links, low for a single linked line."""
    return np.column_stack([x, np.minimum(x[:, 3], np.maximum(x[:, 1], x[:, 5]))])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | float:
    """A binary decision tree by Gini impurity: ``(column, limit, low, high)`` or a leaf's share of ones."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for column in range(x.shape[1]):
        for low, high in zip(values := np.unique(x[:, column]), values[1:]):
            left = x[:, column] <= (low + high) / 2
            impurity = sum(s.sum() * (y[s].mean() * (1 - y[s].mean())) for s in (left, ~left))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, (low + high) / 2, left)
    if best is None:
        return share
    _, column, limit, left = best
    return column, limit, grow_tree(x[left], y[left], depth - 1), grow_tree(x[~left], y[~left], depth - 1)


def decide(tree: tuple | float, row: np.ndarray) -> bool:
    """The tree's answer for one block."""
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree >= 0.5


def trained_tree() -> tuple | float:
    """The tree learned from the labelled blocks."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], float)
    return grow_tree(with_link_lists(table[:, :-1]), table[:, -1])


def main_text(html: str | None, tree: tuple | float) -> str:
    """The main text of one page, a line for each block."""
    blocks = text_blocks(html or "")
    return "\n".join(b[0] for b, row in zip(blocks, block_features(blocks)) if decide(tree, row)) if blocks else ""


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length in characters for each row of ``pages (page_id, url, html)``."""
    tree = trained_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), tree) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(load(spark, data_dir, "pages"))
