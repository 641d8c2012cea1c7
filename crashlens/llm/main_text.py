"""Extract the main text of web pages.

A page is read as a series of text blocks with the tags between them. The
best-scoring run of neighbouring blocks is the main text: each word adds a
weight that depends on what it stands in, each tag takes some away, and one
pass finds the run with the largest sum. This leaves out menus and footers that
nothing but their links gives away.

Adverts, comments and the like can also stand within the article. Blocks are set
aside before scoring if the elements around them have names that sites commonly
give to such parts, or names that the labelled pages only use outside articles,
unless such an element wraps the page's content.

Weights and names come from pages that label themselves, by an ``article`` or
``main`` element: how much likelier a word, tag or name is inside it than outside.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.columns import annotate, free_name
from crashlens.llm.exchange import add_vectors
from crashlens.llm.words import slices

#: Most pages that the weights are learnt from; a random choice if there are more.
TRAINING_PAGES = 2_000

#: Elements whose content is no markup, up to their end tag.
_RAW = "script|style|iframe|textarea|title"
#: Attributes of a tag. Quotes only count after an equals sign, as in browsers.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
_MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<({_RAW})(?=[\s/>]){_REST}>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|<[!?][^>]*>"
    rf"|<(/?)([a-z][^\s/>]*)({_REST})(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Names that sites give to what is no part of the article.
_TALK = r"comments?|disqus\w*+|repl(?:y|ies)|respond"
_LISTED = (r"ads?|advert\w*+|banner|promo\w*+|sponsor\w*+|nav\w*+|menu\w*+|breadcrumbs?|masthead|footer|sidebar"
           r"|complementary|contentinfo|widgets?|cookies?|consent|gdpr|notices?|alert|newsletter|subscri\w++|signup|popup"
           r"|modal|dialog|share|sharing|social|related|recommend\w*+|login|search|pagination|pager|toolbar|" + _TALK)
#: Words that leave the meaning of such a name as it is.
_PLAIN = (r"area|articles?|bar|block|bottom|box|buttons?|container|form|icons?|inner|items?|left|links?|list|outer|posts?"
          r"|primary|right|secondary|section|site|stories|text|top|wrap|wrapper|\d+(?:x\d+)?")
_ASIDE_NAME = re.compile(rf"(?:(?:{_PLAIN})[_-]+)*(?:{_LISTED})(?:[_-]+(?:{_LISTED}|{_PLAIN}))*", re.I)
_TALK_NAME = re.compile(rf"(?:(?:{_PLAIN})[_-]+)*(?:{_TALK})(?:[_-]+(?:{_LISTED}|{_PLAIN}))*", re.I)
_ASIDE_TAGS = {"nav", "footer", "aside", "button", "dialog", "menu"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_ARTICLE = {"article", "main"}
#: Elements whose content is not shown as text. They can stand within a sentence.
_UNSEEN = {"svg", "math", "select", "object", "template", "noscript"}
#: Tags that end a drawing, formula or list of choices that was never closed.
_BREAKS_OUT = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "table", "blockquote", "article", "main"}
_SPACE = re.compile(r"\s+")

#: Where a word stands: in a link, a heading, a paragraph or elsewhere; and a tag.
LINK, HEADING, PARAGRAPH, OTHER, TAG = range(5)


@dataclass
class Block:
    """A run of text without block-level tags in it."""

    text: str
    words: list[int]  # by where they stand
    tags: int  # since the block before
    aside: bool
    article: bool
    element: int  # the nearest element around it that has names; -1 if none


@dataclass
class Element:
    """An element with a class, id or role, or a form."""

    parent: int  # the nearest such element around it; -1 if none
    names: list[str]
    listed: bool  # whether it is a form or has a name that asides usually have


def _names(name: str, attributes: str) -> list[str]:
    """Classes, id and role of an element; ids of headings say what the text is about, so they don't count."""
    heading = len(name) == 2 and name[0] == "h" and name[1].isdigit()
    return [part.lower() for m in _ATTRIBUTE.finditer(attributes) if not (heading and m[1].lower() == "id")
            for part in (m[2] or m[3] or m[4] or "").split()] if "=" in attributes else []


def words_inside(blocks: list[Block], elements: list[Element]) -> list[list[int]]:
    """Words in each element that no aside holds: all, and those in articles; the whole page comes last."""
    inside = [[0, 0] for _ in range(len(elements) + 1)]
    for block in blocks:
        if not block.aside:
            words = sum(block.words)
            inside[block.element][0] += words
            inside[block.element][1] += words * block.article
    for place in range(len(elements) - 1, -1, -1):  # elements come after those around them
        for side in range(2):
            inside[elements[place].parent][side] += inside[place][side]
    return inside


def _set_aside(blocks: list[Block], elements: list[Element], outside: frozenset[str]) -> None:
    """Set blocks aside by the names around them, but for elements with most words of the page or its articles."""
    if not elements:
        return
    *inside, total = words_inside(blocks, elements)
    shown = [True] * (len(elements) + 1)
    for place, element in enumerate(elements):
        wrapper = any(2 * n > of for n, of in zip(inside[place], total, strict=True))
        shown[place] = shown[element.parent] and (
            wrapper or not (element.listed or any(name in outside for name in element.names)))
    for block in blocks:
        block.aside = block.aside or not shown[block.element]


def read_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The text blocks of a page and its named elements, in order.

    Broken markup is read as browsers do, by the tags that fit. The time taken
    is in proportion to the page, however many tags are left open.
    """
    blocks: list[Block] = []
    elements: list[Element] = []
    open_tags: list[tuple[str, bool, int]] = []  # with whether it is an aside, and the named element around it
    open_names: Counter[str] = Counter()
    element = unseen = -1  # the nearest named element; where in open_tags the text stops being shown
    asides = articles = headings = tags = at = 0
    pieces: list[str] = []
    words = [0, 0, 0, 0]

    def close() -> None:
        nonlocal pieces, words, tags
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if text:
            blocks.append(Block(text, words, tags, asides > 0, articles > 0, element))
            tags = 0
        pieces, words = [], [0, 0, 0, 0]

    def add(text: str) -> None:
        if text and unseen < 0:
            pieces.append(text)
            place = LINK if open_names["a"] else HEADING if headings else PARAGRAPH if open_names["p"] else OTHER
            words[place] += len(text.split())

    def shift(name: str, aside: bool, by: int) -> None:
        nonlocal asides, articles, headings
        open_names[name] += by
        asides += by * aside
        articles += by * (name in _ARTICLE)
        headings += by * (len(name) == 2 and name[0] == "h" and name[1].isdigit())

    def innermost(name: str) -> int:
        """Where the last open element of this name is; -1 if none is open."""
        if not open_names[name]:
            return -1
        return next(k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name)

    def pop_to(place: int) -> None:
        nonlocal element, unseen
        while len(open_tags) > place:
            name, aside, element = open_tags.pop()
            shift(name, aside, -1)
        if unseen >= place:
            unseen = -1

    for match in _MARKUP.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        place = innermost(name) if match[2] else -1
        if unseen >= 0:
            if not match[2] and name in _BREAKS_OUT and open_tags[unseen][0] in ("svg", "math", "select") \
                    and not open_names["foreignobject"]:
                pop_to(unseen)
            elif not match[2] or place < 0 or place >= unseen:
                if place >= 0:
                    pop_to(place)
                elif not match[2] and name not in _VOID and not match[4].endswith("/"):
                    open_tags.append((name, False, element))
                    shift(name, False, 1)
                continue
        inline = name in _INLINE or name in _UNSEEN
        if not inline:
            close()
        elif name in ("br", "img"):
            pieces.append(" ")
        tags += 1
        if match[2]:
            if place >= 0:
                pop_to(place)
        elif name not in _VOID and not match[4].endswith("/"):
            if not inline and open_names["p"]:  # a paragraph ends where the next block begins
                pop_to(innermost("p"))
            aside = name in _ASIDE_TAGS or (name == "header" and not articles)
            around = element
            if not aside and name not in _ARTICLE and name not in ("html", "body"):
                names = _names(name, match[4])
                aside = any(map(_TALK_NAME.fullmatch, names))
                if names or name == "form":
                    elements.append(Element(element, names, name == "form" or any(map(_ASIDE_NAME.fullmatch, names))))
                    element = len(elements) - 1
            if name in _UNSEEN:
                unseen = len(open_tags)
            open_tags.append((name, aside, around))
            shift(name, aside, 1)
    add(page[at:])
    close()
    return blocks, elements


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Words and tags inside and outside the labelled article, by where they stand.

    What names itself an aside is left out by name, so it only teaches about links.
    """
    total = np.zeros((2, 5))
    for piece in slices(batches, "page"):
        for page in piece.column("page").to_pylist():
            blocks, elements = read_blocks(page or "")
            if not any(block.article for block in blocks):
                continue
            _set_aside(blocks, elements, frozenset())
            for block in blocks:
                side = int(block.article and not block.aside)
                total[side, LINK] += block.words[LINK]
                if not block.aside:
                    total[side, HEADING:TAG] += block.words[HEADING:]
                    total[side, TAG] += block.tags
    yield total.ravel()


def training_pages(pages: DataFrame, key: str = "page_id", page: str = "html", most: int = TRAINING_PAGES) -> DataFrame:
    """``key`` and ``page`` of at most ``most`` pages, chosen by a hash of the key."""
    chosen = pages.select(F.col(key).alias("key")).orderBy(F.xxhash64("key"), "key").limit(most)
    return pages.select(F.col(key).alias("key"), F.col(page).alias("page")).join(
        F.broadcast(chosen.distinct()), "key", "left_semi")


def learn_weights(pages: DataFrame, key: str = "page_id", page: str = "html", most: int = TRAINING_PAGES) -> np.ndarray:
    """Weights of words, by where they stand, and of a tag, learnt from ``training_pages``.

    Words count as content, and those of links do not, until labelled pages tell otherwise.
    """
    outside, inside = add_vectors(training_pages(pages, key, page, most), _tallies, 10).reshape(2, 5)
    weights = np.clip(np.log((inside + [1, 10, 10, 10, 10]) / (outside + [4, 2, 2, 2, 2])), -3, 3)
    # Tags cost the more, the fewer words stand between them in articles.
    weights[TAG] = -min(0.5, (inside[TAG] + 1) / (inside[:TAG].sum() + 10))
    return weights


def _sides(page: str) -> dict[str, int]:
    """For each name on a labelled page, whether an element with it holds mostly article text or most of the article."""
    blocks, elements = read_blocks(page)
    *inside, (_, article) = words_inside(blocks, elements)
    found: dict[str, int] = {}
    for element, (words, of_article) in zip(elements, inside, strict=True):
        if article and words:
            content = int(2 * of_article > min(words, article))
            found |= {name: max(content, found.get(name, 0)) for name in element.names}
    return found


def learn_names(pages: DataFrame, key: str = "page_id", page: str = "html", most: int = TRAINING_PAGES) -> frozenset[str]:
    """Names of elements that ``training_pages`` use outside their articles, on four pages or more.

    A name may stand for content on one page in ``e`` at most, by the same odds as the weights of words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "page"):
            found = [side for text in piece.column("page").to_pylist() for side in _sides(text or "").items()]
            yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in found], pa.string()),
                                              pa.array([side for _, side in found], pa.int64())], ["name", "inside"])

    counts = training_pages(pages, key, page, most).mapInArrow(run, "name string, inside long") \
        .groupBy("name").agg(F.count(F.lit(1)).alias("pages"), F.sum("inside").alias("inside"))
    rows = counts.where("pages - inside >= 4 AND ln((inside + 2) / (pages - inside + 2)) < -1").select("name").collect()
    return frozenset(row["name"] for row in rows)


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the run with the largest positive sum; the longest of equals, none if all are negative."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for place, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, place
        total += score
        if total > best or (total == best and total > 0):
            best, span = total, (start, place + 1)
    return span


def main_text(page: str | None, weights: np.ndarray, outside: frozenset[str] = frozenset()) -> str:
    """The page's main text: its blocks in order, joined by an empty line. ``outside`` has names of what is none."""
    blocks, elements = read_blocks(page or "")
    _set_aside(blocks, elements, outside)
    blocks = [block for block in blocks if not block.aside]
    values = weights.tolist()
    scores = [sum(n * w for n, w in zip(block.words, values, strict=False)) + values[TAG] * min(block.tags, 4)
              for block in blocks]
    start, end = best_run(scores)
    return "\n\n".join(block.text for block in blocks[start:end])


def extract_main_text(pages: DataFrame, weights: np.ndarray, result: str = "text", page: str = "html",
                      outside: frozenset[str] = frozenset()) -> DataFrame:
    """``pages`` with the main text of each; null and empty pages, and pages without text, have an empty one.

    Underscores are added to ``result`` if the pages have a column of that name.
    """
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array([main_text(text, weights, outside) for text in part.to_pylist()], pa.string())

    return annotate(pages, page, free_name(pages.columns, result), T.StringType(), run)
