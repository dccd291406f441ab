"""Main text of web pages from tag-path ratios.

A page is read as a series of texts, each with its path of tags from the root.
Texts of one path are judged together: how long they are on average, and how much
punctuation they carry. Both ratios are smoothed over the page order, fused into
one value by multiplication, and paths above a threshold hold content: articles
repeat long, punctuated texts on few paths, menus repeat short ones.

The article is the element around all content texts and the headings and paragraphs
beside them, or the article or main element that holds it. What it holds on other paths belongs to it if it reads as text: headings,
paragraphs, list items and table cells that aren't mostly links, and anything within an
article or main element. Left out are menus, headers, footers, sidebars, forms, scripts
and styles by their tag, adverts, comments and the like by their class, id or role. Names
that say less, such as ``search`` or ``header``, count only off the content paths.

Defined results: a NULL, empty or textless page has an empty text. Unclosed,
misplaced and cut-off tags are read as browsers do, as far as paths need it, in
memory that grows with the page, however deep its tags are nested.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import map_rows, read_table

SMOOTHING = (0.25, 0.5, 0.25)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b"""
    r"""(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_OTHER_TAGS = frozenset("nav header footer aside form button select option menu dialog head "
                        "object audio video canvas fieldset".split())
#: Words in class, id and role that mark other parts, whatever these hold.
_OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo promotion nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar footer comment comments respond disqus "
    "cookie cookies consent newsletter subscribe subscription signup login share sharing "
    "pagination pager contentinfo".split())
#: Words that mark other parts unless these hold content.
_VAGUE_NAMES = frozenset(
    "aside header masthead reply replies notice notices alert popup modal overlay social related "
    "recommended toolbar widget widgets search complementary".split())
#: Starting one of these ends an open element of the same group.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 "
                    "h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split())
#: An element is never closed from outside of these.
_SCOPE = frozenset("html body table td th article section main aside nav div ul ol dl".split())
#: Elements whose texts belong to the article around them.
_FLOW = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption blockquote pre figcaption summary".split())
_HEADING = re.compile("h[1-6]")
_PUNCTUATION = re.compile(r"[.,;:!?、。，]")


class Element:
    """An element of the page; ``path`` is the number of its path of tags."""

    __slots__ = ("above", "depth", "number", "other", "path", "tag", "vague")

    def __init__(self, tag: str, above: "Element | None", number: int, path: int, other: bool, vague: bool):
        self.tag, self.above, self.number, self.path = tag, above, number, path
        self.depth = above.depth + 1 if above else 0
        self.other, self.vague = other, vague  # part of a menu, an advert or the like


@dataclass
class Block:
    element: Element
    text: str
    linked: int  # characters within links, before white space is joined


def blocks_of(html: str) -> list[Block]:
    """The page's texts in order, white space joined, each with its element.

    Inline tags do not end a text; it belongs to the element it starts in.
    """
    paths: dict[tuple[int, str], int] = {}
    root = Element("", None, 0, 0, False, False)
    stack, found, at, number = [root], [], 0, 0
    element, parts, linked = root, [], 0
    is_open: Counter[str] = Counter()  # how many elements of each tag are open

    def flush() -> None:
        nonlocal element, parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(element, text, linked))
        element, parts, linked = stack[-1], [], 0

    def close(tags: set[str] | frozenset[str], stop: frozenset[str]) -> None:
        if not any(is_open[t] for t in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                is_open.subtract(e.tag for e in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in stop:
                return

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            if not parts:
                element = next(e for e in reversed(stack) if e.tag not in _INLINE)
            parts.append(html[at:m.start()])
            linked += m.start() - at if is_open["a"] else 0
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag not in _INLINE:
            flush()
        if m["close"]:
            close({tag}, frozenset() if tag in _SCOPE else _SCOPE)
        elif tag not in _VOID:
            if tag in _ENDS:
                close(_ENDS[tag], _SCOPE - _ENDS[tag])
            elif tag in _ENDS_P:
                close({"p"}, _SCOPE)
            above = stack[-1]
            names = set(re.split(r"[^a-z]+", " ".join("".join(n) for n in _NAMES.findall(m["attrs"])).lower())
                        ) if tag not in ("html", "body", "article", "main") else set()
            number += 1
            stack.append(Element(
                tag, above, number, paths.setdefault((above.path, tag), len(paths) + 1),
                above.other or tag in _OTHER_TAGS or not _OTHER_NAMES.isdisjoint(names),
                above.vague or not _VAGUE_NAMES.isdisjoint(names)))
            is_open[tag] += 1
        if not parts:
            element = stack[-1]
    if at < len(html):
        parts.append(html[at:])
        linked += len(html) - at if is_open["a"] else 0
    flush()
    return found


def content_blocks(blocks: list[Block]) -> np.ndarray:
    """Which texts lie on content paths, by smoothed and fused path ratios."""
    paths: dict[int, int] = {}
    place = np.array([paths.setdefault(b.element.path, len(paths)) for b in blocks])
    count = np.bincount(place)
    fused = np.ones(len(blocks))
    for value in ([len(b.text) for b in blocks], [1 + len(_PUNCTUATION.findall(b.text)) for b in blocks]):
        ratio = (np.bincount(place, weights=value) / count)[place]
        fused *= np.convolve(np.pad(ratio, 1, "edge"), SMOOTHING, "valid")
    by_path = np.bincount(place, weights=fused) / count
    return by_path[place] >= min(by_path.mean(), by_path.max())


def around(elements: list[Element]) -> Element:
    """The smallest element that holds all of ``elements``.

    Elements are numbered as they start, so it is the one around the first and last.
    """
    first, last = (f(elements, key=lambda e: e.number) for f in (min, max))
    while first is not last:
        if last.depth > first.depth:
            last = last.above
        else:
            first = first.above
    return first


def main_text(html: str | None) -> str:
    """The article of a page as one line of text."""
    blocks = [b for b in blocks_of(html or "") if not b.element.other]
    if not blocks:
        return ""
    on_path = content_blocks(blocks)
    content = [b.element for b, held in zip(blocks, on_path, strict=True) if held]
    article = around(content)
    # A single text is never the whole article, its parent is.
    while article.above and (article.tag in _FLOW or article.tag in _INLINE):
        article = article.above
    # Headings and paragraphs beside the content belong to it too: the article is the outermost
    # article or main element or, without one, the outermost one that directly holds such texts.
    flows = {b.element.above for b in blocks if b.element.tag == "p" or _HEADING.fullmatch(b.element.tag)}
    marked, flowing, above = None, article, article
    while above:
        marked = above if above.tag in ("article", "main") else marked
        flowing = above if above in flows else flowing
        above = above.above
    article = marked or flowing
    inside: dict[Element, bool] = {article: True}

    def held(element: Element) -> bool:
        """Whether ``element`` lies in the article; each element is asked about once."""
        passed = []
        while element and element not in inside:
            passed.append(element)
            element = element.above
        answer = bool(element) and inside[element]
        inside.update(dict.fromkeys(passed, answer))
        return answer

    return " ".join(b.text for b, is_content in zip(blocks, on_path, strict=True) if held(b.element) and (
        is_content or not b.element.vague and (marked is not None or (
            b.element.tag in _FLOW and 2 * b.linked < len(b.text)))))


def extract(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")
            ) -> DataFrame:
    """The columns ``keep`` and the main ``text`` of every row of ``pages``."""
    names = [f"k{i}" for i in range(len(keep))]
    rows = pages.select(*[F.col(c).alias(n) for c, n in zip(keep, names, strict=True)],
                        F.col(html_col).alias("html"))
    schema = ", ".join([f"{n} {rows.schema[n].dataType.simpleString()}" for n in names] + ["text string"])
    found = map_rows(rows, schema, lambda html, **kept: {**kept, "text": [main_text(h) for h in html]})
    return found.toDF(*keep, "text")


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read_table(spark, source_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
