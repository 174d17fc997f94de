"""Main text of web pages by tag-path ratios.

Blocks of text are grouped by the path of tags from the root down to them. Article
text sits under few paths with much text and punctuation a block; menus, notices
and the like sit under others. The element that holds this text is the article,
with its lists, tables and code. Elements that HTML itself, or a usual class or id,
marks as something other than the article are left out from the start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.tables import read

#: Neighbouring blocks on each side that smooth a block's score.
SMOOTHED = 3
#: A path holds article text if its score reaches this share of the best path's.
KEPT_SHARE = 0.05
#: Share of that text that the article's element holds at least.
HELD_SHARE = 0.9

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_UNREAD = frozenset(
    "head title script style template noscript svg math iframe object canvas audio video nav header footer aside "
    "menu dialog button select textarea label legend".split())
#: Class names, ids and roles that mark something other than the article.
_UNREAD_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header login masthead menu nav navbar navigation newsletter notice notices pagination "
    "popup promo promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget ad-banner ad-container ad-slot adsbygoogle comment-form comment-list comments-area cookie-banner cookie-bar "
    "cookie-consent cookie-notice main-menu main-nav nav-bar nav-menu newsletter-signup related-articles related-posts "
    "share-buttons side-bar site-footer site-header site-nav social-links social-share".split())
#: Those of sections whose own articles are comments.
_COMMENT_NAMES = frozenset("comment comments replies disqus comment-list comments-area".split())
#: Elements that are a part of an article, never all of it.
_PARTS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup header ul ol li dl dt dd table caption thead tbody tfoot tr td th pre blockquote figure "
    "figcaption section details summary address".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: What some pages put around all they have, the article included.
_WRAPPERS = frozenset("form widget".split())
#: Elements that are read whatever their names.
_ALWAYS_READ = frozenset("html body main article".split())
#: Tags that a start tag ends where their end tag was left out, and the tags that keep them open.
_ENDED_BY = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
             "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
_ENDS = {tag: (frozenset(ended.split()), frozenset(until.split())) for tag, (ended, until) in _ENDED_BY.items()}
_KEEPS_P = frozenset("article section div main body html td th li blockquote table button object".split())
_MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+>|</(?P<end>[a-zA-Z][^\s/>]*+)[^>]*+>"""
    r"""|<(?P<start>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S)
#: Elements whose content is text, whatever it looks like.
_RAW_END = {tag: re.compile(f"</{tag}(?=[\\s/>])|\\Z", re.I)
            for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"']++)""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")


class Block(NamedTuple):
    path: int
    element: int
    text: str
    linked: int


def _is_running(block: Block) -> bool:
    return block.linked < len(block.text) / 2 and _PUNCTUATION.search(block.text) is not None


class Element(NamedTuple):
    tag: str
    parent: int


class _Open(NamedTuple):
    tag: str
    path: int
    element: int
    read: bool


class BlockReader:
    """Collects the blocks of a page, with the tag path and the element of each as numbers."""

    def __init__(self):
        self.stack = [_Open("", 0, 0, True)]
        self.elements = [Element("", 0)]
        self.unread: dict[int, frozenset[str]] = {}
        self.article_seen = False
        self.depths: dict[str, int] = {}
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def read(self, html: str) -> None:
        at, last = 0, html.rfind(">") + 1  # no tag ends after it, so none is looked for there
        while found := _MARKUP.search(html, at, last):
            if found.start() > at:
                self._text(html[at:found.start()])
            at = found.end()
            if found[0].startswith("<!--") and not found[0].endswith(("-->", "--!>")):
                at = len(html)
            if found["start"]:
                tag = found["start"].lower()
                self._start(tag, found["attributes"])
                if tag in _RAW_END:
                    end = _RAW_END[tag].search(html, at).start()
                    self._text(html[at:end])
                    at = end
            elif found["end"]:
                self._end(found["end"].lower())
        self._text(html[at:].partition("<!--")[0])
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.stack[-1].path, self.stack[-1].element, text, self.linked))
        self.parts, self.linked = [], 0

    def readable(self) -> list[Block]:
        """The blocks outside forms and elements that their names mark as something other than the article.

        Where that leaves no running text, a form or widget with several blocks of it is
        taken to be wrapped around the whole page, and is read.
        """
        found = self._outside(self.unread)
        if self.unread and not any(map(_is_running, found)):
            rest = {i: names for i, names in self.unread.items() if names - _WRAPPERS}
            unwrapped = self._outside(rest)
            if sum(map(_is_running, unwrapped)) > 1:
                return unwrapped
        return found

    def _outside(self, unread: dict[int, frozenset[str]]) -> list[Block]:
        if not unread:
            return self.blocks
        hidden = [False] * len(self.elements)
        for i, element in enumerate(self.elements):
            hidden[i] = i in unread or hidden[element.parent]
        return [block for block in self.blocks if not hidden[block.element]]

    def _holds_article(self) -> None:
        """Read the open elements whatever their names, but for the comments after an article."""
        for opened in self.stack:
            if not (self.article_seen and self.unread.get(opened.element, frozenset()) & _COMMENT_NAMES):
                self.unread.pop(opened.element, None)
        self.article_seen = True

    def _pop(self) -> None:
        self.depths[self.stack.pop().tag] -= 1

    def _end_implied(self, tag: str) -> None:
        ended, until = _ENDS.get(tag, (frozenset("p"), _KEEPS_P))
        if not any(self.depths.get(name) for name in ended):
            return
        for place in range(len(self.stack) - 1, 0, -1):
            if self.stack[place].tag in ended:
                while len(self.stack) > place:
                    self._pop()
                return
            if self.stack[place].tag in until:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            self.end_block()
            self._end_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        parent = self.stack[-1]
        names = frozenset(name for value in _NAMES.findall(attributes) for name in value.strip("\"'").lower().split())
        names = names & _UNREAD_NAMES if tag not in _ALWAYS_READ else frozenset()
        if tag in _HEADINGS:
            names -= {"header"}
        elif tag == "form":
            names |= {"form"}
        in_article = tag == "header" and self.depths.get("article", 0) > 0
        read = parent.read and (tag not in _UNREAD or in_article)
        path, element = parent.path, parent.element
        if tag in _INLINE:
            read = read and not names
        else:
            path = self.paths.setdefault((path, tag), len(self.paths) + 1)
            self.elements.append(Element(tag, element))
            element = len(self.elements) - 1
            if names:
                self.unread[element] = names
            if tag == "main" or tag == "article" and not self.depths.get("article"):
                self._holds_article()
        self.stack.append(_Open(tag, path, element, read))
        self.depths[tag] = self.depths.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        if self.depths.get(tag):
            while self.stack[-1].tag != tag:
                self._pop()
            self._pop()

    def _text(self, data: str) -> None:
        if self.stack[-1].read:
            self.parts.append(unescape(data))
            if self.depths.get("a"):
                self.linked += len(data.strip())


def within_article(elements: list[Element], blocks: list[Block], core: np.ndarray, menu: np.ndarray) -> np.ndarray:
    """Whether each block is in the smallest element that holds nearly all ``core`` blocks.

    An ``article`` or ``main`` around that element counts in its place. If it is
    the whole page, the blocks of ``menu`` are not in it.
    """
    held = [0] * len(elements)
    for block, is_core in zip(blocks, core, strict=True):
        held[block.element] += len(block.text) * bool(is_core)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    article = max(i for i, size in enumerate(held) if size >= HELD_SHARE * held[0])
    while elements[article].tag in _PARTS:
        article = elements[article].parent
    around = article
    while around and elements[around].tag not in ("article", "main"):
        around = elements[around].parent
    article = around or article
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = i == article or inside[element.parent]
    found = np.array([inside[block.element] for block in blocks])
    return found & ~menu if elements[article].tag in ("", "html", "body") else found


def article_blocks(elements: list[Element], blocks: list[Block]) -> list[str]:
    """The blocks of the article, in page order: those on its paths and all others in its element.

    A path's ratios are its unlinked text and its punctuation a block. Their
    product is smoothed over neighbouring blocks, so that a heading between
    paragraphs counts as they do, and averaged by path again. Paths of mostly
    linked text are menus, unless they are in an ``article`` or another element
    smaller than the page.
    """
    if not blocks:
        return []
    paths, of = np.unique([block.path for block in blocks], return_inverse=True)
    number = np.bincount(of)
    length = np.array([max(0, len(block.text) - block.linked) for block in blocks])
    marks = np.array([len(_PUNCTUATION.findall(block.text)) * (block.linked < len(block.text) / 2)
                      for block in blocks])
    ratio = (np.bincount(of, length) / number * np.bincount(of, marks) / number)[of]
    weights = np.exp(-np.arange(-SMOOTHED, SMOOTHED + 1) ** 2 / 2)
    smooth = np.convolve(ratio, weights, "full")[SMOOTHED:SMOOTHED + len(ratio)]
    smooth /= np.convolve(np.ones(len(ratio)), weights, "full")[SMOOTHED:SMOOTHED + len(ratio)]
    score = np.bincount(of, smooth) / number
    linked = np.bincount(of, [block.linked for block in blocks])
    menu = linked > np.bincount(of, [len(block.text) for block in blocks]) / 2
    kept = (score >= KEPT_SHARE * score.max()) & ~menu
    core = kept[of]
    if core.any() and not core.all():
        core |= within_article(elements, blocks, core, menu[of])
    return [block.text for block, is_kept in zip(blocks, core, strict=True) if is_kept]


def main_text(html: str) -> str:
    """The article of a page, its blocks two line breaks apart."""
    reader = BlockReader()
    reader.read(html)
    return "\n\n".join(article_blocks(reader.elements, reader.readable()))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A NULL page, or one without an article, has an empty text. Other columns are
    left out.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read(spark, base_dir, "pages"))
