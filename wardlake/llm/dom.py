"""Segment a web page into leaf blocks: runs of visible text uninterrupted by block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from wardlake.llm.marks import FLAGS, TAG_FLAGS, get_element_flags

# HTML elements, grouped by how they affect text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# A start tag implicitly closes the innermost open block while that block is a paragraph or one of these tags.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Matches, in order: comments, raw-text elements, tags (capturing slash, name and attributes) and declarations.
MARKUP_PATTERN = re.compile(
    r"""<(?:!(?=--).*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|noframes|noembed|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def _is_block_level(tag: str, flags: int) -> bool:
    """Return whether an element is block-level. Ad slots and custom elements with a recognised name count as such."""
    if tag in ("span", "ins"):
        return bool(flags & FLAGS["named_advert"])
    return tag in BLOCK_TAGS or ("-" in tag and flags not in (0, FLAGS["hidden"]))


class Element:
    """A DOM element, numbered in document order. ``box`` is the index of its nearest block-level ancestor or itself.

    Hidden blocks are left for the extractor to classify, as scripts often reveal them. Hidden inline text is dropped.
    """

    __slots__ = (
        "box",
        "in_link",
        "is_open",
        "marks",
        "number",
        "parent",
        "shown",
        "tag",
    )

    def __init__(
        self, number: int, tag: str, flags: int, is_link: bool, parent: Element | None
    ):
        self.number = number
        self.tag = tag
        self.marks = flags
        self.parent = parent
        self.is_open = True
        self.box = (
            number if parent is None or _is_block_level(tag, flags) else parent.box
        )
        self.in_link = is_link or (parent is not None and parent.in_link)
        skip_text = tag in NON_TEXT_TAGS or (
            flags & FLAGS["hidden"] and self.box != number
        )
        self.shown = parent is None or (parent.shown and not skip_text)


class TextBlock(NamedTuple):
    """A leaf block. ``element`` is the deepest element containing all its text; ``link_share`` is its link density."""

    text: str
    element: Element
    link_share: float


class Page:
    """A page's elements and text blocks. Malformed markup is repaired much as in a browser and never raises."""

    def __init__(self, html: str):
        self.elements = [Element(0, "", 0, False, None)]
        self.blocks = []
        self._current = self._holder = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._finish_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
            while (
                open_tag := self.elements[self._current.box].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._end(tag)
        if tag not in VOID_TAGS and not (
            tag in NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._enter(tag, attributes)

    def _enter(self, tag: str, attributes: str) -> None:
        # Inside code, a class such as "comment" is only used for syntax highlighting.
        in_code = tag not in BLOCK_TAGS and (self._open["pre"] or self._open["code"])
        flags = TAG_FLAGS.get(tag, 0) if in_code else get_element_flags(tag, attributes)
        element = Element(
            len(self.elements),
            tag,
            flags,
            tag == "a" and "href" in attributes.lower(),
            self._current,
        )
        if element.box == element.number:
            self._finish_block()
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
        elif tag == "br":
            self._add_text(" ")
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            if self._current.box == self._current.number:
                self._finish_block()
            self._open[self._current.tag] -= 1
            self._current.is_open, self._current = False, self._current.parent

    def _add_text(self, text: str) -> None:
        if not self._current.shown:
            return
        if text and not text.isspace():
            if not self._pieces:
                self._holder = self._current
            while not self._holder.is_open:
                self._holder = self._holder.parent
            text = unescape(text)
            self._linked += len(text) * self._current.in_link
        elif not self._pieces:
            return
        self._pieces.append(text)

    def _finish_block(self) -> None:
        if self._pieces:
            raw_text = "".join(self._pieces)
            if text := " ".join(raw_text.split()):
                self.blocks.append(
                    TextBlock(text, self._holder, self._linked / len(raw_text))
                )
            self._pieces, self._linked = [], 0
