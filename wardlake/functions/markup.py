"""Parse HTML and XML documents into flat arrays of elements.

Each task parses one document at a time and extracts the elements that the job selects. All further processing
(filtering, numbering, joining) runs in Spark on those arrays.

Each element has a ``tag``, ``attributes``, ``text`` and its ``depth`` in the document. Its position among the selected
elements is stored as array indexes: its own ``index``, its ``last`` descendant, its ``ancestors`` (outermost first),
and the range ``parent_first`` to ``parent_last`` covering its parent's descendants.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Collection, Sequence
from html import unescape
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get, reverse, transform
from pyspark.sql.pandas.types import from_arrow_type

_CONTENT_FIELDS = {
    "tag": pa.string(),
    "attributes": pa.map_(pa.string(), pa.string()),
    "text": pa.string(),
}
_POSITION_FIELDS = dict.fromkeys(
    ("depth", "index", "last", "parent_first", "parent_last"), pa.int32()
)
XML_ELEMENTS_TYPE = pa.list_(pa.struct(_CONTENT_FIELDS))
HTML_ELEMENTS_TYPE = pa.list_(
    pa.struct(_CONTENT_FIELDS | _POSITION_FIELDS | {"ancestors": pa.list_(pa.int32())})
)

# HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that implicitly close an open element, mapped to (tags they close, boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "p": ({"p"}, {"table"}),
    "table": ({"p"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
}

# Matches all markup: comments, script and style blocks, declarations, and tags, whose quoted values may contain ">".
_MARKUP = re.compile(
    r"""(<(?:!--.*?(?:--(?=>)|\Z)
          |script(?=[\s>]).*?(?:</script[^>]*|\Z)
          |style(?=[\s>]).*?(?:</style[^>]*|\Z)
          |/?[a-z](?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+
          |[!?/][^>]*
        )>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(
    r"<(/?)(?!(?:script|style)[\s>])([a-z][^\s/>]*)", re.ASCII | re.IGNORECASE
)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
# Numeric entities can exceed Python's integer parsing limit. Eight digits suffice to tell if the code point is valid.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


class _Tag:
    """A markup token parsed and matched against a job's selectors. Tags repeat often, so instances are cached."""

    def __init__(
        self, written: str, text: set[str], outline: set[str], opaque: set[str]
    ):
        name_match = written.endswith(">") and _TAG_NAME.match(written)
        self.name = name_match[2].lower() if name_match else ""
        self.opens = bool(name_match) and not name_match[1]
        self.ends = (
            ({self.name}, ())
            if name_match and name_match[1]
            else IMPLIED_END_TAGS.get(self.name)
        )
        self.is_empty = self.name in VOID_TAGS or bool(
            re.search(r"""(?:^<\w+|[\s"'])/>\Z""", written)
        )

        attribute_matches = (
            _ATTRIBUTE.findall(written, name_match.end()) if self.opens else ()
        )
        attributes = {
            name.lower(): unescape("".join(value)) for name, *value in attribute_matches
        }
        classes = [f".{name}" for name in attributes.get("class", "").split()]
        selectors = {
            self.name,
            f"#{attributes.get('id')}",
            *classes,
            *(self.name + name for name in classes),
        }
        self.attributes = list(attributes.items())
        self.has_text = bool(selectors & text)
        self.is_opaque = bool(selectors & opaque)
        self.is_kept = self.has_text or self.is_opaque or bool(selectors & outline)


class _Node:
    """An element spanning text segments ``start`` to ``end`` and selected descendants ``first`` to ``last``."""

    __slots__ = (
        "tag",
        "parent",
        "depth",
        "lineage",
        "sealed",
        "start",
        "end",
        "first",
        "last",
    )

    def __init__(self, tag: _Tag, parent: _Node | None, start: int, kept: list[_Node]):
        """Open an element and append it to ``kept`` if it matches a selector and has no opaque ancestor."""
        self.tag = tag
        self.parent = parent
        self.start = start
        self.depth = parent.depth + 1 if parent else 0
        self.lineage = parent.lineage if parent else ()
        self.sealed = parent.sealed if parent else False
        if tag.is_kept and not self.sealed:
            self.lineage += (len(kept),)
            self.sealed = tag.is_opaque
            kept.append(self)
        self.first = len(kept)

    def nearest(
        self, tag_names: Collection[str], boundary_tags: Collection[str]
    ) -> _Node | None:
        """Return this node or its nearest ancestor matching ``tag_names``, stopping at any of ``boundary_tags``."""
        node = self
        while node and node.tag.name not in tag_names:
            node = None if node.tag.name in boundary_tags else node.parent
        return node

    def close_through(self, outermost: _Node, end: int, last: int) -> _Node | None:
        """Close this node and its ancestors through ``outermost``, and return the innermost node still open."""
        node = self
        while node is not outermost.parent:
            node.end, node.last = end, last
            node = node.parent
        return node

    def as_row(self, text_segments: list[str]) -> tuple:
        text = (
            "".join(map(unescape, text_segments[self.start : self.end]))
            if self.tag.has_text
            else None
        )
        position = (
            self.depth,
            self.first - 1,
            self.last,
            self.parent.first,
            self.parent.last,
        )
        return self.tag.name, self.tag.attributes, text, *position, self.parent.lineage


def _extract_matching_elements(
    document: str, parse_tag: Callable[[str], _Tag]
) -> list[tuple]:
    tokens = _MARKUP.split(_LONG_NUMERIC_ENTITY.sub(r"&#\1", document))
    text_segments = tokens[::2]
    tags = map(parse_tag, tokens[1::2])
    kept = []
    root = current = _Node(parse_tag(""), None, 0, kept)
    for index, tag in enumerate(tags, start=1):
        if tag.ends and (node_to_close := current.nearest(*tag.ends)):
            current = current.close_through(node_to_close, index, len(kept) - 1)
        if tag.opens:
            current = _Node(tag, current, index, kept)
            if tag.is_empty:
                current = current.close_through(current, index, len(kept) - 1)
    current.close_through(root, len(text_segments), len(kept) - 1)
    return [node.as_row(text_segments) for node in kept]


def parse_html_elements(
    document: Column | str,
    text: Sequence[str] = (),
    outline: Sequence[str] = (),
    opaque: Sequence[str] = (),
) -> Column:
    """Extract HTML elements matching a selector (``tag``, ``#id``, ``.class``, ``tag.class``), in document order.

    Elements matching ``text`` include their untrimmed text, with inner tags stripped and entities decoded. Those
    matching only ``outline`` or ``opaque`` omit the text. Descendants of ``opaque`` elements are skipped.
    """

    def parse_html_batch(documents: pa.Array) -> pa.Array:
        parse_tag = functools.cache(
            functools.partial(_Tag, text={*text}, outline={*outline}, opaque={*opaque})
        )
        return pa.array(
            [
                _extract_matching_elements(page or "", parse_tag)
                for page in documents.to_pylist()
            ],
            HTML_ELEMENTS_TYPE,
        )

    # Marked nondeterministic so the optimizer cannot copy the UDF into a filter, which would parse each page twice.
    return arrow_udf(
        parse_html_batch, from_arrow_type(HTML_ELEMENTS_TYPE)
    ).asNondeterministic()(document)


def parse_xml_elements(content: Column | str, tags: Collection[str]) -> Column:
    """Extract the tag, attributes and text of matching elements in document order. Malformed XML returns null."""

    def extract_elements(document: bytes | None) -> list[tuple] | None:
        try:
            tagged_nodes = (
                (node.tag.rpartition("}")[2], node)
                for node in ElementTree.fromstring(document or b"").iter()
            )
        except (ElementTree.ParseError, LookupError, ValueError):
            return None
        return [
            (tag, list(node.attrib.items()), "".join(node.itertext()))
            for tag, node in tagged_nodes
            if tag in tags
        ]

    def parse_xml_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_elements(document) for document in documents.to_pylist()],
            XML_ELEMENTS_TYPE,
        )

    return arrow_udf(
        parse_xml_batch, from_arrow_type(XML_ELEMENTS_TYPE)
    ).asNondeterministic()(content)


def filter_by_tag(elements: Column, *tags: str) -> Column:
    return F.filter(elements, lambda element: element["tag"].isin(*tags))


def find_first_by_tag(elements: Column, tag: str) -> Column:
    return get(filter_by_tag(elements, tag), 0)


def has_class(element: Column, class_name: str) -> Column:
    return element["attributes"]["class"].rlike(rf"(?<!\S)\Q{class_name}\E(?!\S)")


def _slice_elements(elements: Column, first: Column, last: Column) -> Column:
    return F.slice(elements, first + 1, last - first + 1)


def descendants(elements: Column, element: Column) -> Column:
    """Return the selected descendants of an element."""
    return _slice_elements(elements, element["index"] + 1, element["last"])


def children(elements: Column, element: Column, *tags: str) -> Column:
    """Return the selected direct children of an element that match any of ``tags``."""
    subtree = descendants(elements, element)
    return F.filter(
        subtree,
        lambda child: (child["depth"] == element["depth"] + 1)
        & child["tag"].isin(*tags),
    )


def ancestors(elements: Column, element: Column) -> Column:
    """Return the selected ancestors of an element, innermost first."""
    return transform(reverse(element["ancestors"]), lambda index: elements[index])


def later_siblings(elements: Column, element: Column) -> Column:
    """Return the selected siblings that follow an element."""
    following = _slice_elements(elements, element["last"] + 1, element["parent_last"])
    return F.filter(following, lambda other: other["depth"] == element["depth"])


def elements_within_parent(elements: Column, element: Column) -> Column:
    """Return the selected descendants of an element's parent, even if the parent itself was not selected."""
    return _slice_elements(elements, element["parent_first"], element["parent_last"])
