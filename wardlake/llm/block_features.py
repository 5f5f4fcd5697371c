"""Content extraction features for a leaf block: ancestor tags and class/id names, text metrics and page position.

A name such as "side" is only a hint. Each name category gets a separate feature per structural context (``SETTINGS``),
so the CRF learns that it is a strong signal on a small element and no signal on the wrapper of a whole article.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import compress, pairwise
from operator import or_

import numpy as np

from wardlake.llm.dom import TextBlock, Element, Page
from wardlake.llm.marks import (
    BOILERPLATE_MASK,
    HEADING_MASK,
    LANDMARK_MASK,
    FLAGS,
    MATCH_QUALIFIER_MASK,
    NAMED_BOILERPLATE_MASK,
)

# Tags that contain paragraphs rather than represent one.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav td".split()
)
# Headings that start a comment section.
COMMENTS_HEADING = re.compile(
    r"""(?ix) (?:(?:\d+|no|one|all|readers?'?|user)\ )? (?:comments?|replies|coment[aá]rios|commentaires|kommentare)
            (?:\ ?\(\d+\))?:?
        | (?:\d+|no|one)\ (?:comments?|repl(?:y|ies)|responses?|reactions?|thoughts?) (?:\ (?:on|to|for)\ .*)?
        | (?:leave|add|post)\ a\ (?:comment|reply) | join\ the\ (?:conversation|discussion)"""
)
# Contexts that make a boilerplate name ambiguous; the first match applies. In order, the element: contains the title or
# landmark; is a section whose id comes from its heading; may match the keyword by coincidence; holds most of the prose,
# together with similarly named elements; is a single paragraph; or has the keyword as part of a longer name.
WRAPPER, CHAPTER, EVERYDAY, BULK, PARAGRAPH, PARTIAL = SETTINGS = range(6)
# For each context, the name flags that still exclude text from the search for the title and largest container.
RETAINED_FLAGS = {
    WRAPPER: 0,
    CHAPTER: FLAGS["named_advert"],
    BULK: NAMED_BOILERPLATE_MASK & ~(FLAGS["named_side"] | FLAGS["named_gate"]),
    EVERYDAY: 0,
    PARAGRAPH: NAMED_BOILERPLATE_MASK & ~FLAGS["named_gate"],
    PARTIAL: NAMED_BOILERPLATE_MASK,
}
FIRST_NAME = (NAMED_BOILERPLATE_MASK & -NAMED_BOILERPLATE_MASK).bit_length() - 1
NAMES = NAMED_BOILERPLATE_MASK.bit_count()
# Minimum number of non-link characters for a block to count as prose.
MIN_PROSE_CHARS = 60

# Each metric is binned at these edges and one-hot encoded.
METRIC_BIN_EDGES = {
    "characters": (15, 40, 100, 250),
    "link_share": (0.01, 0.4, 0.9),
    "ends_sentence": (1,),
    "has_copyright": (1,),
    "in_furniture": (1,),
    "outside_landmark": (1,),
    "container_share": (0.1, 0.3, 0.6),
    "in_largest_container": (1,),
    "beside_title": (0, 1, 2),
    "under_comments_heading": (1,),
}
METRIC_BIT_OFFSET = len(FLAGS) + len(SETTINGS) * NAMES
FEATURE_BYTES = (
    METRIC_BIT_OFFSET + sum(len(edges) + 1 for edges in METRIC_BIN_EDGES.values()) + 7
) // 8
# Relative to the previous block: (same or different container) x (enters boilerplate, leaves it, or neither).
NUM_EDGE_TYPES = 6


class PageStructure:
    """The distribution of a page's text across its DOM elements. Lists are indexed by element number.

    ``marks`` holds the unambiguous flags of an element and its ancestors, and ``doubted`` their ambiguous name flags.
    """

    def __init__(self, page: Page):
        self.page, elements = page, page.elements
        self.prose = [0.0] * len(elements)
        self.linked = [0.0] * len(elements)
        for block in page.blocks:
            self.prose[block.element.number] += len(block.text) * (1 - block.link_share)
            self.linked[block.element.number] += len(block.text) * block.link_share
        self.last = list(range(len(elements)))
        self.below = [element.marks for element in elements]
        for element in reversed(elements[1:]):
            child = element.number
            parent = element.parent.number
            self.prose[parent] += self.prose[child]
            self.linked[parent] += self.linked[child]
            self.last[parent] = max(self.last[parent], self.last[child])
            self.below[parent] |= self.below[child]

        self._openers, self._namesakes = self._opening_blocks(), self._prose_by_name()
        self.marks = [0]
        self.doubted = [0]
        self.containers = [0]
        for element in elements[1:]:
            parent = element.parent
            flags, ambiguous_flags = self._marks_of(element, self.marks[parent.number])
            self.marks.append(flags | self.marks[parent.number])
            self.doubted.append(ambiguous_flags | self.doubted[parent.number])
            self.containers.append(
                parent.number
                if parent.tag in CONTAINER_TAGS
                else self.containers[parent.number]
            )
        self.comments = set(self._under_comments_headings())

    def _opening_blocks(self) -> dict[int, TextBlock]:
        """Map the number of each non-empty element to its first text block."""
        first_blocks = {}
        for block in self.page.blocks:
            element = block.element
            while element and element.number not in first_blocks:
                first_blocks[element.number], element = block, element.parent
        return first_blocks

    def _prose_by_name(self) -> Counter:
        """Sum prose length per combination of boilerplate name flags, counting only the outermost elements."""
        totals, subtree_ends = Counter(), {}
        for element in self.page.elements:
            if (
                flags := element.marks & NAMED_BOILERPLATE_MASK
            ) and element.number > subtree_ends.get(flags, 0):
                totals[flags] += self.prose[element.number]
                subtree_ends[flags] = self.last[element.number]
        return totals

    def _under_comments_headings(self) -> Iterator[int]:
        """Yield the block indices from a heading such as "3 comments" to the end of its section.

        The heading must follow other text. If a sibling heading of the same level then introduces more prose, the
        section is treated as part of the article and skipped.
        """
        blocks = self.page.blocks
        elements = self.page.elements
        start = 1
        while start < len(blocks):
            heading = elements[blocks[start].element.box]
            end = start + 1
            if heading.marks & FLAGS["heading"] and COMMENTS_HEADING.fullmatch(
                blocks[start].text
            ):
                section = heading.parent
                resumed = False
                is_chapter = False
                while end < len(blocks) and not self._holds(
                    section.number, blocks[end].element.number
                ):
                    section = section.parent
                while (
                    end < len(blocks)
                    and self._holds(section.number, blocks[end].element.number)
                    and not is_chapter
                ):
                    block, end = blocks[end], end + 1
                    if (
                        box := elements[block.element.box]
                    ).tag == heading.tag and box.parent is heading.parent:
                        resumed = not COMMENTS_HEADING.fullmatch(block.text)
                    is_chapter = (
                        resumed
                        and len(block.text) * (1 - block.link_share) >= MIN_PROSE_CHARS
                    )
                yield from () if is_chapter else range(start, end)
            start = end

    def _wraps_article(self, element: Element, parent_flags: int) -> bool:
        """Return whether an element contains the article or its title, and so is not boilerplate despite its name."""
        subtree_flags = self.below[element.number]
        has_most_prose = 2 * self.prose[element.number] > self.prose[0]
        in_article = (
            parent_flags & LANDMARK_MASK
            or parent_flags & element.marks & FLAGS["named_content"]
        )
        return bool(
            (subtree_flags & FLAGS["title"] and (in_article or has_most_prose))
            or (subtree_flags & FLAGS["main"] and has_most_prose)
            or (
                element.tag == "form"
                and has_most_prose
                and subtree_flags & (LANDMARK_MASK | FLAGS["named_content"])
            )
        )

    def _setting(self, element: Element, parent_flags: int) -> int | None:
        """Return the first context in ``SETTINGS`` that applies to a named element. Link-heavy containers get None."""
        flags = element.marks
        first_block = self._openers.get(element.number)
        if self._wraps_article(element, parent_flags):
            return WRAPPER
        if (
            self.linked[element.number] > self.prose[element.number]
            and not flags & FLAGS["paragraph"]
        ):
            return None
        if (
            flags & FLAGS["only_in_id"]
            and first_block
            and self.page.elements[first_block.element.box].marks & HEADING_MASK
        ):
            if parent_flags & (
                LANDMARK_MASK | FLAGS["named_content"]
            ) and not COMMENTS_HEADING.fullmatch(first_block.text):
                return CHAPTER
        if flags & FLAGS["everyday_word"]:
            return EVERYDAY
        # Exclude comments from the total, since they can be longer than the article itself.
        non_comment_chars = self.prose[0] - self._namesakes[FLAGS["named_comment"]]
        if (
            not flags & FLAGS["named_comment"]
            and 2 * self._namesakes[flags & NAMED_BOILERPLATE_MASK] > non_comment_chars
        ):
            return BULK
        return (
            PARAGRAPH
            if flags & FLAGS["paragraph"]
            else PARTIAL if flags & FLAGS["in_longer_name"] else None
        )

    def _marks_of(self, element: Element, parent_flags: int) -> tuple[int, int]:
        """Return an element's own unambiguous flags, and its ambiguous name flags as context-specific feature bits."""
        flags = element.marks & ~MATCH_QUALIFIER_MASK
        ambiguous_flags = 0
        if flags & parent_flags & FLAGS["article"]:
            flags |= FLAGS["inner_article"]
        if (
            element.parent.tag == "article"
            and self.below[element.number] & FLAGS["heading"]
        ):
            flags &= ~(FLAGS["header"] | FLAGS["named_header"])
        if (
            flags & NAMED_BOILERPLATE_MASK
            and (context := self._setting(element, parent_flags)) is not None
        ):
            ambiguous_flags = (
                (flags & NAMED_BOILERPLATE_MASK)
                >> FIRST_NAME
                << len(FLAGS) + context * NAMES
            )
            flags &= ~NAMED_BOILERPLATE_MASK | RETAINED_FLAGS[context]
        if flags & BOILERPLATE_MASK and self._wraps_article(element, parent_flags):
            flags &= ~BOILERPLATE_MASK
        return flags, ambiguous_flags

    def _holds(self, outer: int, inner: int) -> bool:
        return outer <= inner <= self.last[outer]

    def _title_and_scope(self, content_ids: Sequence[int]) -> tuple[int, int] | None:
        """Return the first title in ``content_ids`` that is followed by text, and the smallest container of both."""
        title_indices = [
            i
            for i, node_id in enumerate(content_ids[:-1])
            if self.marks[node_id] & FLAGS["title"]
        ]
        if not title_indices:
            return None
        title = content_ids[title_indices[0]]
        scope = self.containers[content_ids[title_indices[0]]]
        while not self._holds(scope, content_ids[title_indices[0] + 1]):
            scope = self.containers[scope]
        return title, scope

    def describe(self) -> tuple[bytes, list[int]]:
        """Return the concatenated feature bitsets of all blocks, and each block's incoming edge type."""
        blocks = self.page.blocks
        node_ids = [block.element.number for block in blocks]
        containers = [self.containers[block.element.box] for block in blocks]
        in_boilerplate = [
            self.marks[node_id] & BOILERPLATE_MASK or i in self.comments
            for i, node_id in enumerate(node_ids)
        ]
        content_mask = [
            not boilerplate and block.link_share < 0.5
            for block, boilerplate in zip(blocks, in_boilerplate)
        ]
        chars_by_container = Counter()
        for block, container, is_content in zip(blocks, containers, content_mask):
            chars_by_container[container] += len(block.text) * is_content
        largest_container = max(
            chars_by_container, key=chars_by_container.get, default=0
        )
        content_ids = list(compress(node_ids, content_mask))
        title = self._title_and_scope(content_ids)
        landmarks = (
            reduce(or_, (self.marks[node_id] for node_id in content_ids), 0)
            & LANDMARK_MASK
        )

        features = []
        for i, (block, node_id, container) in enumerate(
            zip(blocks, node_ids, containers)
        ):
            metrics = (
                len(block.text),
                block.link_share,
                block.text[-1] in ".!?…。",
                "©" in block.text,
                in_boilerplate[i],
                landmarks & ~self.marks[node_id],
                self.prose[container] / (self.prose[0] + 1),
                self._holds(largest_container, node_id),
                (
                    -1
                    if title is None
                    else 2 if self._holds(title[1], node_id) else node_id > title[0]
                ),
                i in self.comments,
            )
            bits = self.marks[node_id] | self.doubted[node_id]
            bit_offset = METRIC_BIT_OFFSET
            for metric, edges in zip(metrics, METRIC_BIN_EDGES.values()):
                bits |= 1 << bit_offset + bisect(edges, metric)
                bit_offset += len(edges) + 1
            features.append(bits.to_bytes(FEATURE_BYTES))
        transitions = pairwise([(0, 0), *zip(containers, map(bool, in_boilerplate))])
        return b"".join(features), [
            (prev != curr) + 2 * ((flag - prev_flag) % 3)
            for (prev, prev_flag), (curr, flag) in transitions
        ]


def build_feature_matrix(bitsets: bytes) -> np.ndarray:
    """Unpack concatenated bitsets into a binary feature matrix with one row per bitset."""
    return (
        np.unpackbits(np.frombuffer(bitsets, np.uint8))
        .reshape(-1, 8 * FEATURE_BYTES)
        .astype(np.float64)
    )
