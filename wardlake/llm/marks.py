"""Classify an HTML element's role in a page from its tag and attributes, as a bitmask of *flags*."""

from __future__ import annotations

import re

# Tags in the same group share one flag.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset label search",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "li dd dt",
    "cell": "td th caption",
    "quote": "blockquote pre figure",
}
# Keywords commonly used in a class, id or role to identify page sections.
NAME_GROUPS = {
    "named_content": "article body content entry main post prose story text",
    "named_menu": "breadcrumb menu nav navbar navigation pager pagination skip toc toolbar topbar",
    "named_header": "banner brand header logo masthead",
    "named_footer": "colophon contentinfo copyright foot footer legal rodape",
    "named_side": "aside complementary popular rail recommended related side sidebar trending widget",
    "named_advert": """ad adsbygoogle adv advert advertisement advertising anuncio anzeige promo publicidad publicidade
        publicite sponsor sponsored werbung""",
    "named_notice": "alert consent cookie dialog disclaimer gdpr modal notice notification overlay popup",
    "named_gate": "locked metered paywall premium subscriber",
    "named_form": "login newsletter search share sharing signup social subscribe",
    "named_comment": """comentario comment commentaire discussion disqus feedback kommentar kommentare replies reply
        respond response""",
}
# Boilerplate keywords that also have ordinary meanings, as in "side-effects".
AMBIGUOUS_WORDS = frozenset(
    """alert brand consent cookie dialog discussion feedback foot legal modal popular rail related response search side
    share sharing skip social widget""".split()
)
# Qualifiers that lower confidence in an element's boilerplate keyword matches: all are part of a longer name, all are
# ambiguous words in such a name, or all are in the id, which is often derived from a heading.
MATCH_QUALIFIERS = ("in_longer_name", "everyday_word", "only_in_id")
FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*TAG_GROUPS, *NAME_GROUPS, "hidden", "inner_article", *MATCH_QUALIFIERS]
    )
}
TAG_FLAGS = {
    tag: FLAGS[group] for group, tags in TAG_GROUPS.items() for tag in tags.split()
}
NAME_FLAGS = {
    word: FLAGS[group] for group, words in NAME_GROUPS.items() for word in words.split()
}
CONTENT_FLAG_NAMES = (
    "article",
    "main",
    "title",
    "heading",
    "paragraph",
    "item",
    "cell",
    "quote",
    "named_content",
)
LANDMARK_MASK = FLAGS["article"] | FLAGS["main"]
HEADING_MASK = FLAGS["title"] | FLAGS["heading"]
BOILERPLATE_MASK = sum(
    flag
    for name, flag in FLAGS.items()
    if name not in (*CONTENT_FLAG_NAMES, *MATCH_QUALIFIERS)
)
NAMED_BOILERPLATE_MASK = BOILERPLATE_MASK & sum(FLAGS[name] for name in NAME_GROUPS)
MATCH_QUALIFIER_MASK = sum(FLAGS[name] for name in MATCH_QUALIFIERS)

ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A keyword may be concatenated with a generic prefix or suffix, as in "sitefooter" and "adcontainer".
COMPOUND_NAME_PATTERN = re.compile(
    rf"(?:bottom|global|left|main|page|reader|right|site|top|user)?({'|'.join(NAME_FLAGS)})s?"
    r"(?:area|banner|bar|block|box|container|links|list|posts|section|slot|unit|wrap|wrapper)?"
)
# Modifier classes, such as "has-sidebar" and "tag-social", describe an element's state or topic rather than its role.
MODIFIER_PATTERN = re.compile(
    r"(?:category|has|no|tag|with|without)[-_]|comments[-_](?:closed|open)\Z"
)
HIDDEN_PATTERN = re.compile(
    r"(?is)hidden=|aria-hidden=true|style=.*(?:display\s*:\s*none|visibility\s*:\s*hidden)"
)

NAME_CACHE_SIZE = 2**12

# A plain dict is serialized with the task. Using ``lru_cache`` would require the package on every executor.
_name_flags_cache: dict[str, int] = {}


def _parse_name_flags(name: str) -> int:
    """Return the keyword flags and match qualifiers for a single class, id or role."""
    matches = [
        COMPOUND_NAME_PATTERN.fullmatch(word.lower())
        for word in NAME_WORD_PATTERN.findall(name)
    ]
    flags = sum({NAME_FLAGS[match[1]] for match in matches if match})
    if not (
        all(matches)
        or COMPOUND_NAME_PATTERN.fullmatch(
            "".join(NAME_WORD_PATTERN.findall(name)).lower()
        )
    ):
        boilerplate_words = {
            match[1]
            for match in matches
            if match and NAME_FLAGS[match[1]] & BOILERPLATE_MASK
        }
        flags |= FLAGS["in_longer_name"] | FLAGS["everyday_word"] * (
            boilerplate_words <= AMBIGUOUS_WORDS
        )
    return flags


def _get_name_flags(name: str) -> int:
    if (flags := _name_flags_cache.get(name)) is None:
        if len(_name_flags_cache) >= NAME_CACHE_SIZE:
            _name_flags_cache.clear()
        flags = _name_flags_cache[name] = _parse_name_flags(name)
    return flags


def get_element_flags(tag: str, attributes: str) -> int:
    """Return an element's flags, independent of the surrounding elements.

    Attributes on ``html`` and ``body`` are ignored because they describe the whole page rather than its sections.
    """
    flags = TAG_FLAGS.get(tag, 0)
    flags_per_name = [_get_name_flags(tag)] if "-" in tag else []
    for name, *value_groups in (
        ATTRIBUTE_PATTERN.findall(attributes)
        if attributes and tag not in ("html", "body")
        else ()
    ):
        name, value = name.lower(), "".join(value_groups)
        # Skip heading ids, which are usually derived from the heading text, and multi-word labels, which are prose.
        if name in ("class", "role", "itemprop") or (
            name == "id" and not flags & HEADING_MASK
        ):
            qualifier = FLAGS["only_in_id"] * (name == "id")
            flags_per_name += [
                _get_name_flags(token) | qualifier
                for token in value.split()
                if not MODIFIER_PATTERN.match(token)
            ]
        elif name == "aria-label" and value.isalpha():
            flags_per_name.append(_get_name_flags(value))
        elif f"{name}-".startswith("data-ad-"):
            flags_per_name.append(FLAGS["named_advert"])
        elif HIDDEN_PATTERN.match(f"{name}={value}"):
            flags |= FLAGS["hidden"]
    qualifiers = MATCH_QUALIFIER_MASK
    for name_flags in flags_per_name:
        flags |= name_flags & ~MATCH_QUALIFIER_MASK
        qualifiers &= (
            name_flags if name_flags & BOILERPLATE_MASK else MATCH_QUALIFIER_MASK
        )
    return flags | qualifiers if flags & NAMED_BOILERPLATE_MASK else flags
