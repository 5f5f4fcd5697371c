"""Text cleaning functions. Whitespace always means Unicode whitespace, including non-breaking spaces."""

from __future__ import annotations

import functools
import itertools
import unicodedata
from collections.abc import Iterable
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    initcap,
    lit,
    ltrim,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType

from wardlake.functions.arrays import let

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Control characters other than tab and line feed, the soft hyphen, the zero-width non-joiner, line and paragraph
# separators, and direction marks.
INVISIBLE_CHARS = r"\x00-\x08\x0B-\x1F\x7F-\x9F\u00AD\u200C\u200E\u200F\u2028-\u202E"
# Dashes, curly quotes, daggers, bullets and the ellipsis.
TYPOGRAPHIC_PUNCTUATION = r"\u2010-\u2027"
# Word separators, other than the ASCII space, that remain after invisible characters are removed.
OTHER_SPACES = r"\t\n\u00A0\u1680\u2000-\u200B\u202F\u205F\u3000"
# Printable ASCII and the letters of most scripts. Used by the fast path that skips already clean text.
SAFE_CHARS = r" -~\u00ae-\u167f"


def trim(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains any non-whitespace character."""
    return ltrim(text, lit(WHITE_SPACE)) != ""


def null_if_blank(text: Column) -> Column:
    """Return the text untrimmed, or null if it is blank."""
    return when(has_text(text), text)


def fill_null(text: Column | str, default: str = "") -> Column:
    return coalesce(text, lit(default))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return functools.reduce(or_, (text.startswith(prefix) for prefix in prefixes))


def extract(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def replace_if_present(
    text: Column, substring: str, pattern: str, replacement: str
) -> Column:
    """Replace ``pattern``, skipping the regex for text without ``substring``, which any match must require."""
    return let(
        text,
        lambda value: when(
            value.contains(substring), regexp_replace(value, pattern, replacement)
        ).otherwise(value),
    )


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text to ``data_type`` if it fully matches ``pattern`` and is valid; otherwise return null.

    Casts alone are too permissive, and each failure incurs the cost of an exception, even in ``try_cast``.
    """
    return when(text.rlike(rf"^(?:{pattern})\z"), text.try_cast(data_type))


def clean_text(text: Column, keep_punctuation: bool = False) -> Column:
    """Normalize text to a single line, removing invisible characters and collapsing whitespace."""
    visible = regexp_replace(
        text,
        f"[{INVISIBLE_CHARS}{'' if keep_punctuation else TYPOGRAPHIC_PUNCTUATION}]+",
        "",
    )
    collapsed = regexp_replace(
        visible, f"[ {OTHER_SPACES}]{{2,}}|[{OTHER_SPACES}]", " "
    )
    is_clean = text.rlike(rf"^(?>[{SAFE_CHARS}]*)\z") & ~text.contains("  ")
    return F.trim(when(is_clean, text).otherwise(collapsed))


def clean_label(text: Column | str) -> Column:
    """Clean a code description: drop pipes and bracketed notes, replace the obsolete ``ü``, collapse whitespace."""
    without_notes = regexp_replace(translate(text, "ü|", "u"), r"\[[^\]]+\]", "")
    return regexp_replace(without_notes, r"(?U)\s{2,}", " ")


def _normalize_nfkd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, form="NFKD")


@functools.cache
def _combining_mark_pattern() -> str:
    """Build a regex for marks with a nonzero combining class, which excludes vowel signs and variation selectors."""
    runs = itertools.groupby(
        map(chr, range(0x20000)),
        key=lambda character: unicodedata.combining(character) > 0,
    )
    ranges = "".join(
        f"{run[0]}-{run[-1]}"
        for run in (list(run) for is_combining, run in runs if is_combining)
    )
    # Matching against two hundred ranges is slow, so check the Latin accents first.
    return rf"\p{{M}}(?:(?<=[\u0300-\u034e])|(?<=[{ranges}]))"


def strip_accents(text: Column | str) -> Column:
    """Apply NFKD normalization and remove combining marks. Uses an Arrow kernel because Spark has no NFKD function."""
    return regexp_replace(
        arrow_udf(_normalize_nfkd, StringType())(text), _combining_mark_pattern(), ""
    )


def title_case(text: Column) -> Column:
    """Capitalize each run of letters, including after hyphens, keeping the particles da, de and do lowercase."""
    # initcap only capitalizes after a space, so insert a temporary space before each run of letters.
    capitalized = regexp_replace(
        initcap(regexp_replace(text, r"\p{L}+", " $0")), r" (?=\p{L})", ""
    )
    return regexp_replace(capitalized, r"(?U)D(?<=\bD)(?=[aeo]\b)", "d")


def escape_html(text: Column | str) -> Column:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text


def decode_utf8_ignore_errors(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes.

    Spark can only replace invalid bytes with U+FFFD, so any U+FFFD already in the input is escaped first and restored
    afterwards.
    """
    replacement, escape, escaped_escape, escaped_replacement = map(
        lit, ("\ufffd", "\x01", "\x01\x02", "\x01\x03")
    )
    text = content.cast("string")
    escaped_text = replace(
        replace(text, escape, escaped_escape), replacement, escaped_replacement
    )
    valid_text = replace(make_valid_utf8(escaped_text), replacement)
    restored_text = replace(
        replace(valid_text, escaped_replacement, replacement), escaped_escape, escape
    )
    return coalesce(try_validate_utf8(text), restored_text)
