from __future__ import annotations

import json
import re
import unicodedata
from datetime import date, datetime
from zoneinfo import ZoneInfo

LOCAL_TIMEZONE = ZoneInfo("America/Sao_Paulo")
WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


class RawNumber(str):
    """A JSON number that preserves its original text representation."""


def trim(text):
    return text and text.strip(WHITESPACE_CHARS)


def parse_json(text):
    try:
        return json.loads(text, parse_int=RawNumber, parse_float=RawNumber)
    except (TypeError, ValueError):
        return None


def get_nested(node, *keys):
    for key in keys:
        node = node.get(key) if isinstance(node, dict) else None
    return node


def scalar_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return str(value) if isinstance(value, str) else None


def scalars(node, prefix=""):
    fields = node.items() if isinstance(node, dict) else ()
    return {
        prefix + name: scalar_text(value)
        for name, value in fields
        if not isinstance(value, (dict, list))
    }


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def try_make_datetime(*parts):
    try:
        return datetime(*map(int, parts))
    except ValueError:
        return None


def clean_name(raw):
    name = unicodedata.normalize("NFKD", trim(raw)).encode("ascii", "ignore").decode()
    name = "".join(c if c.isalnum() else "_" for c in name)
    while "___" in name:
        name = name.replace("___", "__")
    name = name.strip("_")
    return "_" * name.isdigit() + name or None


def lower_name(raw):
    return (clean_name(raw) or "").lower() or None


def distinct(names):
    unique_names = []
    for name in names:
        suffix, candidate = 0, name
        while name and candidate in unique_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names.append(candidate)
    return unique_names


def clean_text(text):
    def normalize_char(char):
        code_point = ord(char)
        if code_point in (0xAD, 0x200C):
            return ""
        if (
            code_point in (9, 10, 0xA0, 0x202F, 0x205F)
            or 0x2000 <= code_point <= 0x200B
        ):
            return " "
        return (
            ""
            if code_point < 0x20
            or 0x7F <= code_point <= 0x9F
            or 0x200E <= code_point <= 0x202E
            else char
        )

    return text and " ".join("".join(map(normalize_char, text)).split())
