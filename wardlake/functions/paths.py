"""Extract the components of an object-store path, ``[scheme://]bucket/folder/stem.extension``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index

_SCHEME = r"^(?:[a-z][a-z0-9]*://)?+"


def bucket(path: Column | str) -> Column:
    return regexp_extract(path, _SCHEME + "([^/]*)", 1)


def folder(path: Column | str) -> Column:
    """Return the prefix between the bucket and the file name, which may be empty."""
    return regexp_extract(path, "(?s)" + _SCHEME + "[^/]*/(.*)/", 1)


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def strip_extension(path: Column | str) -> Column:
    return regexp_replace(path, r"\.[^./]*\z", "")


def stem(path: Column | str) -> Column:
    return strip_extension(file_name(path))


def extension(path: Column | str) -> Column:
    """Return the file extension without the dot, or an empty string if there is none."""
    return regexp_extract(path, r"\.([^./]*)\z", 1)
