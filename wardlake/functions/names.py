"""Sanitize column and table names for the warehouse.

The naming rules are plain Python functions because they apply both to DataFrame schemas and to headers in the data.
When used in column expressions, they run once per distinct header in a batch, never per cell.
"""

from __future__ import annotations

import itertools
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    exists,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

Names = list[str | None]


def sanitize_name(raw: str) -> str | None:
    """Reduce a name to ASCII letters, digits and underscores, preserving case. Return ``None`` if nothing remains."""
    ascii_only = "".join(filter(str.isascii, unicodedata.normalize("NFKD", raw)))
    name = re.sub(
        "[^A-Za-z0-9]+", lambda match: "__"[: len(match[0])], ascii_only
    ).strip("_")
    return f"_{name}" if name.isdigit() else name or None


def safe_names(raw: Iterable[str]) -> Names:
    return [sanitize_name(name) for name in raw]


def lower_safe_names(raw: Iterable[str]) -> Names:
    return [name and name.lower() for name in safe_names(raw)]


def make_names_unique(
    names: Iterable[str | None],
    reserved: Iterable[str] = (),
    fold: Callable[[str], str] = str,
) -> Names:
    """Append the first unused suffix (``_1``, ``_2``, ...) to each duplicate or reserved name, from left to right."""
    used_names = set(map(fold, reserved))

    def assign_unique_name(name: str) -> str:
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(1))
        )
        unique_name = next(
            candidate for candidate in candidates if fold(candidate) not in used_names
        )
        used_names.add(fold(unique_name))
        return unique_name

    return [name and assign_unique_name(name) for name in names]


def column_names(raw: Iterable[str]) -> Names:
    """Return sanitized, lowercase, unique column names."""
    return make_names_unique(lower_safe_names(raw))


def apply_naming_rule(
    header: Column | str, rule: Callable[[Sequence[str]], Names] = column_names
) -> Column:
    """Apply a naming rule to an array column of raw names."""

    def apply_rule(headers: pa.Array) -> pa.Array:
        encoded = headers.dictionary_encode()
        names = [rule(json.loads(raw)) for raw in encoded.dictionary.to_pylist()]
        return pa.array(names, pa.list_(pa.string())).take(encoded.indices)

    return arrow_udf(apply_rule, ArrayType(StringType()))(to_json(header))


def is_column_name(name: Column) -> Column:
    """Check whether ``column_names`` leaves a name unchanged, so it cannot collide with another such name."""
    return name.rlike(r"^[a-z][a-z0-9]*+(?:__?[a-z0-9]++)*+\z")


def zip_to_map(names: Column, values: Column) -> Column:
    """Zip unique names and string values into a map, skipping null names and padding values with empty strings."""
    entries = transform(
        names,
        lambda name, i: struct(
            name.alias("name"), when(i < size(values), values[i]).otherwise("")
        ),
    )
    is_aligned = ~exists(names, Column.isNull) & (size(names) == size(values))
    return when(is_aligned, map_from_arrays(names, values)).otherwise(
        map_from_entries(F.filter(entries, lambda entry: entry["name"].isNotNull()))
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_column_names(
    df: DataFrame, lower: bool = True, strict: bool = False
) -> DataFrame:
    """Sanitize column names by position. Drop blank-named columns and suffix duplicates, or raise if ``strict``."""
    sanitized_names = (lower_safe_names if lower else safe_names)(df.columns)
    unique_names = make_names_unique(sanitized_names, fold=str.lower)
    if strict and (None in unique_names or unique_names != sanitized_names):
        raise ValueError(f"Column names are blank or clash once cleaned: {df.columns}")
    return df.toDF(*(name or "_blank" for name in unique_names)).drop("_blank")
