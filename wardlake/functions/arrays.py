"""Helpers for array and map columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    sequence,
    transform,
    transform_keys,
    when,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression so it is evaluated once, however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching the predicate, or null if there is none."""
    return get(F.filter(items, lambda item: predicate(item)), 0)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    (condition, value), *rest = cases
    case_expr = when(condition, value)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def offsets(length: Column, step: Column | int) -> Column:
    """Return ``range(0, length, step)`` as an array, or null if ``length`` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1, lit(step)))


def byte_chunks(content: Column, size: Column) -> Column:
    """Split binary data into ``size``-byte chunks. Uses ``let`` because each read of a binary column copies it."""
    return let(
        content,
        lambda data: transform(
            offsets(F.length(data), size), lambda offset: data.substr(offset + 1, size)
        ),
    )


def prefix_keys(fields: Column, prefix: str) -> Column:
    """Add a prefix to every key in a map."""
    return transform_keys(fields, lambda key, _: concat(lit(prefix), key))


def merge_maps(base: Column, overrides: Column) -> Column:
    """Merge two maps, with ``overrides`` taking precedence on duplicate keys."""
    return let(
        overrides,
        lambda bound: map_concat(
            map_filter(base, lambda key, _: ~map_contains_key(bound, key)), bound
        ),
    )
