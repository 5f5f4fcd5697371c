"""Functions for parsing and querying semi-structured JSON as ``variant`` in the JVM.

Upstream services send fields with inconsistent types, objects in place of arrays, and truncated payloads, so these
functions return null for missing or mistyped values instead of raising.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    length,
    lit,
    ltrim,
    map_filter,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from wardlake.functions import reparse
from wardlake.functions.arrays import let
from wardlake.operators.rows import with_columns_evaluated_once

# A variant normalizes 12.50 to 12.5. Such numbers are parsed as strings prefixed with this Unicode noncharacter.
NUMBER_SENTINEL = "\ufdd0"

_STRING = r'"(?>[^"\\]*)(?:\\.[^"\\]*)*+"'
_PLAIN_INTEGER = r"(?!-0)-?\d{1,38}+(?![\d.eE])"
_UP_TO_LOSSY_NUMBER = rf'((?:{_STRING}|[^"\d-]+|{_PLAIN_INTEGER})*+)'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"


def parse(json_str: Column, keep_digits: bool = False) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one complete JSON value.

    ``keep_digits`` preserves numeric literals verbatim. It costs an extra scan, so enable it only when storing numbers.
    """
    if keep_digits:
        tagged = regexp_replace(
            json_str, rf"\G{_UP_TO_LOSSY_NUMBER}{_NUMBER}", f'$1"{NUMBER_SENTINEL}$2"'
        )
        json_str = when(
            json_str.rlike(rf"^{_UP_TO_LOSSY_NUMBER}\z"), json_str
        ).otherwise(tagged)

    def unwrap_value(wrapper: Column) -> Column:
        return when(
            try_variant_get(wrapper, "$[1]", "string") == NUMBER_SENTINEL,
            at(wrapper, "$[0]"),
        )

    # Spark ignores content after the first value. Inside an array, that content fails to parse or shifts the sentinel.
    return let(
        try_parse_json(concat(lit("["), json_str, lit(f',"{NUMBER_SENTINEL}"]'))),
        unwrap_value,
    )


def with_parsed_json(
    df: DataFrame, output_col: str, json_str: Column, keep_digits: bool = False
) -> DataFrame:
    """Add a parsed variant column. Unlike ``parse``, this falls back to Python for JSON that Spark rejects."""
    parsed_df = with_columns_evaluated_once(
        df, **{output_col: parse(json_str, keep_digits)}
    )
    fallback = reparse.parse_variant(
        when(col(output_col).isNull(), json_str),
        NUMBER_SENTINEL if keep_digits else None,
    )
    return (
        with_columns_evaluated_once(parsed_df, _parsed=coalesce(output_col, fallback))
        .drop(output_col)
        .withColumnRenamed("_parsed", output_col)
    )


def at(value: Column | str, path: str) -> Column:
    """Return the variant at ``path``. JSON null is preserved as a value; only a missing field returns SQL null."""
    return try_variant_get(value, path, "variant")


def members(value: Column | str, path: str = "$") -> Column:
    """Return a JSON object as a map of variants."""
    return try_variant_get(value, path, "map<string,variant>")


def elements(value: Column | str, path: str = "$") -> Column:
    """Return a JSON array as an array of variants."""
    return try_variant_get(value, path, "array<variant>")


def array_length(value: Column | str, path: str = "$") -> Column:
    """Return the length of a JSON array without copying its elements."""
    return array_size(try_variant_get(value, path, "array<struct<_:boolean>>"))


def is_array(value: Column | str, path: str = "$") -> Column:
    return array_length(value, path).isNotNull()


def is_object(value: Column | str, path: str = "$") -> Column:
    return try_variant_get(value, path, "struct<_:boolean>").isNotNull()


def is_scalar(value: Column | str, path: str = "$") -> Column:
    """Check whether the value is neither an array nor an object."""
    return ~(is_object(value, path) | is_array(value, path))


def is_non_empty_object(value: Column | str, path: str = "$") -> Column:
    """Check whether the value is an object with at least one field."""
    return coalesce(
        size(try_variant_get(value, path, "map<string,struct<_:boolean>>")) > 0,
        lit(False),
    )


def is_true(value: Column | str, path: str) -> Column:
    return try_variant_get(value, path, "string").eqNullSafe("true")


def get_objects(value: Column | str, path: str) -> Column:
    """Return an array of the objects at ``path``, which may hold an array or a single object."""
    items = coalesce(elements(value, path), array(at(value, path)))
    return F.filter(items, lambda item: is_object(item))


def get_scalar_text(value: Column | str, path: str = "$") -> Column:
    """Return a known scalar as text: the decoded value of a string, or the literal of a number or boolean."""
    return ltrim(try_variant_get(value, path, "string"), lit(NUMBER_SENTINEL))


def text(value: Column | str, path: str = "$") -> Column:
    """Return a scalar as text, or null for an array or object."""
    return when(is_scalar(value, path), get_scalar_text(value, path))


def get_text_or_json(value: Column | str, path: str = "$") -> Column:
    """Return a scalar as text, or an array or object as JSON. Only null or missing fields return null."""
    return text(value, path).otherwise(
        _strip_number_sentinels(try_variant_get(value, path, "string"))
    )


def get_string_array(value: Column | str, path: str) -> Column:
    """Return a JSON array as an array of strings."""
    return transform(elements(value, path), lambda item: text(item))


def get_scalar_map(value: Column | str, path: str = "$") -> Column:
    """Return an object's scalar fields, including nulls, as a string map. Non-objects return an empty map."""
    scalar_fields = map_filter(members(value, path), lambda _, item: is_scalar(item))
    string_map = transform_values(scalar_fields, lambda _, item: get_scalar_text(item))
    return coalesce(string_map, expr("cast(map() as map<string,string>)"))


def with_scalar_map(
    df: DataFrame, output_col: str, json_str: Column, reread: bool = True
) -> DataFrame:
    """Add a column with the ``get_scalar_map`` result for a string known to be valid JSON.

    Flat objects without lossy numbers or duplicate keys skip variant parsing. Set ``reread`` to false to disable the
    fallback parser for input that Spark is known to accept.
    """
    is_simple_object = json_str.rlike(
        rf'^\{{(?:{_STRING}|[^"\d\[{{-]+|{_PLAIN_INTEGER})*+\z'
    )
    raw_map = when(is_simple_object, from_json(json_str, "map<string,string>"))
    direct_map = let(
        raw_map,
        lambda fields: when(
            size(array_distinct(map_keys(fields))) == size(fields), fields
        ),
    )
    direct_df = with_columns_evaluated_once(df, _direct=direct_map)
    if not reread:
        return direct_df.withColumn(
            output_col,
            coalesce("_direct", get_scalar_map(parse(json_str, keep_digits=True))),
        ).drop("_direct")
    parsed_df = with_parsed_json(
        direct_df, "_variant", when(col("_direct").isNull(), json_str), keep_digits=True
    )
    return parsed_df.withColumn(
        output_col, coalesce("_direct", get_scalar_map("_variant"))
    ).drop("_direct", "_variant")


def _strip_number_sentinels(json_str: Column) -> Column:
    return regexp_replace(json_str, f'"{NUMBER_SENTINEL}([^"]*)"', "$1")


def dumps(value: Column) -> Column:
    """Serialize a variant to JSON. For objects, a cast gives the same output as ``to_json`` in half the time."""
    return _strip_number_sentinels(
        when(is_object(value), value.cast("string")).otherwise(to_json(value))
    )


def _container_pattern(depth: int) -> str:
    """Build a regex matching an array or object in valid JSON, with up to ``depth`` levels of nesting."""
    nested_pattern = f"|{_container_pattern(depth - 1)}" if depth else ""
    return rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]+{nested_pattern})*+[\]}}]'


def split_json_array(json_str: Column, count: Column) -> Column:
    """Split a JSON array known to have ``count`` elements into one JSON string per element.

    Regex extraction is several times faster than reserializing, which is the fallback for very deeply nested arrays.
    """
    element_pattern = (
        rf'\G\s*+[\[,]\s*+({_STRING}|{_container_pattern(depth=16)}|[^\s,"\[\]{{}}]+)'
    )
    reserialized = transform(elements(parse(json_str, keep_digits=True)), dumps)
    extracted = regexp_extract_all(
        when(count.isNotNull(), json_str), lit(element_pattern)
    )
    return let(
        extracted,
        lambda matches: when(size(matches) < count, reserialized).otherwise(matches),
    )


def with_array_elements(df: DataFrame, json_str: Column) -> DataFrame:
    """Add ``is_list`` (whether the input is exactly one JSON array, of any size) and its ``elements`` as JSON strings.

    The ``reread`` column flags arrays that Spark rejected but the fallback parser accepted.
    """
    counted_df = with_columns_evaluated_once(df, _count=array_length(parse(json_str)))
    count = col("_count")
    reparsed_df = with_columns_evaluated_once(
        counted_df, _texts=reparse.parse_array_elements(when(count.isNull(), json_str))
    )
    used_fallback = col("_texts").isNotNull()
    items = coalesce("_texts", split_json_array(json_str, count))
    result_df = reparsed_df.withColumns(
        {
            "is_list": count.isNotNull() | used_fallback,
            "elements": items,
            "reread": used_fallback,
        }
    )
    return result_df.drop("_count", "_texts")


def _parse_at_path(json_str: Column, path: str, data_type: str) -> Column:
    """Parse the value at a dotted path of field names directly from the JSON string, preserving key order."""
    field_names = path.split(".")[1:]
    for name in reversed(field_names):
        data_type = f"struct<`{name}`: {data_type}>"
    return functools.reduce(
        operator.getitem,
        field_names,
        from_json(json_str, data_type, {"maxNumLen": str(2**31 - 1)}),
    )


def get_key_orders(json_str: Column, array_path: str, path: str = "$") -> Column:
    """For each element of a JSON array, return the keys of the object at ``path`` in source order (variants sort keys).

    Strings that are too long for Spark's parser are emptied first, since only key order matters here.
    """
    max_length = reparse.LONGEST_NAME
    shortened = regexp_replace(
        json_str, rf'"((?:[^"\\]|\\.){{0,{max_length}}}+)"|{_STRING}', '"$1"'
    )
    items = _parse_at_path(
        when(length(json_str) > max_length, shortened).otherwise(json_str),
        array_path,
        "array<string>",
    )
    return transform(
        items, lambda item: map_keys(_parse_at_path(item, path, "map<string,string>"))
    )


def get_ordered_keys(fields: Column | str, key_order: Column) -> Column:
    """Return a map's keys in a ``key_order`` from ``get_key_orders``, or in map order if ``key_order`` is null."""
    keys = map_keys(fields)
    return coalesce(array_union(array_intersect(key_order, keys), keys), keys)


def number(value: Column | str, path: str = "$") -> Column:
    """Return a JSON number as a double. Numeric strings return null."""
    return dumps(at(value, path)).try_cast("double")


def kind(value: Column) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``.

    The value must have been parsed without ``keep_digits``.
    """
    scalar_types = expr("map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')")
    scalar_type = coalesce(
        try_element_at(scalar_types, schema_of_variant(value)), lit("number")
    )
    return (
        when(is_object(value), "object")
        .when(is_array(value), "array")
        .otherwise(scalar_type)
    )
