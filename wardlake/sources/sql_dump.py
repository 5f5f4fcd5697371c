"""Parse single-row ``INSERT`` statements from SQL dumps without executing any SQL.

A line that begins with ``INSERT INTO`` always starts a new statement, regardless of what precedes it. Dumps are
therefore splittable at any byte offset: each split owns the statements that start in it and reads past its boundary to
finish the last one.
"""

from __future__ import annotations

import io
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    left,
    lit,
    ltrim,
    make_valid_utf8,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from wardlake.functions.arrays import let
from wardlake.functions.text import WHITE_SPACE, extract, trim
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.sources.files import BLOCK_BYTES, CONTENT_COLUMNS, read_blocks

COMMENT_PREFIXES = ("--", "/*", "#")

_INDENT = r"[^\S\n]*+"
_INSERT = r"(?i:insert[^\S\n]+into)"
_QUOTED = r"""'(?:[^'\\]+|\\.)*+'|"(?:[^"\\]+|\\.)*+"|\\."""
# Matches through the table name and, if there is a column list, through the opening parenthesis of VALUES.
_INSERT_HEADER = rf"(?U)^{_INSERT}\s*([^\s(]+)(?:\s*\(([^()]+)\)\s*(?i:values)\s*\()?"


def _read_statements(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read the lines that start in a byte range, plus any lines needed to complete the last statement."""
    file.seek(max(offset - 1, 0))
    reader = io.BufferedReader(file)
    skipped_bytes = len(reader.readline(length + 1)) - 1 if offset else 0
    if skipped_bytes >= length:
        return b""
    block = reader.read(length - skipped_bytes - 1) + reader.readline()
    if not re.search(rb"(?i)insert", block):
        return b""
    continuation_lines = []
    for line in reader:
        text = line.decode(errors="replace").strip(WHITE_SPACE)
        if re.match(_INSERT, text):
            break
        continuation_lines.append(line)
        if text.endswith(";") and not text.startswith(COMMENT_PREFIXES):
            break
    return b"".join([block, *continuation_lines])


def _normalize_statement(lines: Column) -> Column:
    """Collapse trimmed SQL text to one line, removing comment lines and stopping at the first line-ending ``;``."""
    comment_pattern = "|".join(map(re.escape, COMMENT_PREFIXES))
    uncommented = regexp_replace(
        lines, rf"(?U)\n{_INDENT}(?:{comment_pattern})[^\n]*", ""
    )
    statement = split(uncommented, rf"(?U);{_INDENT}(?:\n|\z)", 2)[0]
    joined = array_join(
        array_remove(transform(split(statement, "\n"), lambda line: trim(line)), ""),
        " ",
    )
    return when(lines.contains("\n"), joined).otherwise(trim(rtrim(lines, lit(";"))))


def _normalize_identifiers(identifiers: Column) -> Column:
    return trim(replace(replace(identifiers, lit("`")), lit("public.")))


def _split_by_depth(listed: Column) -> Column:
    """Fallback for ``_split_values`` that tracks nesting depth over tokens ending in a comma or parenthesis."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.endswith("(").cast("int")
            - token.endswith(")").cast("int")
        )
        end = state["end"] + F.length(token)
        ends_value = when(depth < 0, end == F.length(listed)).otherwise(
            (depth == 0) & token.endswith(",")
        )
        offsets = when(ends_value, array_append(state["cuts"], end)).otherwise(
            state["cuts"]
        )
        next_state = struct(
            depth.alias("depth"), end.alias("end"), offsets.alias("cuts")
        )
        return when(state["depth"] < 0, state).otherwise(next_state)

    def slice_values(state: Column) -> Column:
        offsets = state["cuts"]
        return transform(
            F.slice(offsets, 2, size(offsets)),
            lambda end, i: listed.substr(offsets[i] + 1, end - offsets[i]),
        )

    tokens = regexp_extract_all(
        listed, lit(rf"""(?s)\G(?:[^,()'"\\]+|{_QUOTED})*+[,()]"""), 0
    )
    return aggregate(
        tokens,
        expr("named_struct('depth', 0, 'end', 0, 'cuts', array(0))"),
        consume_token,
        slice_values,
    )


def _has_closing_paren(values: Column) -> Column:
    return coalesce(try_element_at(values, lit(-1)).endswith(")"), lit(False))


def _split_values(listed: Column) -> Column:
    """Split the text after ``VALUES (`` on commas outside quotes and parentheses.

    Each element keeps its trailing comma. The last keeps the closing parenthesis, unless the input is unbalanced.
    A single regex provides a fast path for the common case of at most one level of parentheses.
    """
    parens_pattern = rf"""\((?:[^()'"\\]+|{_QUOTED})*+\)"""
    matches = regexp_extract_all(
        listed,
        lit(rf"""(?s)\G(?:[^,()'"\\]+|{_QUOTED}|{parens_pattern})*+(?:,|\)\z)"""),
        0,
    )
    return let(
        matches,
        lambda values: when(_has_closing_paren(values), values).otherwise(
            let(listed, _split_by_depth)
        ),
    )


def _parse_literal(value: Column) -> Column:
    """Unquote and unescape a string literal. ``NULL`` becomes an empty string and other values are unchanged."""

    def unescape(segment: Column) -> Column:
        for escape, character in ((r"\n", "\n"), (r"\r", "\r"), (r"\t", "\t")):
            segment = replace(segment, lit(escape), lit(character))
        return when(
            value.startswith("'"), regexp_replace(segment, r"""\\(['"])|'(')""", "$1$2")
        ).otherwise(regexp_replace(segment, r"""\\(['"])|"(")""", "$1$2"))

    quote = substring(value, 1, 1)
    inner = substring(value, 2, F.length(value) - 2)
    is_quoted = quote.isin("'", '"') & value.endswith(quote)
    # Split on escaped backslashes first to avoid double unescaping.
    decoded = array_join(transform(split(inner, r"\\\\"), unescape), "\\")
    return (
        when(
            is_quoted,
            when(inner.contains("\\") | inner.contains(quote), decoded).otherwise(
                inner
            ),
        )
        .when(upper(value) == "NULL", "")
        .otherwise(value)
    )


def read_sql_dumps(
    files: DataFrame, tables: Collection[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Parse the dumps in a file listing into one row per ``INSERT`` into ``tables``, keeping the listing's metadata.

    Valid statements have ``source_table`` and a ``fields`` map. For rejected statements, ``fields`` is null,
    ``problem`` holds the rejection reason and ``statement`` holds the SQL text.
    """
    metadata_columns = [name for name in files.columns if name not in CONTENT_COLUMNS]
    blocks = read_blocks(files, lit(block_bytes), _read_statements)
    text = ltrim(make_valid_utf8(col("block").cast("string")), lit("\ufeff"))
    raw_statements = blocks.select(
        *metadata_columns,
        explode(split(text, rf"(?U)\n(?={_INDENT}{_INSERT})")).alias("lines"),
    )
    statements = with_columns_evaluated_once(
        with_columns_evaluated_once(raw_statements, trimmed=trim("lines")),
        statement=_normalize_statement(col("trimmed")),
    )
    statements = with_columns_evaluated_once(
        statements, head=regexp_extract("statement", _INSERT_HEADER, 0)
    )
    with_source_table = with_columns_evaluated_once(
        statements,
        source_table=_normalize_identifiers(regexp_extract("head", _INSERT_HEADER, 1)),
    )
    parsed = with_columns_evaluated_once(
        with_source_table.where(col("source_table").isin(*tables)),
        names=split(
            _normalize_identifiers(extract("head", r"\(([^()]+)\)")), r"(?U)\s*,\s*"
        ),
        values=_split_values(substr("statement", F.length("head") + 1)),
    )
    is_closed = _has_closing_paren(col("values"))
    rejection_reason = (
        when(col("names").isNull(), "no column list or no values")
        .when(size(array_distinct("names")) < size("names"), "repeated column")
        .when(
            ~is_closed | (size("values") != size("names")),
            "values do not match columns",
        )
    )
    literals = transform("values", lambda token: trim(left(token, F.length(token) - 1)))
    is_valid = col("problem").isNull()
    return with_columns_evaluated_once(parsed, problem=rejection_reason).select(
        *metadata_columns,
        "source_table",
        when(
            is_valid, map_from_arrays("names", transform(literals, _parse_literal))
        ).alias("fields"),
        "problem",
        when(~is_valid, col("statement")).alias("statement"),
    )
