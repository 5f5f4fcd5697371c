"""Read CSV files with per-file headers, preserving row numbers.

Spark's CSV source applies one schema to all files by position and does not preserve row order. Exports with schema
drift, or whose first row is significant, need per-file headers and row numbers. Large files in storage are first split
into chunks in parallel (see ``csv_ranges``). Each chunk or small file is then split into records, repartitioned in
blocks, and parsed in the JVM.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    col,
    concat,
    exists,
    get,
    greatest,
    inline,
    lit,
    ltrim,
    map_from_entries,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from wardlake.functions.arrays import let
from wardlake.operators.rows import spread, with_columns_evaluated_once
from wardlake.sources.csv_ranges import split_by_byte_range
from wardlake.sources.files import split_into_chunks, split_by_size, with_payload

RECORDS_PER_BLOCK = 2000
PIECE_BYTES = 16 * 2**20
HEADER_BYTES = 2**16


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Lines end in LF or CRLF, cells may be double-quoted, and empty lines are skipped."""

    separator: str = ","
    backslash_escapes: bool = False
    skip_leading_spaces: bool = False
    drop_nul: bool = False

    def __post_init__(self):
        if len(self.separator.encode()) != 1:
            raise ValueError("A separator must be one ASCII character")

    @property
    def _cell(self) -> str:
        """Regex for one raw cell. Possessive quantifiers prevent stack overflows on long cells."""
        separator = re.escape(self.separator)
        if self.backslash_escapes:
            quoted = r'[^"\\]+|\\.?'
            unquoted = rf"[^{separator}\r\n\\]+|\\.?"
        else:
            quoted = r'[^"]+|""'
            unquoted = rf"[^{separator}\r\n]+"
        spaces = " *+" if self.skip_leading_spaces else ""
        return rf'{spaces}((?:"(?:{quoted})*+"?+)?+(?:{unquoted}|\r(?!\n))*+)'

    @property
    def _record(self) -> str:
        plain_line = r'(?>[^"\\\r\n]+)(?=\r?\n)'
        return rf"(?s){plain_line}|(?!\r?\n|\z){self._cell}(?:{re.escape(self.separator)}{self._cell})*+"

    def _text(self, payload: Column) -> Column:
        text = ltrim(payload.cast("string"), lit("\ufeff"))
        return replace(text, lit("\0")) if self.drop_nul else text

    def records(self, payload: Column) -> Column:
        """Split a file into raw records, starting with the header."""
        return regexp_extract_all(self._text(payload), lit(self._record), 0)

    def header(self, payload: Column) -> Column:
        """Parse a file's header cells without parsing the remaining records."""
        return self.cells(regexp_substr(self._text(payload), lit(self._record)))

    def pieces(
        self, stream: BinaryIO, piece_bytes: int = PIECE_BYTES
    ) -> Iterator[tuple[int, bytes]]:
        """Split a stream of any length into ``(row offset, chunk)`` pairs, repeating the header in each chunk."""
        record_pattern = re.compile(self._record.replace(r"\z", r"\Z").encode())
        chunks = iter(functools.partial(stream.read, piece_bytes), b"")
        chunks = (
            (chunk.replace(b"\0", b"") for chunk in chunks) if self.drop_nul else chunks
        )
        header = None
        row_offset = 0
        buffer = next(chunks, b"").removeprefix(codecs.BOM_UTF8)
        for chunk in chunks:
            # The last record may be incomplete, so keep it buffered for the next chunk.
            complete_matches = list(record_pattern.finditer(buffer))[:-1]
            if len(complete_matches) > 1:
                records = [match[0] for match in complete_matches]
                header = header or records.pop(0)
                yield row_offset, b"\r\n".join([header, *records])
                row_offset = row_offset + len(records)
                buffer = buffer[complete_matches[-1].end() :]
            buffer += chunk
        yield row_offset, b"\r\n".join([header, buffer]) if header else buffer

    def _unquoted(self, cell: Column) -> Column:
        if self.backslash_escapes:
            quoted = regexp_replace(cell, r'(?s)\\(.)|"', "$1")
            unquoted = regexp_replace(cell, r"(?s)\\(.)", "$1")
        else:
            quoted = regexp_replace(cell, r'^"|"("?)', "$1")
            unquoted = cell
        return when(cell.startswith('"'), quoted).otherwise(unquoted)

    def cells(self, record: Column) -> Column:
        """Parse a record into cells. Most records have no quotes or escapes and use a plain split as a fast path."""
        separator = re.escape(self.separator)
        raw_cells = regexp_extract_all(
            concat(lit(self.separator), record), lit(f"(?s){separator}{self._cell}")
        )
        needs_unquoting = (
            record.contains('"') | record.contains("\\")
            if self.backslash_escapes
            else record.contains('"')
        )
        split_cells = (
            split(ltrim(record), f"{separator} *")
            if self.skip_leading_spaces
            else split(record, separator)
        )
        return when(needs_unquoting, transform(raw_cells, self._unquoted)).otherwise(
            split_cells
        )

    def line(self, cells: Column) -> Column:
        """Serialize cells as one CSV record, quoting where needed. Nulls are written as empty cells."""

        def quote_if_needed(cell: Column) -> Column:
            quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
            return when(
                cell.rlike(rf'[{re.escape(self.separator)}"\r\n]'), quoted
            ).otherwise(cell)

        joined = array_join(transform(cells, quote_if_needed), self.separator, "")
        return regexp_replace(joined, r"^\z", '""')


COMMA = Dialect(",")
SEMICOLON = Dialect(";")


def read_csv_headers(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each file's metadata columns and parsed ``header``. Only the start of a large file is read."""
    first_chunks = split_into_chunks(
        files, lambda stream: itertools.islice(dialect.pieces(stream, HEADER_BYTES), 1)
    )
    return first_chunks.withColumn("header", dialect.header(col("payload"))).drop(
        "payload", "rows_before"
    )


def read_csv_chunks(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Read files as chunks, each with a ``payload`` that starts with the header and a ``rows_before`` offset."""

    def read_as_single_chunk(df: DataFrame) -> DataFrame:
        return with_payload(df).withColumn("rows_before", lit(0).cast("bigint"))

    if "location" not in files.columns:
        return read_as_single_chunk(files)
    small_files, large_files, range_bytes, num_tasks = split_by_size(files, PIECE_BYTES)
    if large_files is None:
        return read_as_single_chunk(small_files)
    return read_as_single_chunk(small_files).unionByName(
        split_by_byte_range(
            large_files.drop("payload"), dialect, range_bytes, num_tasks
        )
    )


def read_csv_rows(
    files: DataFrame,
    dialect: Dialect,
    rename: Callable[[Column], Column] | None = None,
    keep_empty_files: bool = False,
    block_records: int = RECORDS_PER_BLOCK,
) -> DataFrame:
    """Parse CSV data rows into ``header``, 1-based ``row_no`` and ``cells``, keeping file columns except ``payload``.

    ``rename`` is applied to the header once per block. With ``keep_empty_files``, a file without data rows yields one
    row with null ``row_no`` and ``cells``. For chunks of a larger file, row numbering continues from ``rows_before``.
    """
    if "rows_before" not in files.columns:
        files = read_csv_chunks(files, dialect)
    row_offset = col("rows_before")

    def split_into_blocks(records: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(records) - 1, lit(1)), lit(block_records)
        )
        return transform(
            starts,
            lambda start: struct(
                get(records, 0).alias("header_record"),
                (row_offset + start).alias("first_row"),
                F.slice(records, start + 1, block_records).alias("records"),
            ),
        )

    passthrough_columns = [
        name for name in files.columns if name not in ("payload", "rows_before")
    ]
    blocks = files.select(
        *passthrough_columns,
        inline(let(dialect.records(col("payload")), split_into_blocks)),
    )
    header = dialect.cells(col("header_record"))
    blocks = with_columns_evaluated_once(
        spread(blocks, "file_path", "first_row"),
        header=rename(header) if rename else header,
    )
    explode = posexplode_outer if keep_empty_files else posexplode
    records = blocks.select(
        *passthrough_columns,
        "header",
        "first_row",
        explode("records").alias("index", "record"),
    )
    rows = with_columns_evaluated_once(
        records,
        row_no=col("first_row") + col("index"),
        cells=dialect.cells(col("record")),
    )
    return rows.select(*passthrough_columns, "header", "row_no", "cells")


def cell(name: str | Column) -> Column:
    """Look up a cell by header name in ``read_csv_rows`` output. Return null if the file or row lacks it."""
    return get("cells", array_position("header", name).cast("int") - 1)


def unnamed_cells() -> Column:
    """Map 1-based positions to non-empty cells with a missing or null header name in ``read_csv_rows`` output."""
    entries = transform(
        "cells",
        lambda text, index: when(
            get("header", index).isNull() & (text != ""), struct(index + 1, text)
        ),
    )
    cells_by_position = let(
        array_compact(entries),
        lambda cells: when(size(cells) > 0, map_from_entries(cells)),
    )
    return when(
        (size("cells") > size("header")) | exists("header", Column.isNull),
        cells_by_position,
    )


def read_uniform_csv(
    spark: SparkSession, path: str, dialect: Dialect = COMMA, **options: object
) -> DataFrame:
    """Read CSV files that share a header from storage using Spark's built-in source, with no file size limit.

    Extra options are passed to the reader: ``inferSchema=True`` infers types, and ``multiLine=False`` lets Spark split
    a file that has no line breaks inside quotes.
    """
    default_options = {
        "header": True,
        "sep": dialect.separator,
        "escape": "\\" if dialect.backslash_escapes else '"',
        "ignoreLeadingWhiteSpace": dialect.skip_leading_spaces,
        "multiLine": True,
        "enforceSchema": False,
    }
    return spark.read.csv(path, **(default_options | options)).fillna("")
