"""Read binary files of fixed-width records, each described by a layout file.

A layout is Latin-1 text: three header lines, then one line per field starting with its name and type. A type is a
letter followed by the width. The record length is the sum of the field widths plus one byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    ceil,
    coalesce,
    col,
    conv,
    decode,
    expr,
    floor,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    shiftright,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_make_timestamp_ntz,
    try_validate_utf8,
    upper,
    when,
)

from wardlake.functions.arrays import byte_chunks, let, offsets
from wardlake.functions.text import trim
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.sources.files import BLOCK_BYTES, read_blocks

DATA_SUFFIX, LAYOUT_SUFFIX = "._S", "._Sd"
GROUP_DIGITS = 12


def with_start_offsets(fields: Column, first_byte: int = 1) -> Column:
    """Add ``start`` offsets to contiguous fields of ``name``, ``kind`` and ``width``, keeping the last of each name."""

    def assign_offsets(field_specs: Column) -> Column:
        def add_start(field: Column, index: Column) -> Column:
            start = aggregate(
                F.slice(field_specs["width"], 1, index),
                lit(first_byte),
                lambda acc, width: acc + width,
            )
            has_later_duplicate = array_contains(
                F.slice(field_specs["name"], index + 2, size(field_specs)),
                field["name"],
            )
            return when(~has_later_duplicate, field.withField("start", start))

        return array_compact(transform(field_specs, add_start))

    return let(fields, assign_offsets)


def _parse_layout_fields(layout_file: Column) -> Column:
    def parse_field(tokens: Column) -> Column:
        digits = regexp_replace(substring_index(tokens[1], ",", 1), r"\D", "")
        return struct(
            tokens[0].alias("name"),
            upper(substring(tokens[1], 1, 1)).alias("kind"),
            coalesce(digits.try_cast("int"), lit(0)).alias("width"),
        )

    body = regexp_replace(decode(layout_file, "ISO-8859-1"), r"^(?:[^\n]*+\n?){3}", "")
    lines = transform(
        split(body, "\n"), lambda line: regexp_extract_all(line, lit(r"(?U)\S+"), 0)
    )
    return transform(F.filter(lines, lambda tokens: size(tokens) >= 2), parse_field)


def decode_uint_be(raw: Column) -> Column:
    """Decode up to seven bytes as an unsigned big-endian integer."""
    return conv(F.hex(raw), 16, 10).cast("long")


def _accumulate_byte(digit_groups: Column, byte: Column) -> Column:
    """Compute ``n * 256 + byte``, where ``n`` is stored as groups of decimal digits, least significant first."""

    def multiply_with_carry(acc: Column, group: Column) -> Column:
        total = group * 256 + acc["carry"]
        result_groups = array_append(acc["done"], total % 10**GROUP_DIGITS)
        return struct(
            result_groups.alias("done"), floor(total / 10**GROUP_DIGITS).alias("carry")
        )

    def append_carry(acc: Column) -> Column:
        return when(
            acc["carry"] > 0, array_append(acc["done"], acc["carry"])
        ).otherwise(acc["done"])

    initial = struct(array().cast("array<bigint>").alias("done"), byte.alias("carry"))
    return aggregate(digit_groups, initial, multiply_with_carry, append_carry)


def _decode_integer(raw: Column) -> Column:
    """Decode an unsigned big-endian integer of any width to a decimal string."""
    digit_groups = aggregate(
        offsets(length(raw), 1),
        array(lit(0).cast("bigint")),
        lambda acc, offset: _accumulate_byte(
            acc, decode_uint_be(substring(raw, offset + 1, 1))
        ),
    )
    padded = transform(
        reverse(digit_groups),
        lambda group: lpad(group.cast("string"), GROUP_DIGITS, "0"),
    )
    decimal_string = regexp_replace(array_join(padded, ""), r"^0+(?=\d)", "")
    return (
        when(length(raw) == 0, "0")
        .when(length(raw) <= 8, conv(F.hex(raw), 16, 10))
        .otherwise(decimal_string)
    )


def _decode_timestamp(raw: Column) -> Column:
    """Decode a two-byte year in either byte order, then month, day, hour, minute and second. Return null if invalid."""

    def unpack(packed: Column) -> Column:
        high, low, month, day, hour, minute, second = (
            shiftright(packed, 8 * i) % 256 for i in range(6, -1, -1)
        )
        in_range = (
            month.between(1, 12)
            & day.between(1, 31)
            & (hour < 24)
            & (minute < 60)
            & (second < 60)
        )

        def make_timestamp(year: Column) -> Column:
            return when(
                year.between(1, 9999),
                try_make_timestamp_ntz(year, month, day, hour, minute, second),
            )

        return when(
            in_range,
            coalesce(
                make_timestamp(high * 256 + low), make_timestamp(low * 256 + high)
            ).cast("string"),
        )

    return when(length(raw) >= 7, let(decode_uint_be(substring(raw, 1, 7)), unpack))


def decode_field(raw: Column, field_type: Column) -> Column:
    """Decode a field to a string: J is an integer, D a timestamp, U trimmed text. Invalid values fall back to hex."""
    utf8 = try_validate_utf8(raw.cast("string"))
    decoded = (
        when(field_type == "J", _decode_integer(raw))
        .when(field_type == "D", _decode_timestamp(raw))
        .when(field_type == "U", trim(coalesce(utf8, decode(raw, "ISO-8859-1"))))
        .otherwise(utf8)
    )
    return coalesce(replace(decoded, lit("\0")), lower(F.hex(raw)))


def read_record_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read files as blocks aligned to record boundaries, each with its ``layout``.

    ``files`` must have each data file's ``location`` and ``size_bytes``, and the layout content in ``layout_file``.
    """
    files_with_fields = with_columns_evaluated_once(
        files, listed=_parse_layout_fields(col("layout_file"))
    )
    files_with_layout = files_with_fields.withColumns(
        {
            "layout": with_start_offsets(col("listed")),
            "record_bytes": aggregate(
                "listed.width", lit(1), lambda acc, width: acc + width
            ),
        }
    ).drop("layout_file", "listed")
    record_bytes = col("record_bytes")
    return read_blocks(
        files_with_layout, record_bytes * ceil(block_bytes / record_bytes)
    )


def decode_records(blocks: DataFrame) -> DataFrame:
    """Decode ``read_record_blocks`` output to one row per record. A truncated last record uses the available bytes."""
    records = byte_chunks(col("block"), col("record_bytes"))
    values = transform(
        "layout",
        lambda field: decode_field(
            substring("record", field["start"], field["width"]), field["kind"]
        ),
    )
    return blocks.select("*", posexplode(records).alias("index", "record")).select(
        *blocks.drop("layout", "record_bytes", "offset", "block").columns,
        expr("offset div record_bytes + index + 1").alias("record_no"),
        map_from_arrays("layout.name", values).alias("fields"),
    )


def read_fixed_width(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no``, a ``fields`` map and the listing's other columns."""
    return decode_records(read_record_blocks(files, block_bytes))
