"""Decode ISO-8859-1 dBASE III tables in the JVM. Each file has its own schema."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    decode,
    floor,
    least,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    upper,
    when,
)

from wardlake import storage
from wardlake.functions.arrays import byte_chunks
from wardlake.functions.dates import parse_iso_date
from wardlake.operators.rows import spread, with_columns_evaluated_once
from wardlake.sources.files import fetch_from_storage, read_blocks
from wardlake.sources.fixed_width import decode_uint_be, with_start_offsets

RECORDS_PER_BLOCK = 5000
# The header length is stored in a two-byte field.
MAX_HEADER_BYTES = 2**16


def decode_uint_le(content: Column, offset: int, size: int) -> Column:
    """Decode the little-endian unsigned integer at a byte offset. Return null past the end of the content."""
    return sum(
        decode_uint_be(substring(content, offset + i + 1, 1)) * 256**i
        for i in range(size)
    )


def _with_header_bytes(files: DataFrame) -> DataFrame:
    """Return each file's actual ``size_bytes`` and ``payload``, reading only the leading bytes of files on storage."""

    def read_header(location: str | None, payload: bytes | None) -> Iterator[tuple]:
        with storage.open_content(location, payload or b"") as file:
            yield location, file.size(), (
                file.read(MAX_HEADER_BYTES) if location else payload
            )

    if "location" not in files.columns:
        return files.select(
            "file_path", octet_length("payload").alias("size_bytes"), "payload"
        )
    content_cols = ["location", "payload"]
    schema = "location string, size_bytes bigint, payload binary"
    return fetch_from_storage(
        files.select("file_path", *content_cols), content_cols, read_header, schema
    )


def with_dbase_header(files: DataFrame) -> DataFrame:
    """Parse each header and add the ``layout``, size columns, count of complete ``records``, and ``problem``, if any.

    The header is 32 bytes, then a 32-byte descriptor per field, then a carriage return. ``layout`` is null if the
    header is unreadable.
    """
    payload = col("payload")
    header_bytes = decode_uint_le(payload, 8, 2).cast("int")
    header = decode(substring(payload, 1, header_bytes), "ISO-8859-1")
    descriptors = regexp_extract_all(
        regexp_extract(header, r"(?s)^.{32}((?:[^\r].{31})++)\r", 1),
        lit("(?s).{32}"),
        0,
    )
    fields = transform(
        descriptors,
        lambda descriptor: struct(
            substring_index(substring(descriptor, 1, 11), "\0", 1).alias("name"),
            substring(descriptor, 12, 1).alias("kind"),
            F.ascii(substring(descriptor, 17, 1)).alias("width"),
        ),
    )
    files_with_header = with_columns_evaluated_once(
        _with_header_bytes(files),
        listed=fields,
        declared=decode_uint_le(payload, 4, 4),
        header_bytes=header_bytes,
        record_bytes=decode_uint_le(payload, 10, 2).cast("int"),
    )
    body_bytes = col("size_bytes") - col("header_bytes")
    total_width = aggregate("listed.width", lit(0), lambda acc, width: acc + width)
    is_readable = (
        (total_width > 0) & (total_width < col("record_bytes")) & (body_bytes >= 0)
    )
    complete_records = floor(body_bytes / col("record_bytes"))
    problem = when(
        is_readable, when(complete_records < col("declared"), "cut short")
    ).otherwise("unreadable header")
    return files_with_header.withColumns(
        {
            "layout": when(
                is_readable, with_start_offsets(col("listed"), first_byte=2)
            ),
            "records": when(is_readable, least(complete_records, "declared")),
            "problem": problem,
        }
    ).drop("listed", "declared")


def _normalize_number(raw_value: Column) -> Column:
    """Normalize a number to its shortest decimal string, preserving the decimal point if present."""
    number = translate(
        regexp_extract(
            raw_value, r"^[ \x00]*+([+-]?(?:\d+[.,]?\d*|[.,]\d+))[ \x00]*\z", 1
        ),
        ",+",
        ".",
    )
    padded = regexp_replace(number, r"(?<!\d)(?=\.)|(?<=\.)\z", "0")
    return regexp_replace(padded, r"^-0*(0)\z|^(-?)0+(?=\d)|(\.\d+?)0+\z", "$1$2$3")


def _cell(raw_value: Column, field_type: Column) -> Column:
    parsed_date = parse_iso_date(
        regexp_replace(raw_value, r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    )
    flag = upper(trim(raw_value))
    text = (
        when(field_type.isin("N", "F"), _normalize_number(raw_value))
        .when(field_type == "D", parsed_date.cast("string"))
        .when(
            field_type == "L",
            when(flag.isin("T", "Y"), "True").when(flag.isin("F", "N"), "False"),
        )
        .otherwise(rtrim(raw_value, lit(" \0")))
    )
    return coalesce(text, lit(""))


def _read_record_blocks(files_with_header: DataFrame, block_records: int) -> DataFrame:
    """Distribute records across tasks as ``block_no`` and ``block`` rows. Files on storage are read by byte range."""
    record_bytes = col("record_bytes")
    metadata_cols = ("file_path", "layout", "record_bytes")
    body_bytes = col("records") * record_bytes
    block_bytes = record_bytes * block_records

    def split_inline_payloads(files: DataFrame) -> DataFrame:
        body = substring("payload", col("header_bytes") + 1, body_bytes.cast("int"))
        chunks = posexplode(byte_chunks(body, block_bytes)).alias("block_no", "block")
        return spread(files.select(*metadata_cols, chunks), "file_path", "block_no")

    if "location" not in files_with_header.columns:
        return split_inline_payloads(files_with_header)
    is_on_storage = col("location").isNotNull()
    stored_files = files_with_header.where(is_on_storage).select(
        *metadata_cols, "header_bytes", "location", body_bytes.alias("size_bytes")
    )
    stored_blocks = read_blocks(
        stored_files, block_bytes, skipped_bytes=col("header_bytes")
    )
    block_no = (col("offset") / block_bytes).cast("long").alias("block_no")
    return stored_blocks.select(*metadata_cols, block_no, "block").unionByName(
        split_inline_payloads(files_with_header.where(~is_on_storage))
    )


def read_dbase_records(
    files_with_header: DataFrame, block_records: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Decode the output of ``with_dbase_header`` into one ``file_path``, ``record_no`` and ``fields`` row per record.

    Deleted records are skipped but count toward ``record_no``. Blocks are distributed across tasks before decoding.
    """
    record_bytes = col("record_bytes")

    def decode_field(field: Column) -> Column:
        return _cell(
            decode(substring("record", field["start"], field["width"]), "ISO-8859-1"),
            field["kind"],
        )

    return (
        _read_record_blocks(files_with_header, block_records)
        .select(
            "*",
            posexplode(byte_chunks(col("block"), record_bytes)).alias(
                "index", "record"
            ),
        )
        .where(substring("record", 1, 1) != lit(b"*"))
        .select(
            "file_path",
            (col("block_no").cast("long") * block_records + col("index") + 1).alias(
                "record_no"
            ),
            map_from_arrays("layout.name", transform("layout", decode_field)).alias(
                "fields"
            ),
        )
    )
