"""Reference parsers that process each file sequentially, by character or byte."""

from __future__ import annotations

import csv
import gzip
import io
import re
import struct
import tarfile
import zipfile
import zlib
from decimal import Decimal, InvalidOperation

from tests.brute_force.common import parse_iso_date, try_make_datetime, trim

ESCAPES = {"'": "'", '"': '"', "n": "\n", "r": "\r", "t": "\t", "\\": "\\"}


def parse_csv(payload, delimiter, **dialect):
    """Parse a CSV payload into its header and data rows."""
    text = io.StringIO((payload or b"").decode("utf-8-sig"), newline="")
    header, *rows = [
        row for row in csv.reader(text, delimiter=delimiter, **dialect) if row
    ] or [[]]
    return header, rows


def unzip(payload):
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        return [(entry.filename, archive.read(entry)) for entry in archive.infolist()]
    except (zipfile.BadZipFile, zlib.error):
        return None


def untar(payload):
    try:
        archive = tarfile.open(fileobj=io.BytesIO(gzip.decompress(payload or b"")))
        return {
            entry.name: archive.extractfile(entry).read()
            for entry in archive
            if entry.isfile()
        }
    except (tarfile.TarError, gzip.BadGzipFile, EOFError, zlib.error):
        return {}


def _decode_fixed_width_field(field_type, raw):
    if field_type == "J":
        return str(int.from_bytes(raw, "big"))
    if field_type == "D":
        timestamps = [
            try_make_datetime(int.from_bytes(raw[:2], byte_order), *raw[2:7])
            for byte_order in ("big", "little")
            if len(raw) >= 7
        ]
        return next(
            (str(timestamp) for timestamp in timestamps if timestamp), raw.hex()
        )
    is_utf8 = raw.decode(errors="ignore").encode() == raw
    if field_type == "U":
        return trim(raw.decode("utf-8" if is_utf8 else "latin-1"))
    return raw.decode() if is_utf8 else raw.hex()


def parse_fixed_width_records(data, layout):
    lines = [line.split() for line in layout.decode("latin-1").split("\n")[3:]]
    fields = [
        (
            tokens[0],
            tokens[1][0].upper(),
            int("".join(filter(str.isdigit, tokens[1].split(",")[0]))),
        )
        for tokens in lines
        if tokens[1:]
    ]
    stream = io.BytesIO(data)
    while stream.tell() < len(data):
        yield {
            name: _decode_fixed_width_field(field_type, stream.read(width)).replace(
                "\0", ""
            )
            for name, field_type, width in fields
        }
        stream.read(1)


def _parse_dbase_cell(field_type, text):
    if field_type == "D":
        return str(parse_iso_date(f"{text[:4]}-{text[4:6]}-{text[6:]}") or "")
    if field_type == "L":
        return {"T": "True", "Y": "True", "F": "False", "N": "False"}.get(
            text.upper(), ""
        )
    if field_type == "N":
        try:
            number = format(Decimal(text).normalize(), "f")
        except InvalidOperation:
            return ""
        return number + ".0" * ("." not in number) if "." in text else str(int(number))
    return text.rstrip(" \0")


def parse_dbase_records(payload):
    """Yield the 1-based record number and fields of each dBase record not marked as deleted."""
    if len(payload or b"") < 32:
        return
    record_count, header_bytes, record_bytes = struct.unpack_from("<IHH", payload, 4)
    if len(payload) < header_bytes:
        return
    fields = [
        struct.unpack_from("11sc4xB", payload, offset)
        for offset in range(32, header_bytes - 31, 32)
    ]
    for record_index in range(record_count):
        record = io.BytesIO(
            payload[header_bytes + record_index * record_bytes :][:record_bytes]
        )
        if len(record.getvalue()) == record_bytes and record.read(1) != b"*":
            cells = {
                name.rstrip(b"\0").decode("latin-1"): _parse_dbase_cell(
                    field_type.decode(), record.read(width).decode("latin-1")
                )
                for name, field_type, width in fields
            }
            yield record_index + 1, cells


def split_sql_statements(text):
    statement = None
    for line in map(trim, text.split("\n")):
        if not line or line.startswith(("--", "/*", "#")):
            continue
        if re.match(r"(?i)insert\s+into", line):
            yield statement
            statement = line
        elif statement:
            statement += " " + line
        if line.endswith(";"):
            yield statement
            statement = None
    yield statement


def _split_values(text):
    values = [""]
    quote = None
    depth = 0
    characters = iter(text)
    for character in characters:
        if character == "\\":
            character += next(characters, "")
        elif quote:
            quote = None if character == quote else quote
        elif character in "'\"":
            quote = character
        elif character in "()":
            depth += 1 if character == "(" else -1
        elif character == "," and depth == 0:
            values.append("")
            continue
        values[-1] += character
    return [] if quote or depth else [trim(value) for value in values]


def _parse_sql_literal(value):
    if len(value) < 2 or value[0] not in "'\"" or value[-1] != value[0]:
        return "" if value.upper() == "NULL" else value
    return re.sub(
        rf"\\(['\"nrt\\])|{value[0] * 2}",
        lambda match: ESCAPES[match[1] or value[0]],
        value[1:-1],
    )


def parse_dump_rows(payload, tables=("evolucao", "receita", "cirurgia")):
    for statement in filter(None, split_sql_statements(payload.decode())):
        if match := re.fullmatch(
            r"(?is)insert\s+into\s*([^\s(]+)\s*\(([^()]+)\)\s*values\s*\((.*)\)\s*;?",
            statement,
        ):
            table, *columns = (
                trim(re.sub(r"`|public\.", "", name))
                for name in [match[1], *match[2].split(",")]
            )
            values = _split_values(match[3])
            if table in tables and len(values) == len(columns):
                yield table, dict(zip(columns, map(_parse_sql_literal, values)))
