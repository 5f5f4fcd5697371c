"""Extract ZIP and tar.gz archives into DataFrames of their members.

Rows have ``file_path``, ``member_name`` and ``size_bytes``. An archive that cannot be fully read produces a single row
with an ``error`` and no member rows.

A ZIP central directory records each member's offset, so large archives are split into *parts*: groups of adjacent
members that a task can decompress independently. Gzip streams are not splittable, so each is decompressed by one task.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import json
import lzma
import re
import shutil
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake import storage
from wardlake.operators.joins import checkpoint_with_size
from wardlake.operators.rows import union_all
from wardlake.session import materialize
from wardlake.sources.files import (
    fetch_from_storage,
    repartition_files,
    split_by_size,
    with_content_columns,
)

# Converts an archive member to rows, given a unique member key and the member's content stream.
MemberReader = Callable[[str, BinaryIO], Iterable[dict]]

MEMBER_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "payload": pa.binary(),
        "location": pa.string(),
        "rows_before": pa.int64(),
        "error": pa.string(),
    }
)
BATCH_BYTES = 16 * 2**20
BATCH_ROWS = 10_000
# Maximum compressed size of a part, unless a single member exceeds it.
PART_BYTES = 32 * 2**20
# The ZipInfo fields a task needs to decompress and validate a member.
ENTRY_FIELDS = (
    "filename",
    "orig_filename",
    "header_offset",
    "flag_bits",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
)
PART_SCHEMA = "part_no int, entries string, first_byte bigint, location string, payload binary, error string"
# An empty archive, consisting only of the end-of-central-directory record.
EMPTY_ZIP = b"PK\x05\x06" + bytes(18)

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives. Storage errors are excluded
# so that they fail the task and Spark retries it.
TAR_READ_ERRORS = (tarfile.TarError, gzip.BadGzipFile, zlib.error, EOFError)
ZIP_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)


def _open_binary_stream(location: str | None, payload: bytes | None) -> BinaryIO:
    return (
        io.BufferedReader(storage.open_file(location))
        if location
        else io.BytesIO(payload)
    )


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _expand_archives(
    sources: DataFrame, extract_members: Callable[..., Iterable[dict]], *extra_cols: str
) -> DataFrame:
    """Flat-map ``extract_members`` over the sources, passing each one's path, content stream and ``extra_cols``."""

    def iter_members(payload: pa.BinaryScalar, source: dict) -> Iterator[dict]:
        path, location, *args = source.values()
        if not (location or payload.is_valid):
            yield {"file_path": path, "error": "no content"}
            return
        with _open_binary_stream(location, payload.as_py()) as stream:
            yield from (
                {"file_path": path} | member
                for member in extract_members(path, stream, *args)
            )

    def expand_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for member in itertools.chain(
                *map(
                    iter_members,
                    batch["payload"],
                    batch.drop_columns("payload").to_pylist(),
                )
            ):
                buffer.append(member)
                buffer_bytes += len(member.get("payload", b""))
                if buffer_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, MEMBER_SCHEMA)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, MEMBER_SCHEMA)

    input_df = sources.select("file_path", "location", *extra_cols, "payload")
    return input_df.mapInArrow(expand_archives, from_arrow_schema(MEMBER_SCHEMA))


def whole(_: str, content: BinaryIO) -> Iterator[dict]:
    """Read an entire member into a single ``payload``."""
    yield {"payload": content.read()}


def make_spill_extractor(scratch_dir: str, inline_bytes: int) -> MemberReader:
    """Return a reader that inlines small members as a ``payload`` and spills larger ones to a scratch ``location``."""

    def inline_or_spill(key: str, content: BinaryIO) -> Iterator[dict]:
        if len(head := content.read(inline_bytes + 1)) <= inline_bytes:
            yield {"payload": head}
            return
        folder = storage.Folder(scratch_dir)
        name = hashlib.sha256(key.encode()).hexdigest()
        with folder.create(name) as sink:
            sink.write(head)
            shutil.copyfileobj(content, sink)
        yield {"location": folder.location(name)}

    return inline_or_spill


def make_chunk_extractor(
    split_chunks: Callable[[BinaryIO], Iterable[tuple[int, bytes]]],
) -> MemberReader:
    """Return a reader that splits a member while decompressing it, yielding ``rows_before`` and ``payload`` per chunk."""
    return lambda _, content: (
        {"rows_before": rows_before, "payload": chunk}
        for rows_before, chunk in split_chunks(content)
    )


def _read_to_end(stream: BinaryIO) -> None:
    """Drain the stream, since checksums are only verified at EOF."""
    while stream.read(2**20):
        pass


def _read_zip_directory(
    stream: BinaryIO, refuse_parent_paths: bool
) -> list[zipfile.ZipInfo]:
    """Validate the central directory and return its entries sorted by offset."""
    entries = sorted(
        zipfile.ZipFile(stream).infolist(), key=lambda entry: entry.header_offset
    )
    for entry in entries:
        if refuse_parent_paths and ".." in re.split(r"[/\\]", entry.filename):
            raise ValueError(f"member {entry.filename!r} leads out of its folder")
    end_offsets = (entry.header_offset + entry.compress_size for entry in entries)
    if any(
        entry.header_offset <= prev_end
        for entry, prev_end in zip(entries, [-1, *end_offsets])
    ):
        raise zipfile.BadZipFile("members overlap, or lie outside the archive")
    return entries


def _open_zip_members(
    stream: BinaryIO, entries: Iterable[zipfile.ZipInfo]
) -> Iterator[tuple[zipfile.ZipInfo, BinaryIO]]:
    """Open members by offset. The reader is initialized on an empty archive to avoid rereading the central directory."""
    archive = zipfile.ZipFile(io.BytesIO(EMPTY_ZIP))
    archive.fp = stream
    for entry in entries:
        with archive.open(entry) as content:
            yield entry, content


def _find_first_member_error(
    stream: BinaryIO, entries: Iterable[zipfile.ZipInfo]
) -> list[dict]:
    """Return one error row for the first unreadable member, or an empty list if all are valid."""
    try:
        for _, content in _open_zip_members(stream, entries):
            _read_to_end(content)
    except ZIP_READ_ERRORS as error:
        return [{"error": _format_error(error)}]
    return []


def _group_adjacent_entries(
    entries: Sequence[zipfile.ZipInfo], part_bytes: int
) -> list[list[zipfile.ZipInfo]]:
    """Group adjacent entries into parts. Highly compressed members count as an eighth of their uncompressed size."""
    parts, current_bytes = [], part_bytes
    for entry in entries:
        weight = (
            max(entry.compress_size, entry.file_size // 8)
            + len(entry.filename)
            + zipfile.sizeFileHeader
        )
        if current_bytes + weight > part_bytes:
            parts.append([])
            current_bytes = 0
        parts[-1].append(entry)
        current_bytes += weight
    return parts


def _plan_zip_parts(
    archives: DataFrame, part_bytes: int, refuse_parent_paths: bool
) -> DataFrame:
    """Build ``PART_SCHEMA`` rows from the central directories alone. Inline payloads are sliced per part."""

    def plan_parts(location: str | None, payload: bytes | None) -> Iterator[tuple]:
        if not location and payload is None:
            yield 0, None, None, None, None, "no content"
            return
        try:
            with _open_binary_stream(location, payload) as stream:
                parts = _group_adjacent_entries(
                    _read_zip_directory(stream, refuse_parent_paths), part_bytes
                )
        except ZIP_READ_ERRORS as error:
            yield 0, None, None, None, None, _format_error(error)
            return
        start_offsets = [part[0].header_offset for part in parts]
        for part_no, (part, start, stop) in enumerate(
            zip(parts, start_offsets, [*start_offsets[1:], None])
        ):
            entries_json = json.dumps(
                [[getattr(entry, name) for name in ENTRY_FIELDS] for entry in part]
            )
            yield part_no, entries_json, 0 if location else start, location, (
                None if location else payload[start:stop]
            ), None

    return fetch_from_storage(
        with_content_columns(archives).select("file_path", "location", "payload"),
        ["location", "payload"],
        plan_parts,
        PART_SCHEMA,
    )


def _deserialize_entries(listed: str, first_byte: int) -> Iterator[zipfile.ZipInfo]:
    for values in json.loads(listed):
        entry = zipfile.ZipInfo()
        for name, value in zip(ENTRY_FIELDS, values):
            setattr(entry, name, value)
        entry.header_offset -= first_byte
        yield entry


def _validate_zip_part(
    location: str | None, payload: bytes | None, listed: str, first_byte: int
) -> list[tuple]:
    """Return the first member error in a part, if any."""
    with _open_binary_stream(location, payload) as stream:
        return [
            (row["error"],)
            for row in _find_first_member_error(
                stream, _deserialize_entries(listed, first_byte)
            )
        ]


def extract_zip_members(
    archives: DataFrame,
    suffix: str | tuple[str, ...] = "",
    take: MemberReader = whole,
    refuse_parent_paths: bool = False,
) -> DataFrame:
    """Extract the files whose names end with the given suffix or suffixes from each archive.

    ``refuse_parent_paths`` rejects archives with ``..`` in a member path. All members are validated before extraction,
    in parallel across the parts of a large archive, so decompressed data never has to be buffered or shuffled.
    """

    def extract_entries(
        key: str, stream: BinaryIO, entries: Iterable[zipfile.ZipInfo]
    ) -> Iterator[dict]:
        files = (
            info
            for info in entries
            if info.filename.endswith(suffix)
            and not info.filename.endswith(("/", "\\"))
        )
        for entry, content in _open_zip_members(stream, files):
            metadata = {"member_name": entry.filename, "size_bytes": entry.file_size}
            yield from (
                metadata | row for row in take(f"{key}/{entry.header_offset}", content)
            )

    def extract_archive(path: str, stream: BinaryIO) -> Iterable[dict]:
        try:
            entries = _read_zip_directory(stream, refuse_parent_paths)
        except ZIP_READ_ERRORS as error:
            return [{"error": _format_error(error)}]
        return _find_first_member_error(stream, entries) or extract_entries(
            f"{path}/0", stream, entries
        )

    def extract_part(
        path: str, stream: BinaryIO, listed: str, first_byte: int
    ) -> Iterable[dict]:
        return extract_entries(
            f"{path}/{first_byte}", stream, _deserialize_entries(listed, first_byte)
        )

    small_archives, large_archives, part_bytes, num_partitions = split_by_size(
        archives, PART_BYTES
    )
    members = _expand_archives(repartition_files(small_archives), extract_archive)
    if large_archives is None:
        return members
    parts = materialize(
        _plan_zip_parts(large_archives, part_bytes, refuse_parent_paths).repartition(
            num_partitions
        )
    )
    planned_parts = parts.where(col("error").isNull())
    invalid_parts = fetch_from_storage(
        planned_parts.drop("error"),
        ["location", "payload", "entries", "first_byte"],
        _validate_zip_part,
        "error string",
    )
    errors = union_all(
        df.select("file_path", "part_no", "error").dropna()
        for df in (parts, invalid_parts)
    )
    failed_archives = checkpoint_with_size(
        errors.groupBy("file_path").agg(min_by("error", "part_no").alias("error"))
    )
    valid_parts = planned_parts.join(
        failed_archives.join_side, "file_path", "left_anti"
    )
    valid_parts = (
        valid_parts
        if failed_archives.is_small
        else valid_parts.repartition(num_partitions)
    )
    return union_all(
        [
            members,
            _expand_archives(valid_parts, extract_part, "entries", "first_byte"),
            failed_archives.rows,
        ]
    )


def extract_tar_members(
    archives: DataFrame, member_readers: Mapping[str, MemberReader]
) -> DataFrame:
    """Extract the named tar.gz members, each with its own reader. An archive with no matches produces an error row.

    Each archive is read once and its rows are buffered until it is validated at EOF, so large members must be spilled.
    """

    def extract_member(
        path: str, entry: tarfile.TarInfo, content: BinaryIO
    ) -> list[dict]:
        metadata = {"member_name": entry.name, "size_bytes": entry.size}
        return [
            metadata | row
            for row in member_readers[entry.name](f"{path}/{entry.name}", content)
        ]

    def extract_archive(path: str, stream: BinaryIO) -> Iterable[dict]:
        try:
            with gzip.open(stream) as decompressed, tarfile.open(
                fileobj=decompressed, mode="r|"
            ) as archive:
                entries = (
                    entry
                    for entry in archive
                    if entry.isfile() and entry.name in member_readers
                )
                rows_by_member = {
                    entry.name: extract_member(path, entry, archive.extractfile(entry))
                    for entry in entries
                }
                _read_to_end(decompressed)
        except TAR_READ_ERRORS as error:
            return [{"error": _format_error(error)}]
        return (
            itertools.chain(*rows_by_member.values())
            if rows_by_member
            else [{"error": "none of the wanted members"}]
        )

    return _expand_archives(repartition_files(archives), extract_archive)
