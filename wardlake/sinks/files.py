"""Executor-side writers for files whose names are derived from the data."""

from __future__ import annotations

import errno
import hashlib
import itertools
import json
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, concat, lit, to_json, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from wardlake.session import materialize, scratch_folder
from wardlake.storage import Folder, open_content, open_file

# Errors caused by an invalid target path. Any other error fails the task so that Spark retries it.
BAD_NAME_ERRORS = {
    errno.EEXIST,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.ENOTEMPTY,
}
COPY_BUFFER_BYTES = 8 * 2**20
WRITE_RESULT_TYPE = pa.struct(
    {"size_bytes": pa.int64(), "sha256": pa.string(), "write_error": pa.string()}
)
CHUNK_SCHEMA = "target_path string, task bigint, location string, start bigint, packed_bytes bigint, size_bytes bigint"
MEMBER_CHUNK_SCHEMA = f"{CHUNK_SCHEMA}, crc bigint, lines bigint, member_name string"
SCRATCH_CODEC = "zstd"
# Empty final block that terminates a deflate stream.
DEFLATE_END = b"\x03\x00"
CRC_POLYNOMIAL = 0xEDB88320


class LineBlock(NamedTuple):
    """A block of consecutive lines from one file."""

    names: list[str]
    content: pa.Buffer
    lines: int


def write_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``payload``, or stream the file at its ``location``, to its ``target_path`` under ``root``.

    Return the rows without ``payload`` and ``location``, adding the ``size_bytes`` and ``sha256`` of the written file,
    or a ``write_error`` if the path is invalid. Nothing is written for rows without a path or content.
    """

    def copy_file(
        target_path: str, location: str | None, payload: pa.BinaryScalar
    ) -> dict:
        digest = hashlib.sha256()
        with open_content(location, payload.as_buffer()) as source, Folder(root).create(
            target_path
        ) as sink:
            while chunk := source.read(COPY_BUFFER_BYTES):
                digest.update(chunk)
                sink.write(chunk)
            return {"size_bytes": sink.tell(), "sha256": digest.hexdigest()}

    def try_write_file(
        target_path: str | None, location: str | None, payload: pa.BinaryScalar
    ) -> dict:
        try:
            return (
                copy_file(target_path, location, payload)
                if target_path is not None and (location or payload.is_valid)
                else {}
            )
        except (ValueError, OSError) as error:
            if isinstance(error, OSError) and error.errno not in BAD_NAME_ERRORS:
                raise
            return {"write_error": str(error)}

    def write_batch(
        paths: pa.Array, locations: pa.Array, payloads: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(try_write_file, paths.to_pylist(), locations.to_pylist(), payloads),
            WRITE_RESULT_TYPE,
        )

    location = (
        col("location") if "location" in files_df.columns else lit(None).cast("string")
    )
    write_result = arrow_udf(
        write_batch, from_arrow_type(WRITE_RESULT_TYPE)
    ).asNondeterministic()("target_path", location, "payload")
    passthrough_columns = [
        name
        for name in files_df.columns
        if name not in ("location", "payload", *WRITE_RESULT_TYPE.names)
    ]
    return materialize(
        files_df.withColumn("stored", write_result).select(
            *passthrough_columns, "stored.*"
        )
    )


def _sort_partition_lines(lines_df: DataFrame, *member_columns: str) -> DataFrame:
    """Sort lines within each partition, append newlines, and encode each line's file and member key as ``names``."""
    names = to_json(array("target_path", *member_columns)).alias("names")
    sorted_df = lines_df.sortWithinPartitions("target_path", *member_columns, "line_no")
    return sorted_df.select(names, concat("line", lit("\n")).alias("line"))


def _group_blocks_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[LineBlock]]]:
    """Concatenate ``_sort_partition_lines`` output into blocks with the same ``names`` and group them by file."""

    def build_blocks(batch: pa.RecordBatch) -> Iterator[LineBlock]:
        names = pc.run_end_encode(batch["names"])
        grouped_lines = pa.ListArray.from_arrays(
            [0, *names.run_ends.to_pylist()], batch["line"]
        )
        buffers = (
            text.as_buffer()
            for text in pc.binary_join(grouped_lines, pa.scalar("", batch["line"].type))
        )
        return map(
            LineBlock,
            map(json.loads, names.values.to_pylist()),
            buffers,
            grouped_lines.value_lengths().to_pylist(),
        )

    return itertools.groupby(
        itertools.chain.from_iterable(map(build_blocks, batches)),
        key=lambda block: block.names[0],
    )


def _write_sorted_chunks(
    lines_df: DataFrame,
    scratch_dir: Folder,
    compress_blocks: Callable[[Iterator[LineBlock], pa.NativeFile], Iterator[dict]],
    chunk_schema: str,
    *member_columns: str,
) -> DataFrame:
    """Range-partition and sort lines into one scratch file per task, and return ordered chunk metadata per target file.

    ``compress_blocks`` writes a task's blocks for one file and yields the ``chunk_schema`` fields from ``start`` on.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = uuid.uuid4().hex
        task_metadata = {
            "task": TaskContext.get().partitionId(),
            "location": scratch_dir.location(file_name),
        }
        with scratch_dir.create(file_name) as sink:
            for target_path, blocks in _group_blocks_by_file(batches):
                chunks = [
                    {"target_path": target_path} | task_metadata | chunk
                    for chunk in compress_blocks(blocks, sink)
                ]
                yield pa.RecordBatch.from_pylist(chunks)

    # The hash spreads lines with the same line number across partitions. Their relative order is unspecified.
    partitioned_df = lines_df.repartitionByRange(
        "target_path", *member_columns, "line_no", xxhash64("line")
    )
    chunks_df = _sort_partition_lines(partitioned_df, *member_columns).mapInArrow(
        write_partition, chunk_schema
    )
    # Set the partition count explicitly: the metadata is so small that Spark would coalesce all files into one task.
    repartitioned_df = chunks_df.repartition(
        lines_df.sparkSession.sparkContext.defaultParallelism, "target_path"
    )
    return repartitioned_df.sortWithinPartitions("target_path", "task", "start")


def _group_chunks_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[dict]]]:
    """Group the chunk metadata from ``_write_sorted_chunks`` by target file."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    return itertools.groupby(chunks, key=itemgetter("target_path"))


def write_lines(lines_df: DataFrame, root: str) -> None:
    """Write one UTF-8 text file per ``target_path``, with its ``line`` values ordered by ``line_no``.

    Large files are sorted in parallel. A single task then concatenates each file's chunks, holding at most one Arrow
    batch's worth in memory.
    """

    def compress_blocks(
        runs: Iterator[LineBlock], sink: pa.NativeFile
    ) -> Iterator[dict]:
        for block in runs:
            start = sink.tell()
            sink.write(pa.compress(block.content, SCRATCH_CODEC))
            yield {
                "start": start,
                "packed_bytes": sink.tell() - start,
                "size_bytes": block.content.size,
            }

    def decompress_chunk(chunk: dict) -> pa.Buffer:
        with open_file(chunk["location"]) as source:
            compressed = source.read_at(chunk["packed_bytes"], chunk["start"])
        return pa.decompress(compressed, chunk["size_bytes"], SCRATCH_CODEC)

    def assemble_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for target_path, chunks in _group_chunks_by_file(batches):
            with Folder(root).create(target_path) as sink:
                sink.writelines(map(decompress_chunk, chunks))
        yield from ()

    with scratch_folder(lines_df.sparkSession, "pieces") as scratch_dir:
        chunks_df = _write_sorted_chunks(
            lines_df, Folder(scratch_dir), compress_blocks, CHUNK_SCHEMA
        )
        chunks_df.mapInArrow(assemble_files, "target_path string").write.save(
            format="noop", mode="append"
        )


def _combine_crc32(crc1: int, crc2: int, len2: int) -> int:
    """Return the CRC-32 of two concatenated buffers: ``crc1 * x^(8 * len2) + crc2`` modulo the CRC polynomial."""

    def gf2_multiply(left: int, right: int) -> int:
        product = 0
        for bit in reversed(range(32)):
            product ^= right * (left >> bit & 1)
            right = right >> 1 ^ CRC_POLYNOMIAL * (right & 1)
        return product

    # The most significant bit represents x^0, so this is x^8, a shift of one byte.
    power = 1 << 23
    while crc1 and len2:
        if len2 & 1:
            crc1 = gf2_multiply(crc1, power)
        power = gf2_multiply(power, power)
        len2 = len2 >> 1
    return crc1 ^ crc2


def _deflate_chunks(runs: Iterator[LineBlock], sink: pa.NativeFile) -> Iterator[dict]:
    """Deflate an archive's line blocks into one chunk per member and yield each chunk's metadata.

    Chunks are byte-aligned and leave the stream unterminated, so a member's chunks can be concatenated in ``task`` order.
    """
    for member_name, member_blocks in itertools.groupby(
        runs, key=lambda block: block.names[1]
    ):
        compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
        start = sink.tell()
        size = 0
        crc = 0
        line_count = 0
        for block in member_blocks:
            sink.write(compressor.compress(block.content))
            size = size + block.content.size
            crc = zlib.crc32(block.content, crc)
            line_count = line_count + block.lines
        sink.write(compressor.flush(zlib.Z_SYNC_FLUSH))
        chunk = {
            "start": start,
            "packed_bytes": sink.tell() - start,
            "size_bytes": size,
        }
        yield chunk | {"crc": crc, "lines": line_count, "member_name": member_name}


def _write_member(
    sink: pa.NativeFile, member_name: str, chunks: Sequence[dict]
) -> zipfile.ZipInfo:
    """Append a member to an archive by copying its deflated chunks, and return its central directory entry."""
    entry = zipfile.ZipInfo(member_name)
    entry.compress_type, entry.external_attr, entry.header_offset = (
        zipfile.ZIP_DEFLATED,
        0o600 << 16,
        sink.tell(),
    )
    entry.CRC, entry.compress_size = 0, len(DEFLATE_END)
    for chunk in chunks:
        entry.CRC = _combine_crc32(entry.CRC, chunk["crc"], chunk["size_bytes"])
        entry.file_size += chunk["size_bytes"]
        entry.compress_size += chunk["packed_bytes"]
    sink.write(entry.FileHeader(zip64=True))
    for chunk in chunks:
        with open_file(chunk["location"]) as source:
            for offset in range(0, chunk["packed_bytes"], COPY_BUFFER_BYTES):
                sink.write(
                    source.read_at(
                        min(COPY_BUFFER_BYTES, chunk["packed_bytes"] - offset),
                        chunk["start"] + offset,
                    )
                )
    sink.write(DEFLATE_END)
    return entry


def write_zipped_lines(lines_df: DataFrame, root: str) -> DataFrame:
    """Like ``write_lines``, but write ZIP archives with one text file per ``member_name``.

    Large members are sorted and deflated in parallel. A single task then concatenates each archive's compressed chunks.
    Return each member with its line count in ``lines``.
    """

    def write_archive(target_path: str, chunks: Iterable[dict]) -> Iterator[dict]:
        with Folder(root).create(target_path) as sink:
            entries = []
            for member_name, group in itertools.groupby(
                chunks, key=itemgetter("member_name")
            ):
                member_chunks = list(group)
                entries.append(_write_member(sink, member_name, member_chunks))
                yield {
                    "target_path": target_path,
                    "member_name": member_name,
                    "lines": sum(chunk["lines"] for chunk in member_chunks),
                }
            with zipfile.ZipFile(sink, "w") as archive:
                archive.filelist.extend(entries)

    def assemble_archives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for target_path, chunks in _group_chunks_by_file(batches):
            yield pa.RecordBatch.from_pylist(list(write_archive(target_path, chunks)))

    with scratch_folder(lines_df.sparkSession, "pieces") as scratch_dir:
        chunks_df = _write_sorted_chunks(
            lines_df,
            Folder(scratch_dir),
            _deflate_chunks,
            MEMBER_CHUNK_SCHEMA,
            "member_name",
        )
        return materialize(
            chunks_df.mapInArrow(
                assemble_archives,
                "target_path string, member_name string, lines bigint",
            )
        )


def write_daily_documents(
    df: DataFrame,
    root: str,
    order_by: Sequence[Column | str],
    line: Column | str = "line",
) -> None:
    """Write one line per row under ``root/day=<day>``, overwriting only the ``day`` partitions present in the input.

    A day's document is the concatenation of its files in name order. A small day has a single file, while a large one
    is split across several tasks.
    """
    sorted_df = df.orderBy("day", *order_by).select("day", line)
    sorted_df.write.partitionBy("day").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).text(root)
