"""Spark data source for fixed-width record files, for exploring a backup with ``spark.read`` or SQL.

    spark.dataSource.register(FixedWidthSource)
    spark.read.format("fixed_width").option("pathGlobFilter", "*/alta._S").load(folder)

The ``folders`` (direct children of the path) and ``tables`` options also filter files, each taking ``/``-separated
names. ``depth`` selects only files at exactly that folder depth. Anything these options exclude is never opened.

With the ``pushFilters`` option, predicates on ``file_path`` prune files before any is opened, and predicates on
``record_no`` prune byte ranges. This requires ``spark.sql.python.filterPushdown.enabled`` and a new ``load`` for each
query: Spark 4.1 reuses a pushed filter in later, unfiltered queries on the same DataFrame, causing missing rows.

Records are returned to Spark as Arrow batches, and each distinct value of a field is decoded once per batch in Python.
The ``fixed_width`` module produces the same rows but decodes them in the JVM.
"""

from __future__ import annotations

import operator
import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from fnmatch import fnmatchcase
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.types import StructType

from wardlake import storage
from wardlake.functions.text import WHITE_SPACE
from wardlake.sources.fixed_width import DATA_SUFFIX, LAYOUT_SUFFIX

PARTITION_BYTES = 16 * 2**20
# Estimated cost of opening a file, in equivalent bytes read.
OPEN_BYTES = 2**16
# Approximate bytes fetched and decoded per batch, including field names.
BATCH_BYTES = 2**21
PATH_PREDICATES = {
    datasource.EqualTo: operator.eq,
    datasource.In: lambda path, values: path in values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
# Offset added to each filter's value to get an inclusive lower or upper bound on the record number.
LOWER_BOUND_OFFSETS = {
    datasource.EqualTo: 0,
    datasource.GreaterThanOrEqual: 0,
    datasource.GreaterThan: 1,
}
UPPER_BOUND_OFFSETS = {
    datasource.EqualTo: 0,
    datasource.LessThanOrEqual: 0,
    datasource.LessThan: -1,
}

Fields = dict[str, tuple[str, slice]]


def _parse_layout(content: bytes) -> tuple[Fields, int]:
    """Return each field's type and byte slice, and the record length in bytes."""
    lines = (
        re.findall(f"[^{WHITE_SPACE}]+", line)
        for line in content.decode("latin-1").split("\n")[3:]
    )
    field_specs = [tokens for tokens in lines if len(tokens) >= 2]
    widths = (
        int(re.sub(r"[^0-9]", "", tokens[1].partition(",")[0]) or 0)
        for tokens in field_specs
    )
    offsets = list(accumulate(widths, initial=0))
    fields = {
        tokens[0]: (tokens[1][0].upper(), slice(*offsets[i : i + 2]))
        for i, tokens in enumerate(field_specs)
    }
    return fields, offsets[-1] + 1


def _decode_field(raw: bytes, field_type: str) -> str:
    if field_type == "J":
        return str(int.from_bytes(raw))
    if field_type == "D":
        for byte_order in ("big", "little") if len(raw) >= 7 else ():
            with suppress(ValueError):
                return str(datetime(int.from_bytes(raw[:2], byte_order), *raw[2:7]))
        return raw.hex()
    try:
        text = raw.decode()
    except UnicodeDecodeError:
        text = raw.decode("latin-1") if field_type == "U" else raw.hex()
    return (text.strip(WHITE_SPACE) if field_type == "U" else text).replace("\0", "")


def _decode_field_array(
    records: np.ndarray, field_type: str, byte_slice: slice
) -> pa.Array:
    """Decode one field from a 2D byte array with one record per row."""
    field_bytes = np.ascontiguousarray(records[:, byte_slice])
    if not field_bytes.size:
        return pa.repeat(_decode_field(b"", field_type), len(records))
    encoded = pa.Array.from_buffers(
        pa.binary(field_bytes.shape[1]),
        len(field_bytes),
        [None, pa.py_buffer(field_bytes)],
    ).dictionary_encode()
    return pa.array(
        [_decode_field(value, field_type) for value in encoded.dictionary.to_pylist()]
    ).take(encoded.indices)


def _build_record_batch(
    path: str, first_record_no: int, records: np.ndarray, fields: Fields
) -> pa.RecordBatch:
    num_records = len(records)
    num_fields = len(fields)
    names = pa.array(list(fields), pa.string()).take(
        np.tile(np.arange(num_fields), num_records)
    )
    column_major = pa.chunked_array(
        [_decode_field_array(records, *field) for field in fields.values()], pa.string()
    )
    row_major = column_major.combine_chunks().take(
        np.arange(num_fields * num_records).reshape(num_fields, num_records).T.ravel()
    )
    maps = pa.MapArray.from_arrays(
        np.arange(num_records + 1, dtype=np.int32) * num_fields, names, row_major
    )
    record_numbers = np.arange(first_record_no, first_record_no + num_records)
    return pa.record_batch(
        {
            "file_path": pa.repeat(path, num_records),
            "record_no": record_numbers,
            "fields": maps,
        }
    )


def _parse_names(option_value: str) -> set[str]:
    return set(filter(None, option_value.split("/")))


@dataclass
class ByteRangePartition(InputPartition):
    """A partition of ``(path, start, stop)`` byte ranges. Each record belongs to the range it starts in."""

    ranges: list[tuple[str, int, int]]


class FixedWidthReader(DataSourceReader):
    """Reader that plans partitions from the file listing alone, bin-packing small files and splitting large ones."""

    def __init__(self, options: Mapping[str, str]):
        self.folder = storage.Folder(options["path"])
        self.glob = options.get("pathGlobFilter", "*")
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.folders = _parse_names(options.get("folders", ""))
        self.tables = _parse_names(options.get("tables", ""))
        self.depth = int(options["depth"]) if "depth" in options else None
        self.path_filters = []
        self.lowest = 1
        self.highest = 2**63

    def _may_hold(self, folder: str) -> bool:
        prefixes = (
            predicate.value
            for predicate in self.path_filters
            if isinstance(predicate, datasource.StringStartsWith)
        )
        return (
            (not self.folders or folder.partition("/")[0] in self.folders)
            and (self.depth is None or folder.count("/") < self.depth)
            and all(
                folder.startswith(prefix) or prefix.startswith(f"{folder}/")
                for prefix in prefixes
            )
        )

    def _is_wanted(self, path: str) -> bool:
        return (
            path.endswith(DATA_SUFFIX)
            and self.depth in (None, path.count("/"))
            and (not self.folders or "/" in path)
            and (
                not self.tables
                or posixpath.basename(path).removesuffix(DATA_SUFFIX) in self.tables
            )
            and fnmatchcase(path, self.glob)
            and all(
                PATH_PREDICATES[type(predicate)](path, predicate.value)
                for predicate in self.path_filters
            )
        )

    def _files(self, subfolder: str = "") -> Iterator[tuple[str, int]]:
        """Yield the path and size of each matching file that has a layout. Pruned folders are not listed."""
        entries = {
            posixpath.join(subfolder, entry.base_name): entry
            for entry in self.folder.entries(subfolder)
        }
        for path, entry in sorted(entries.items()):
            if not entry.is_file and self._may_hold(path):
                yield from self._files(path)
            elif (
                entry.is_file
                and self._is_wanted(path)
                and path.removesuffix(DATA_SUFFIX) + LAYOUT_SUFFIX in entries
            ):
                yield path, entry.size

    def partitions(self) -> list[ByteRangePartition]:
        partitions = [ByteRangePartition([])]
        current_bytes = 0
        for path, size in self._files():
            for start in range(0, size, self.partition_bytes):
                if current_bytes >= self.partition_bytes:
                    partitions.append(ByteRangePartition([]))
                    current_bytes = 0
                stop = min(start + self.partition_bytes, size)
                partitions[-1].ranges.append((path, start, stop))
                current_bytes += stop - start + OPEN_BYTES
        return partitions

    def _read_range(self, path: str, start: int, stop: int) -> Iterator[pa.RecordBatch]:
        fields, record_bytes = _parse_layout(
            self.folder.read(path.removesuffix(DATA_SUFFIX) + LAYOUT_SUFFIX)
        )
        start_index = max(-(-start // record_bytes), self.lowest - 1)
        stop_index = min(-(-stop // record_bytes), self.highest)
        if start_index >= stop_index:
            return
        batch_size = (
            BATCH_BYTES // (record_bytes + len(path) + sum(map(len, fields))) + 1
        )
        with storage.open_file(self.folder.location(path)) as file:
            for index in range(start_index, stop_index, batch_size):
                block = np.frombuffer(
                    file.read_at(
                        min(batch_size, stop_index - index) * record_bytes,
                        index * record_bytes,
                    ),
                    np.uint8,
                )
                num_complete = len(block) // record_bytes
                if num_complete:
                    yield _build_record_batch(
                        path,
                        index + 1,
                        block[: num_complete * record_bytes].reshape(
                            num_complete, record_bytes
                        ),
                        fields,
                    )
                if len(block) % record_bytes:
                    yield _build_record_batch(
                        path,
                        index + num_complete + 1,
                        block[None, num_complete * record_bytes :],
                        fields,
                    )

    def read(self, partition: ByteRangePartition) -> Iterator[pa.RecordBatch]:
        for byte_range in partition.ranges:
            yield from self._read_range(*byte_range)


class FilterPushdownReader(FixedWidthReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Push down supported ``file_path`` and ``record_no`` filters, and yield the rest for Spark to evaluate."""
        for predicate in filters:
            filter_type = type(predicate)
            column = getattr(predicate, "attribute", None)
            if column == ("file_path",) and filter_type in PATH_PREDICATES:
                self.path_filters.append(predicate)
            elif (
                column == ("record_no",)
                and filter_type in LOWER_BOUND_OFFSETS | UPPER_BOUND_OFFSETS
            ):
                self.lowest = (
                    max(self.lowest, predicate.value + LOWER_BOUND_OFFSETS[filter_type])
                    if filter_type in LOWER_BOUND_OFFSETS
                    else self.lowest
                )
                self.highest = (
                    min(
                        self.highest, predicate.value + UPPER_BOUND_OFFSETS[filter_type]
                    )
                    if filter_type in UPPER_BOUND_OFFSETS
                    else self.highest
                )
            else:
                yield predicate


class FixedWidthSource(DataSource):
    """Data source for all data files under a folder that have a layout. ``partitionBytes`` sets the partition size."""

    @classmethod
    def name(cls) -> str:
        return "fixed_width"

    def schema(self) -> str:
        return "file_path string, record_no bigint, fields map<string,string>"

    def reader(self, schema: StructType) -> DataSourceReader:
        pushdown_enabled = self.options.get("pushFilters", "false").lower() == "true"
        return (
            FilterPushdownReader(self.options)
            if pushdown_enabled
            else FixedWidthReader(self.options)
        )
