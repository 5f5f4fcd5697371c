"""Split a quoted CSV file in parallel using a prefix scan over parser states.

Whether a line feed ends a record depends on all preceding bytes, but only through one of eight parser states:

1. Summarize each byte range independently. For every possible start state, compute the exit state, the number of
   records that end in the range, and the offset at which the first one ends.
2. Chain each file's summaries, a few dozen bytes each, in order. This resolves each range's actual start state, and
   therefore an exact record boundary and the number of preceding rows.
3. Read the splits between those boundaries in parallel, each prefixed with a copy of the header.

No heuristics are used, so stray quotes and cells spanning many ranges produce the same rows as a sequential read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from enum import IntEnum
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, struct, when

from wardlake import storage
from wardlake.functions.arrays import offsets
from wardlake.sources.files import fetch_from_storage

if TYPE_CHECKING:
    from wardlake.sources.delimited import Dialect

# Scan in blocks small enough to fit in the CPU cache.
SCAN_BYTES = 2**17
# Number of leading bytes to check for byte-order marks.
MARKS_BYTES = 96
SUMMARY_SCHEMA = "exits array<int>, records array<bigint>, first_ends array<bigint>"
SPLIT_SCHEMA = "header_bytes bigint, start bigint, stop bigint, rows_before bigint"


class ParserState(IntEnum):
    """CSV parser state. ``LINE`` is between records; ``CLOSED`` follows a closing quote that may still be doubled."""

    LINE, AFTER_CR, CELL, BARE, QUOTED, CLOSED, BARE_ESCAPE, QUOTED_ESCAPE = range(8)


def next_state(dialect: Dialect, state: ParserState, character: str) -> ParserState:
    if character == "\0" and dialect.drop_nul:
        return state
    if state in (ParserState.BARE_ESCAPE, ParserState.QUOTED_ESCAPE):
        return (
            ParserState.BARE if state == ParserState.BARE_ESCAPE else ParserState.QUOTED
        )
    if character == "\\" and dialect.backslash_escapes:
        return (
            ParserState.QUOTED_ESCAPE
            if state == ParserState.QUOTED
            else ParserState.BARE_ESCAPE
        )
    if state == ParserState.QUOTED:
        return (
            state
            if character != '"'
            else ParserState.BARE if dialect.backslash_escapes else ParserState.CLOSED
        )
    at_cell_start = state in (ParserState.LINE, ParserState.CELL)
    if character == "\n":
        return ParserState.LINE
    if character == dialect.separator or (
        character == " " and at_cell_start and dialect.skip_leading_spaces
    ):
        return ParserState.CELL
    if character == '"' and (at_cell_start or state == ParserState.CLOSED):
        return ParserState.QUOTED
    return (
        ParserState.AFTER_CR
        if character == "\r" and state == ParserState.LINE
        else ParserState.BARE
    )


class QuoteScanner:
    """Scans a byte sequence from all possible start states at once.

    The *effect* of a byte sequence is its transition function, mapping each start state to an end state. A dialect has
    only a few dozen distinct effects, so each is assigned an ID and composing two of them is a table lookup.
    """

    def __init__(self, dialect: Dialect):
        byte_effects = [
            tuple(int(next_state(dialect, state, chr(byte))) for state in ParserState)
            for byte in range(256)
        ]
        steps, effects = sorted(set(byte_effects)), [tuple(range(len(ParserState)))]
        for effect in effects:
            effects += sorted(
                {tuple(step[state] for state in effect) for step in steps}.difference(
                    effects
                )
            )
        effect_ids = {effect: effect_id for effect_id, effect in enumerate(effects)}
        self.effects = np.array(effects)
        self.of_byte = np.array([effect_ids[effect] for effect in byte_effects])
        self.chained = np.array(
            [
                effect_ids[tuple(second[state] for state in first)]
                for first in effects
                for second in effects
            ]
        )
        self.in_record = np.isin(
            self.effects, (ParserState.CELL, ParserState.BARE, ParserState.CLOSED)
        )

    def _running(self, effects: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan in place: recurse on composed pairs, then fill in the even positions."""
        if len(effects) > 1:
            effects[1::2] = self._running(
                self.chained[effects[:-1:2] * len(self.effects) + effects[1::2]]
            )
            effects[2::2] = self.chained[
                effects[1:-1:2] * len(self.effects) + effects[2::2]
            ]
        return effects

    def summary(
        self, content: bytes, offset: int = 0
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the ``SUMMARY_SCHEMA`` values for the byte range starting at ``offset``.

        Each ``first_ends`` value is the offset just past the first record-ending line feed, or 0 if there is none.
        """
        states, (record_counts, first_ends) = np.arange(len(ParserState)), np.zeros(
            (2, len(ParserState)), np.int64
        )
        for start in range(0, len(content), SCAN_BYTES):
            block = np.frombuffer(content, np.uint8)[start : start + SCAN_BYTES]
            prefix_effects = self._running(np.append(0, self.of_byte[block]))
            line_feeds = np.flatnonzero(block == ord("\n"))
            if len(line_feeds):
                is_record_end = self.in_record[:, states][prefix_effects[line_feeds]]
                has_first_end = (record_counts == 0) & is_record_end.any(axis=0)
                first_ends[has_first_end] = (
                    offset + start + line_feeds[is_record_end.argmax(axis=0)] + 1
                )[has_first_end]
                record_counts += is_record_end.sum(axis=0)
            states = self.effects[prefix_effects[-1], states]
        return states.tolist(), record_counts.tolist(), first_ends.tolist()


class SplitPlanner:
    """Consumes range summaries in file and offset order, emitting each ``SPLIT_SCHEMA`` row as soon as it is known.

    A file's first split starts at its header. Every later split contains at least one row.
    """

    def __init__(self):
        self._open_file()

    def _open_file(self) -> None:
        self.state, self.records, self.header_bytes, self.start, self.rows_before = (
            ParserState.LINE,
            0,
            0,
            0,
            0,
        )

    def _stretch(self, stop: int) -> tuple[int, int, int, int]:
        return (
            self.header_bytes if self.start else 0,
            self.start,
            stop,
            self.rows_before,
        )

    def add(
        self,
        file_end: int | None,
        exit_states: Sequence[int],
        record_counts: Sequence[int],
        first_ends: Sequence[int],
    ) -> Iterator[tuple[int, int, int, int]]:
        """Add a range summary and yield completed splits. ``file_end`` is the file size for its last range, else None."""
        boundary = first_ends[self.state]
        if boundary and self.header_bytes:
            yield self._stretch(boundary)
            self.start, self.rows_before = boundary, self.records
        self.header_bytes = self.header_bytes or boundary
        self.state, self.records = (
            exit_states[self.state],
            self.records + record_counts[self.state],
        )
        if file_end is not None:
            if (
                not self.start
                or self.state != ParserState.LINE
                or self.records > self.rows_before + 1
            ):
                yield self._stretch(file_end)
            self._open_file()


def split_by_byte_range(
    files: DataFrame, dialect: Dialect, range_bytes: int, num_partitions: int
) -> DataFrame:
    """Split each file into chunks, replacing its ``location`` with a ``payload`` and ``rows_before`` per chunk.

    Files must be non-empty and have ``size_bytes`` and a unique ``location``. Only offsets and summaries are shuffled.
    """
    scanner = QuoteScanner(dialect)

    def summarize_range(location: str, offset: int) -> Iterator[tuple]:
        with storage.open_file(location) as file:
            head = file.read_at(MARKS_BYTES, 0) if offset < MARKS_BYTES else b""
            start = max(offset, re.match(rb"(?:\xef\xbb\xbf)*", head).end())
            yield scanner.summary(
                file.read_at(max(offset + range_bytes - start, 0), start), start
            )

    def read_split(
        location: str, header_bytes: int, start: int, stop: int
    ) -> Iterator[tuple]:
        with storage.open_file(location) as file:
            yield (file.read_at(header_bytes, 0) + file.read_at(stop - start, start),)

    size = col("size_bytes")
    offset = col("offset")
    ranges = files.select(
        struct("*").alias("file"),
        size,
        explode(offsets(size, range_bytes)).alias("offset"),
    )
    ranges = ranges.select(
        "file",
        "file.location",
        offset,
        offset.alias("order"),
        when(offset + range_bytes >= size, size).alias("end"),
    )
    summaries = fetch_from_storage(
        ranges.repartition(num_partitions),
        ["location", "offset"],
        summarize_range,
        SUMMARY_SCHEMA,
    )
    sorted_summaries = (
        summaries.repartition("file.location")
        .sortWithinPartitions("file.location", "order")
        .drop("order")
    )
    splits = fetch_from_storage(
        sorted_summaries,
        ["end", "exits", "records", "first_ends"],
        SplitPlanner().add,
        SPLIT_SCHEMA,
    )
    splits_with_location = splits.withColumn(
        "location", col("file.location")
    ).repartition(num_partitions)
    chunks = fetch_from_storage(
        splits_with_location,
        ["location", "header_bytes", "start", "stop"],
        read_split,
        "payload binary",
    )
    return chunks.select("file.*", "rows_before", "payload").drop("location")
