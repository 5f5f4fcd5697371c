"""Parse warehouse build console logs, handling ANSI colour codes, multiline records and invalid UTF-8 bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode,
    regexp_replace,
    replace,
    rpad,
    split,
    substr,
    substring,
)

from wardlake.functions.text import trim, decode_utf8_ignore_errors
from wardlake.operators.rows import (
    repartition_if_few_files,
    with_columns_evaluated_once,
)
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sinks.files import write_lines
from wardlake.sources.files import split_into_chunks, landed_files

# A record starts with an ANSI reset code immediately followed by a timestamp.
RECORD_START_PATTERN = r"\x1b\[0m(?=\d\d:\d\d:\d\d\.\d{6})"
ANSI_COLOUR_PATTERN = r"\e\[\d+m"
PIECE_BYTES = 4 * 2**20
LOG_LEVELS = ("info", "warn", "error")
# Message prefixes to filter out: package installer and parser noise (case-insensitive), and deprecation warnings.
NOISE_PHRASES = (
    "install",
    "updated version",
    "updates available",
    "up to date!",
    "unable to do partial",
)
DEPRECATION_PATTERN = r"\[WARNING\]\[[A-Za-z]+Deprecation\]:"


def log_pieces(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Split a log stream into chunks at record boundaries, yielding (number of preceding records, chunk) pairs."""
    record_offset, buffer = 0, b""
    while block := stream.read(PIECE_BYTES):
        buffer += block
        record_starts = [
            match.start()
            for match in re.finditer(RECORD_START_PATTERN.encode(), buffer)
        ]
        if record_starts and record_starts[-1]:
            chunk, buffer = buffer[: record_starts[-1]], buffer[record_starts[-1] :]
            yield record_offset, chunk
            record_offset += len(
                re.findall(
                    RECORD_START_PATTERN, chunk.decode(errors="ignore"), re.ASCII
                )
            )
    yield record_offset, buffer


def parse_log_records(files: DataFrame) -> DataFrame:
    """Parse logs into one row per record, with its time in centisecond precision, level and message without colour codes."""
    exploded_records = posexplode(
        split(decode_utf8_ignore_errors(col("payload")), RECORD_START_PATTERN)
    )
    chunks = repartition_if_few_files(
        split_into_chunks(files, log_pieces), "file_path", "rows_before"
    )
    records = chunks.select(
        "file_path", "rows_before", exploded_records.alias("in_piece", "record")
    )
    return with_columns_evaluated_once(
        records.where(col("in_piece") > 0), rest=trim(substr("record", lit(16)))
    ).select(
        "file_path",
        (col("rows_before") + col("in_piece")).alias("record_no"),
        substring("record", 1, 11).alias("log_time"),
        replace(substring("rest", 2, 5), lit(" ")).alias("level"),
        trim(regexp_replace(substr("rest", lit(8)), ANSI_COLOUR_PATTERN, "")).alias(
            "message"
        ),
    )


def format_relevant_lines(
    records: DataFrame, levels: Sequence[str] = LOG_LEVELS
) -> DataFrame:
    """Format non-noise records at ``levels`` as plain lines. Main thread prefixes are removed; worker prefixes become a dash."""
    stripped_message = trim(
        regexp_replace("message", r"^(?:\[MainThread\]:)?(?:\[ThreadPool\]:)?", "")
    )
    cleaned_records = with_columns_evaluated_once(
        records.where(col("level").isin(*levels)),
        text=regexp_replace(stripped_message, r"^\[Thread-\d+ \(?\]:", "-"),
    )
    is_noise = col("text").rlike(
        rf"^(?:\z|(?i:{'|'.join(NOISE_PHRASES)})|{DEPRECATION_PATTERN})"
    )
    line = concat("log_time", lit(" ["), rpad("level", 5, " "), lit("]   "), "text")
    return cleaned_records.where(~is_noise).select(
        "file_path", "record_no", line.alias("line")
    )


def build_log_records(
    spark: SparkSession, data_dir: str, *, folder: str = "logs/"
) -> DataFrame:
    """Parse raw build logs into records with a timestamp and log level.

    A record extends to the start of the next one, so a stack trace stays with its error.
    """
    return parse_log_records(landed_files(spark, data_dir, folder))


def build_log_digest(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    folder: str = "logs/",
    levels: Sequence[str] = LOG_LEVELS,
) -> DataFrame:
    """Write a filtered copy of each build log under ``reports/build_logs``, and return the retained lines.

    Debug output, installer noise and deprecation warnings are dropped, leaving what the on-call engineer needs.
    """
    run = run or Run.trial(spark)
    files = landed_files(spark, data_dir, folder)
    lines = materialize(format_relevant_lines(parse_log_records(files), levels))
    header_lines = files.select("file_path", lit(0), concat(lit("# "), "file_path"))
    write_lines(
        lines.union(header_lines).toDF("target_path", "line_no", "line"),
        run.path("reports", "build_logs"),
    )
    return lines
