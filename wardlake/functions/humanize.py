"""Human-readable formatting for sizes and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, floor, format_number, lit, when

from wardlake.functions.arrays import case_when

SIZE_UNITS = {"TiB": 2**40, "GiB": 2**30, "MiB": 2**20, "KiB": 2**10}
# Milliseconds in each unit of time.
TIME_UNITS = {"d": 86_400_000, "h": 3_600_000, "min": 60_000, "s": 1000, "ms": 1}


def size_label(size_bytes: Column, decimals: int = 1) -> Column:
    """Format a byte count in the largest binary unit where it rounds to at least 1, such as ``488.3 KiB``."""
    threshold = 1 - 0.5 / 10**decimals
    unit_cases = (
        (
            size_bytes > threshold * unit,
            concat(format_number(size_bytes / unit, decimals), lit(f" {name}")),
        )
        for name, unit in SIZE_UNITS.items()
    )
    bytes_label = concat(
        format_number(when(size_bytes < 0, 0).otherwise(size_bytes), 0), lit(" B")
    )
    return case_when(unit_cases, bytes_label)


def format_duration(milliseconds: Column, smallest: str = "ms") -> Column:
    """Format a duration like ``1d 8h 28min``, truncating to the ``smallest`` unit and omitting zero components."""
    parts, remainder = [], milliseconds
    for name, unit in TIME_UNITS.items():
        if unit >= TIME_UNITS[smallest]:
            parts.append(
                when(remainder >= unit, concat(floor(remainder / unit), lit(name)))
            )
            remainder = milliseconds % unit
    return when(milliseconds < TIME_UNITS[smallest], f"0{smallest}").when(
        milliseconds.isNotNull(), concat_ws(" ", *parts)
    )
