"""Date helpers for job parameters. Jobs take ``now`` instead of reading the system clock, so runs are reproducible."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable, Iterator
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

LOCAL_ZONE = "America/Sao_Paulo"

# Default local run time when the caller doesn't provide one. The CLI passes the actual time.
TRIAL_RUN_TIME = datetime(2026, 2, 10, 18)
# Default start date for jobs that process the lake's full history.
HISTORY_START = date(2025, 12, 22)


def local_now() -> datetime:
    """Return the current local time as a naive datetime, truncated to seconds."""
    return datetime.now(ZoneInfo(LOCAL_ZONE)).replace(tzinfo=None, microsecond=0)


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def resolve_date(value: str | date, today: date) -> date:
    """Parse a date parameter in ISO, day-first or relative format.

    ``D-n`` is n days ago. ``M-n`` and ``Y-n`` are the first day of the month or year n months or years ago.
    """
    if isinstance(value, date):
        return value
    match re.findall(r"\A([DMY])-([0-9]+)\Z", value):
        case [("D", offset)]:
            return today - timedelta(days=int(offset))
        case [("M", offset)]:
            return add_months(today.replace(day=1), -int(offset))
        case [("Y", offset)]:
            return date(today.year - int(offset), 1, 1)
    return date.fromisoformat(
        re.sub(r"\A(\d\d)[/-](\d\d)[/-](\d{4})\Z", r"\3-\2-\1", value)
    )


def parse_partial_date(text: str) -> date:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``, with dashes or slashes. Missing parts default to 01."""
    parts = re.split("[-/]", text.strip())
    return date.fromisoformat("-".join(parts + ["01"] * (3 - len(parts))))


def resolve_days(values: Iterable[str | date], today: date) -> list[date]:
    """Resolve ISO or relative dates into a sorted, deduplicated list."""
    return sorted({resolve_date(value, today) for value in values})


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def reporting_month(today: date, grace_days: int) -> date:
    """Return the first day of the reporting month, which is the previous month during the grace period."""
    return (today - timedelta(days=grace_days)).replace(day=1)


def split_date_range(
    start_date: date, end_date: date, days: int
) -> Iterator[tuple[date, date]]:
    """Split an inclusive date range into inclusive chunks of ``days`` days. The last chunk may be shorter."""
    if start_date > end_date or days < 1:
        raise ValueError(
            f"Cannot cut {start_date}..{end_date} into slices of {days} days"
        )
    chunk_starts = (
        start_date + timedelta(days=offset)
        for offset in range(0, (end_date - start_date).days + 1, days)
    )
    return (
        (start, min(start + timedelta(days=days - 1), end_date))
        for start in chunk_starts
    )
