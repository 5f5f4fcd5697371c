"""Date and time expressions. Results are independent of the session time zone, and invalid dates parse to null."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_sub,
    expr,
    floor,
    from_utc_timestamp,
    get,
    hour,
    lit,
    lpad,
    minute,
    month,
    regexp_extract,
    regexp_replace,
    rpad,
    second,
    substr,
    translate,
    trunc,
    unix_micros,
    weekday,
    when,
    year,
)

from wardlake.clock import LOCAL_ZONE
from wardlake.functions.text import cast_if_matches, trim

# Month abbreviations, matching the spelling in existing reports and logs.
MONTH_LABELS = (
    "jan",
    "fev",
    "mar",
    "abr",
    "maio",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dec",
)
WEEKDAY_NAMES = {
    "en": (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ),
    "pt": (
        "segunda-feira",
        "terça-feira",
        "quarta-feira",
        "quinta-feira",
        "sexta-feira",
        "sábado",
        "domingo",
    ),
}
WORKING_HOURS = ("07:45", "19:15")

EPOCH = datetime(1970, 1, 1)
ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Return a local datetime as a ``timestamp_ntz`` literal."""
    return expr(f"timestamp_ntz '{dt.isoformat(' ')}'")


def timestamp_lit(dt: datetime, zone: str = LOCAL_ZONE) -> Column:
    """Return a local datetime in ``zone`` as a ``timestamp`` literal."""
    return expr(f"timestamp '{dt.replace(tzinfo=ZoneInfo(zone)).isoformat(' ')}'")


def add_seconds(local_ts: Column, seconds: Column | int) -> Column:
    return local_ts + expr("interval 1 second") * seconds


def to_local_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in ``zone``. A plain cast would use the session time zone."""
    return timestamp_ntz_lit(EPOCH) + expr("interval 1 microsecond") * unix_micros(
        from_utc_timestamp(ts, zone)
    )


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return to_local_time(ts, zone).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds between two local timestamps, rounded down."""
    elapsed = end - start
    truncated = elapsed.cast("long")
    return truncated - (expr("interval 1 second") * truncated > elapsed).cast("long")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return cast_if_matches(text, ISO_DATE, "date")


def parse_multi_format_date(text: Column | str) -> Column:
    """Parse a manually entered date in ``yyyy-MM-dd``, ``dd/MM/yyyy`` or ``dd-MM-yyyy`` format."""
    text_col = col(text) if isinstance(text, str) else text
    normalized = regexp_replace(
        trim(text_col), r"^(\d\d)([/-])(\d\d)\2(\d{4})\z", "$4-$3-$1"
    )
    return coalesce(parse_iso_date(text_col), parse_iso_date(normalized))


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in strict ``dd/MM/yyyy`` format."""
    return when(text.rlike(r"^\d\d/\d\d/\d{4}\z"), parse_multi_format_date(text))


def parse_iso_timestamp_ntz(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone."""
    return cast_if_matches(text, ISO_DATE + ISO_TIME, "timestamp_ntz")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp that ends in ``Z`` or a UTC offset."""
    return cast_if_matches(text, ISO_DATE + ISO_TIME + ISO_OFFSET, "timestamp")


def relative_date(text: Column, today: Column) -> Column:
    """Parse an ISO date, ``D-n`` (n days ago), or ``M-n``/``Y-n`` (start of the month/year n months/years ago)."""
    offset = -cast_if_matches(substr(text, lit(2)), r"-0*\d{1,6}", "int")
    day = (
        when(text.startswith("D"), date_sub(today, offset))
        .when(text.startswith("M"), add_months(trunc(today, "month"), -offset))
        .when(text.startswith("Y"), add_months(trunc(today, "year"), -12 * offset))
        .otherwise(parse_iso_date(text))
    )
    return when(year(day) >= 1, day)


def parse_partial_date_column(text: Column | str) -> Column:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``, with dashes or slashes. Missing parts default to 01."""
    partial_date = regexp_extract(trim(text), r"^\d{4}(?:[/-]\d\d){0,2}\z", 0)
    return parse_iso_date(rpad(translate(partial_date, "/", "-"), 10, "-01"))


def parse_month_from_stem(stem: Column) -> Column:
    """Parse the month from a file stem's ``yyyyMM`` or ``MMyyyy`` suffix. Supports the years 2001 to 2099."""
    year_month = regexp_replace(
        regexp_extract(stem, r"\d{6}\z", 0), r"^(0\d|1[0-2])(\d{4})", "$2$1"
    )
    return parse_iso_date(
        regexp_replace(year_month, r"^(?!2000)(20\d\d)(\d\d)", "$1-$2-01")
    )


def reporting_month(today: Column, grace_days: int) -> Column:
    """Return the first day of the reporting month, which is the previous month during the grace period."""
    return trunc(date_sub(today, grace_days), "month")


def age_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in completed years. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(day: Column) -> Column:
        return year(day) * 10000 + month(day) * 100 + F.day(day)

    return floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10000).cast(
        "int"
    )


def is_within_working_hours(local_ts: Column) -> Column:
    time_of_day = local_ts - local_ts.cast("date").cast("timestamp_ntz")
    start, end = (expr(f"interval '{time}' hour to minute") for time in WORKING_HOURS)
    return (weekday(local_ts) < 5) & time_of_day.between(start, end)


def weekday_name(local_ts: Column, language: str = "en") -> Column:
    return get(lit(list(WEEKDAY_NAMES[language])), weekday(local_ts))


def format_short_datetime(
    local_ts: Column, months: Sequence[str] = MONTH_LABELS
) -> Column:
    """Format a local timestamp as ``05/jan 14:30``, or ``05/jan`` at midnight."""

    def zero_pad(number: Column) -> Column:
        return lpad(number.cast("string"), 2, "0")

    date_part = concat(
        zero_pad(F.day(local_ts)), lit("/"), get(lit(list(months)), month(local_ts) - 1)
    )
    time_part = concat(
        lit(" "), zero_pad(hour(local_ts)), lit(":"), zero_pad(minute(local_ts))
    )
    is_midnight = (
        (hour(local_ts) == 0) & (minute(local_ts) == 0) & (second(local_ts) == 0)
    )
    return concat(date_part, when(is_midnight, "").otherwise(time_part))
