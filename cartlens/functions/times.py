"""Time arithmetic in UTC. Results are independent of the session and system time zones."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def is_valid_time(text: Column) -> Column:
    """Check whether ``text`` is a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``. Never returns null."""
    return text.try_cast("timestamp_ntz").isNotNull() & text.rlike(_TIMESTAMP_PATTERN)


def epoch_seconds(text: Column) -> Column:
    """Convert a valid timestamp string to epoch seconds."""
    since_epoch = text.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    return since_epoch.cast("interval second").cast("bigint")


def day_start_seconds(day: str) -> int:
    """Return the start of a ``yyyy-MM-dd`` day in epoch seconds."""
    return calendar.timegm(date.fromisoformat(day).timetuple())


def round_down(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def next_boundary(value: Column, step: int) -> Column:
    """Return the smallest multiple of ``step`` strictly greater than ``value``."""
    return round_down(value, step) + step


def format_day(epoch_day: Column) -> Column:
    """Format a number of days since 1970-01-01 as ``yyyy-MM-dd``."""
    return date_from_unix_date(epoch_day.cast("int")).cast("string")


def day_of(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd``."""
    return format_day(floor(epoch_ms / DAY_MS))


def format_hour(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``HH``."""
    return _pad_two_digits(pmod(epoch_ms, lit(DAY_MS)) / HOUR_MS)


def hour_minute_of(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``HH:mm``."""
    return concat(
        format_hour(epoch_ms),
        lit(":"),
        _pad_two_digits(pmod(epoch_ms, lit(HOUR_MS)) / MINUTE_MS),
    )


def format_timestamp(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    epoch_ms = seconds * SECOND_MS
    second = _pad_two_digits(pmod(seconds, lit(60)))
    return concat(
        day_of(epoch_ms), lit(" "), hour_minute_of(epoch_ms), lit(":"), second
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(floor(number).cast("string"), 2, "0")
