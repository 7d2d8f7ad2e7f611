"""Parsers for the statistics site's date formats, and date arithmetic independent of the session time zone."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    make_dt_interval,
    substring,
    trunc,
    try_to_date,
    when,
)

# Parses date strings to timestamp_ntz, returning null for unparseable values.
DateParser = Callable[[Column], Column]

_YEAR = r"(?!0000)\d{4}"
_ISO = rf"\A{_YEAR}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_SHORT_MONTH = rf"\A[A-Za-z]{{3}} \d\d?, {_YEAR}\z"
_LONG_MONTH = rf"\A[A-Za-z]{{4,9}} \d\d?, {_YEAR}\z"


def parse_timestamp(text: Column) -> Column:
    """Read ``2020-07-04``, ``2020-07-04 10:30:00``, ``Jul 4, 2020`` or ``July 4, 2020``; else null.

    The shape of the text picks the format. Trying the formats in turn would cost a JVM exception per miss,
    which is about ten times slower.
    """
    return (
        when(
            text.rlike(_SHORT_MONTH),
            try_to_date(text, "MMM d, yyyy").cast("timestamp_ntz"),
        )
        .when(text.rlike(_ISO), text.try_cast("timestamp_ntz"))
        .when(
            text.rlike(_LONG_MONTH),
            try_to_date(text, "MMMM d, yyyy").cast("timestamp_ntz"),
        )
    )


def parse_day(text: Column) -> Column:
    """Parse the text with :func:`parse_timestamp` and cast the result to a date."""
    return parse_timestamp(text).cast("date")


def date_form(text: Column) -> Column:
    """Classify a date's format as ``iso``, ``iso_time``, ``short``, ``long``, ``missing`` or ``unreadable``."""
    return (
        when(text.isNull(), "missing")
        .when(parse_timestamp(text).isNull(), "unreadable")
        .when(text.contains(":"), "iso_time")
        .when(text.contains("-"), "iso")
        .when(substring(text, 4, 1) == " ", "short")
        .otherwise("long")
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are used as is, regardless of the system time zone."""
    naive = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(naive.isoformat(sep=" ")).cast("timestamp_ntz")


def month_of(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def hour_of(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the timestamp's ``seconds``-wide bucket, for splitting a long series into bounded ranges."""
    return floor(
        seconds_between(timestamp_literal(datetime.min), timestamp).cast("bigint")
        / seconds
    )
