"""Helpers for dates and timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc`` and ``timestamp_diff`` convert naive timestamps through the session time zone,
which shifts values near a daylight-saving transition. These functions avoid that conversion.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, make_dt_interval, trunc, when
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from gatehouse.functions.columns import as_column
from gatehouse.functions.text import matches

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Options for Spark's CSV and JSON writers, which truncate to milliseconds by default.
PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null for any other string."""
    return when(matches(text, ISO_DATE), as_column(text).try_cast("date"))


def on_or_after(col: Column | str, data_type: DataType, cutoff: str) -> Column:
    """Check whether a date, timestamp or ISO date string is on or after the ISO date ``cutoff``.

    Returns null for nulls and invalid date strings. Date and timestamp columns are compared
    without casting, which allows predicate pushdown and partition pruning.
    """
    if not re.fullmatch(ISO_DATE, cutoff):
        raise ValueError(f"cutoff must have the form yyyy-MM-dd, got {cutoff!r}")
    cutoff_lit = lit(date.fromisoformat(cutoff).isoformat())
    column = as_column(col)
    if isinstance(data_type, StringType):
        return iso_date(column) >= cutoff_lit.cast("date")
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return column >= cutoff_lit.cast(data_type)
    raise TypeError(f"cannot compare {data_type.simpleString()} with a date")


def month_start(col: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(as_column(col).cast("date"), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timezone-naive timestamp to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return floor(exact_seconds_between(start, end) * 1000).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds, as a double."""
    return exact_seconds_between(start, end).cast("double")
