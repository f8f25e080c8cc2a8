"""Date and time column functions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with one- or two-digit month and day and a two- or four-digit year
US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})\z"

# Two-digit years at or above the pivot are 19yy, below it 20yy.
DEFAULT_CENTURY_PIVOT = 69



def parse_us_date(text: Column, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """US month/day/year text to a ``date``; null for any other form.

    Empty, blank, ISO-formatted or impossible dates (February 30, month 13,
    February 29 outside leap years) give null rather than an error, so the row
    is kept.  A two-digit year uses a fixed pivot instead of the current date.
    """
    matched = text.rlike(US_DATE_PATTERN)
    parts = F.split(text, "/")
    month = F.get(parts, 0).try_cast("int")
    day = F.get(parts, 1).try_cast("int")
    year_text = F.get(parts, 2)
    year_num = year_text.try_cast("int")
    year = (F.when(F.length(year_text) == 2,
                   F.when(year_num >= pivot, year_num + 1900).otherwise(year_num + 2000))
            .otherwise(year_num))
    # Built from numbers, not by formatting and re-parsing text; an impossible
    # date gives null.
    zero = F.lit(0)
    return F.when(matched, F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date"))


def midnight_utc(d: Column) -> Column:
    """A ``date`` widened to the timestamp of its midnight in UTC.

    Independent of the session time zone.
    """
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def month_start(d: Column) -> Column:
    """First day of the month holding ``d``."""
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    """First day of the calendar quarter holding ``d``."""
    return F.trunc(d, "quarter")


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before ``d`` (Spark's own week truncation starts on Monday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


# The only accepted instant form: date, 'T', time to the second, then 'Z' for UTC.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def parse_iso_instant(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text, a UTC instant, to a timestamp.

    Null for any other form and for impossible dates or times.  The 'Z' is
    read as the UTC offset, so the result does not depend on the session zone.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


# Units for time intervals, finest first.
TIME_UNITS = ("second", "minute", "hour", "day", "week", "month", "year")


def time_floor(ts: Column, unit: str) -> Column:
    """Start of the interval holding ``ts``: second to year; weeks start on Sunday."""
    if unit not in TIME_UNITS:
        raise ValueError(f"unknown unit {unit!r}")
    if unit == "week":
        day = F.date_trunc("day", ts)
        return F.timestamp_add("DAY", -(F.dayofweek(day) - 1), day)
    return F.date_trunc(unit, ts)


def time_offset(ts: Column, unit: str, step: int | Column = 1) -> Column:
    """``ts`` moved by ``step`` units (a week is seven days)."""
    if unit == "week":
        return F.timestamp_add("DAY", F.lit(step) * 7 if isinstance(step, int) else step * 7, ts)
    return F.timestamp_add(unit.upper(), F.lit(step) if isinstance(step, int) else step, ts)


def time_ceil(ts: Column, unit: str) -> Column:
    """Start of the next interval unless ``ts`` already starts one."""
    floor = time_floor(ts, unit)
    return F.when(floor == ts, floor).otherwise(time_offset(floor, unit, 1))


def time_round(ts: Column, unit: str) -> Column:
    """Nearest interval start; a value exactly halfway rounds up."""
    floor = time_floor(ts, unit)
    ceil = time_offset(floor, unit, 1)
    to_floor = F.unix_micros(ts) - F.unix_micros(floor)
    to_ceil = F.unix_micros(ceil) - F.unix_micros(ts)
    return F.when(to_floor < to_ceil, floor).otherwise(F.when(floor == ts, floor).otherwise(ceil))
