"""Wall-clock date arithmetic, independent of the session time zone and locale.

Months are represented as an index (year * 12 + month - 1), so month differences are simple
subtractions. The index is only formatted as a string in the final step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.exact import as_column, integer_divide

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_index(date_col: Column | str) -> Column:
    """Return the month index of a date or timestamp."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month for a month index."""
    index = as_column(index)
    return F.make_date(integer_divide(index, 12).cast("int"), index % 12 + 1, F.lit(1))


def month_label(index: Column | str) -> Column:
    """Format a month index as yyyy-MM."""
    return F.substring_index(month_start(index).cast("string"), "-", 2)


def month_index_from_label(label: Column | str) -> Column:
    """Parse a yyyy-MM string into a month index."""
    return month_index(F.concat(label, F.lit("-01")).cast("date"))


def date_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to an integer yyyyMMdd date key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column | str) -> Column:
    """Convert a yyyyMMdd date key to a date."""
    return F.date_add(month_start(month_index_from_key(key)), as_column(key) % 100 - 1)


def month_index_from_key(key: Column | str) -> Column:
    """Return the month index of a yyyyMMdd date key."""
    key = as_column(key)
    return (integer_divide(key, 10000) * 12 + integer_divide(key, 100) % 100 - 1).cast(
        "int"
    )


def day_of_week(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def day_name(iso_weekday: Column | str) -> Column:
    """Return the English day name for a `day_of_week` value."""
    return F.element_at(F.lit(list(DAY_NAMES)), as_column(iso_weekday))


def month_name(date_col: Column | str) -> Column:
    """Return the English month name of a date or timestamp."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(date_col))


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods between two wall-clock timestamps; 18:00 to noon the next day is 0."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start)).cast("long")


def days_before(timestamp: Column, days: int) -> Column:
    """Subtract `days` from a timestamp, preserving the wall-clock time."""
    return timestamp - F.make_dt_interval(F.lit(days))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00 as a decimal, including fractional seconds."""
    return (as_column(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
