"""Date arithmetic following clinical data warehouse conventions.

Differences count the calendar boundaries crossed, so 31 December to 1 January is one year. Spark's built-in
``timestampdiff`` counts whole elapsed units and would produce different ages and turnaround times.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_diff,
    floor,
    month,
    timestamp_add,
    unix_date,
    when,
    year,
)

from cohortmill.functions.values import as_column

DAYS_PER_YEAR = 365.25

_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of days from start to end."""
    return date_diff(end, start)


def years_crossed(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of year boundaries from start to end."""
    return year(end) - year(start)


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of month boundaries from start to end: 31 January to 1 February is 1."""
    return 12 * years_crossed(start, end) + month(end) - month(start)


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of hour boundaries between two ``timestamp_ntz`` values: 10:59 to 11:00 is 1."""
    return days_between(start, end).cast("bigint") * 24 + F.hour(end) - F.hour(start)


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of years from start to end."""
    return days_between(start, end) / DAYS_PER_YEAR


def combine_date_and_time(date_col: Column | str, time_col: Column | str) -> Column:
    """Build a ``timestamp_ntz`` from a date and an HH:MM string. Returns null unless the time is 00:00 to 23:59."""
    return timestamp_add(
        "MINUTE", _minute_of_day(time_col), as_column(date_col).cast("timestamp_ntz")
    )


def to_hour_index(date_col: Column | str, time_col: Column | str) -> Column:
    """Convert a date and an HH:MM string to whole hours since the epoch. Differences count hour boundaries crossed."""
    return unix_date(date_col).cast("bigint") * 24 + floor(
        _minute_of_day(time_col) / 60
    )


def _minute_of_day(time_col: Column | str) -> Column:
    time_col = as_column(time_col)
    hour = time_col.substr(1, 2).try_cast("int")
    minute = time_col.substr(4, 2).try_cast("int")
    return when(time_col.rlike(_TIME_PATTERN), hour * 60 + minute)
