"""Date and time expressions that are independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_add,
    date_format,
    datediff,
    element_at,
    greatest,
    lit,
    month,
    quarter,
    sequence,
    transform,
    weekday,
    when,
    year,
)

# sin(2 pi month / 12) for January to June, hardcoded so that June is exactly 0.
_HALF_YEAR_SINES = (0.5, math.sqrt(3) / 2, 1.0, math.sqrt(3) / 2, 0.5, 0.0)
_MONTH_SINES = [*_HALF_YEAR_SINES, *(0.0 - sine for sine in _HALF_YEAR_SINES)]
_SATURDAY = 5


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the model's three calendar features; Monday is weekday 0."""
    return {
        "day_of_week": weekday(day),
        "is_weekend": (weekday(day) >= _SATURDAY).cast("int"),
        "month_sin": element_at(lit(_MONTH_SINES), month(day)),
    }


def month_label(day: Column) -> Column:
    """Format the calendar month as `yyyy-MM`."""
    return date_format(day.cast("date"), "yyyy-MM")


def quarter_number(day: Column) -> Column:
    """Encode the year and quarter as an integer, e.g. 20251 for Q1 2025."""
    return year(day) * 10 + quarter(day)


def count_days(start: Column, end: Column) -> Column:
    """Count the days from `start` to `end` inclusive; return 0 if `end` is before `start`."""
    return greatest(datediff(end, start) + 1, lit(0)).cast("long")


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive; the array is empty, not descending, if `end` is earlier."""
    days = transform(
        sequence(lit(0), datediff(end, start)), lambda offset: date_add(start, offset)
    )
    return when(start <= end, days).otherwise(array())


def seconds_since_midnight(ts: Column) -> Column:
    """Return the seconds since midnight as an exact decimal."""
    return (ts.cast("timestamp_ntz") - ts.cast("date").cast("timestamp_ntz")).cast(
        "decimal(11, 6)"
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two `timestamp_ntz` values."""
    return (end - start).cast("interval day").cast("long")
