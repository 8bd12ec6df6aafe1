"""Expressions that parse dates, numbers and service classes from manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    from_csv,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    upper,
    when,
)

_SPACE = r"\p{IsWhite_Space}"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION = r"(?:\.[0-9]{1,9})?"
_NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = float("inf")

# Excel serial dates count days from 1899-12-30. The bounds correspond to 0001-01-01 and 10000-01-01.
_SERIAL_EPOCH = "1899-12-30"
_SERIAL_FIRST, _SERIAL_END = -693_593, 2_958_466
_DAY_SECONDS = 86_400


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def normalize_class(item_class: Column) -> Column:
    """Strip and uppercase a service class for lookups and reporting."""
    return upper(strip_whitespace(item_class.cast("string")))


def read_timestamp(
    text: Column, date_format: str | None = None, fractions: bool = False
) -> Column:
    """Parse text as `timestamp_ntz`, using `date_format` if given; return null if it is invalid.

    The default format is `yyyy-MM-dd`, optionally followed by a space or `T` and `HH:mm:ss`.
    With `fractions`, it accepts up to nine fractional-second digits, truncated to microseconds.
    """
    if date_format:
        # `try_to_timestamp` would apply the session time zone; the CSV reader parses `timestamp_ntz` permissively.
        options = {"timestampNTZFormat": date_format, "escape": '"'}
        return from_csv(quoted(strip_whitespace(text)), "ts timestamp_ntz", options)[
            "ts"
        ]
    return _extract_full_match(
        text, f"{_DATE}(?:[ T]{_TIME}{_FRACTION if fractions else ''})?"
    ).try_cast("timestamp_ntz")


def quoted(text: Column) -> Column:
    """Quote arbitrary text as a single CSV field, escaping embedded quotes."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def read_number(text: Column) -> Column:
    """Parse a finite, optionally signed decimal, or return null. A plain cast would also accept `2d` and `NaN`."""
    number = _extract_full_match(text, _NUMBER).try_cast("double")
    return nullif(nullif(number, lit(_INFINITY)), lit(-_INFINITY))


def serial_timestamp(days: Column) -> Column:
    """Convert an Excel serial date to a timestamp, rounded to the nearest second; null outside years 1 to 9999."""
    seconds = floor(days * _DAY_SECONDS + 0.5)
    in_range = seconds.between(
        _SERIAL_FIRST * _DAY_SECONDS, _SERIAL_END * _DAY_SECONDS - 1
    )
    return lit(_SERIAL_EPOCH).cast("timestamp_ntz") + when(in_range, seconds).cast(
        "interval second"
    )


def _extract_full_match(text: Column, pattern: str) -> Column:
    return nullif(
        regexp_extract(text, rf"\A{_SPACE}*+({pattern}){_SPACE}*+\z", 1), lit("")
    )
