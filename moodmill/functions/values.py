"""Strict parsing and fixed formatting of scalar values. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    find_in_set,
    floor,
    format_string,
    lit,
    substring,
    timestamp_seconds,
    try_divide,
    try_make_timestamp,
    unix_seconds,
    when,
)

# Abbreviations used in post dates such as "Mon Mar 04 13:17:42 +0000 2024".
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

DIGITS = "[0-9]+"
PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"

_POST_DATE_PATTERN = (
    rf"(?:{'|'.join(WEEKDAYS)}) (?:{'|'.join(MONTHS)}) [0-9]{{2}} "
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] \+0000 (?!0000)[0-9]{4}"
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether `pattern` matches the entire text."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column) -> Column:
    """Parse a string of ASCII digits as a signed 64-bit integer. Overflow yields null."""
    return when(is_full_match(text, DIGITS), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number as a double; ``NaN``, ``1e3`` and ``3,5`` yield null."""
    return when(is_full_match(text, PLAIN_DECIMAL), text.try_cast("double"))


def parse_post_date(text: Column) -> Column:
    """A real time in the exact form ``Mon Mar 04 13:17:42 +0000 2024``, as a timestamp."""

    def int_at(start: int, length: int = 2) -> Column:
        return substring(text, start, length).try_cast("int")

    month = find_in_set(substring(text, 5, 3), lit(",".join(MONTHS)))
    timestamp = try_make_timestamp(
        int_at(27, 4), month, int_at(9), int_at(12), int_at(15), int_at(18), lit("UTC")
    )
    return when(is_full_match(text, _POST_DATE_PATTERN), timestamp)


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of `seconds` in UTC, regardless of the session time zone."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def to_fahrenheit(tenths_celsius: Column) -> Column:
    """Convert tenths of a degree Celsius to degrees Fahrenheit."""
    return tenths_celsius * 0.1 * 1.8 + 32


def format_measure(value: Column, unit: str) -> Column:
    """Format a value with two decimal places and a unit suffix, like ``5.36F``."""
    return when(value.isNotNull(), format_string("%.2f%s", value, lit(unit)))


def format_percentage(count: Column, total: Column) -> Column:
    """Format `count` / `total` like ``61.50%``, using decimals for exact half-up rounding."""
    percent = try_divide(
        (count * 100).cast("decimal(19,0)"), total.cast("decimal(19,0)")
    )
    return format_measure(F.round(percent, 2).cast("double"), "%")
