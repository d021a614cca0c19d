"""Helpers for service-day time strings such as ``08:05:00``. Hours exceed 23 for service after midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24

# Use \z rather than $, which would also accept a trailing newline.
_STRICT_TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_LENIENT_TIME_PATTERN = r"^ *[0-9]{1,4}:[0-9]{1,4}:[0-9]{1,4} *\z"


def is_strict_clock(text: Column) -> Column:
    """Return whether the untrimmed text is exactly ``dd:dd:dd`` in ASCII digits, or null for null input."""
    return text.rlike(_STRICT_TIME_PATTERN)


def service_hour(text: Column) -> Column:
    """Extract the hour from a strict-format time string without wrapping: 25 means 01:00 the next day."""
    return F.substring(text, 1, 2).try_cast("int")


def hour_of_day(text: Column) -> Column:
    """Extract the hour from a strict-format time string, wrapped to the range 0 to 23."""
    return service_hour(text) % HOURS_PER_DAY


def is_lenient_clock(text: Column) -> Column:
    """Return whether the text is three colon-separated groups of one to four digits, allowing outer spaces."""
    return text.rlike(_LENIENT_TIME_PATTERN)


def parse_hour_lenient(text: Column) -> Column:
    """Extract the hour from a lenient-format time string."""
    return F.substring_index(text, ":", 1).try_cast("int")


def lenient_minute_of_day(text: Column) -> Column:
    """Convert a lenient-format time string to minutes since the start of the service day, ignoring seconds."""
    minutes = F.substring_index(F.substring_index(text, ":", 2), ":", -1).try_cast(
        "int"
    )
    return parse_hour_lenient(text) * 60 + minutes


def format_hour(hour: Column) -> Column:
    """Format an hour as a strict-format time string, such as ``07:00:00``."""
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00"))


def is_rush_hour(hour: Column) -> Column:
    """Return whether the hour is 7 to 9 or 16 to 18, inclusive."""
    return hour.between(7, 9) | hour.between(16, 18)


def is_late_night(hour: Column) -> Column:
    """Return whether the hour is 22 or later, or 5 or earlier."""
    return (hour >= 22) | (hour <= 5)


def is_evening(hour: Column) -> Column:
    """Return whether the hour is 18 or later."""
    return hour >= 18
