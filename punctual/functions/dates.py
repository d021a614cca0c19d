"""Calendar helpers. Timestamps are local wall-clock time, so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.functions.clock import format_hour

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


def timestamp_at_hour(date: Column, hour: Column) -> Column:
    """Return the local timestamp ``hour`` hours after the start of ``date``."""
    return date.cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR") * hour


def format_iso_hour(timestamp: Column) -> Column:
    """Format a local timestamp as ISO 8601 truncated to the hour, such as ``2025-01-01T09:00:00``."""
    return F.concat(
        timestamp.cast("date").cast("string"),
        F.lit("T"),
        format_hour(F.hour(timestamp)),
    )


def hours_between(left: Column, right: Column) -> Column:
    """Return the absolute difference between two local timestamps, in hours."""
    return F.abs(left - right).cast("decimal(24,6)").cast("double") / 3600


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def calendar_fields(date: Column) -> dict[str, Column]:
    """Return ``day_of_week`` (Monday is 0), ``month`` and ``is_weekend`` (1 or 0), keyed by column name."""
    return {
        "day_of_week": F.weekday(date),
        "month": F.month(date),
        "is_weekend": is_weekend(date).cast("int"),
    }


def month_name(month: Column) -> Column:
    """Return the English name for a month number (1 to 12)."""
    return F.get(F.lit(list(MONTH_NAMES)), month - 1)


def month_number(name: Column) -> Column:
    """Return the month number for an English month name, or null for any other text."""
    return F.nullif(F.array_position(F.lit(list(MONTH_NAMES)), name), F.lit(0)).cast(
        "int"
    )


def season(month: Column) -> Column:
    """Return the meteorological season for a month number (1 to 12)."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.between(9, 11), "Fall")
    )


def placeholder_weekday(hour: Column) -> Column:
    """Return a placeholder weekday that advances every four hours, for experiments without dates."""
    return (F.floor(hour / 4) % 7).cast("int")
