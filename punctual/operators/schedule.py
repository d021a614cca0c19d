"""Assign service dates to an undated schedule so that it can be joined to a year of weather data."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.numbers import SEED, seeded_hash
from punctual.operators.ordered import with_row_index

SCHEDULE_ORDER = ("trip_id", "stop_sequence", "arrival_time", "stop_id")


@dataclass(frozen=True)
class DateCycle:
    """A cycle of ``dates`` evenly spaced dates from ``start``, assigned round-robin."""

    dates: int
    days_apart: int
    start: dt.date = dt.date(2025, 1, 1)

    def day_offset(self, index: Column) -> Column:
        """Return the number of days from ``start`` to the date for ``index``."""
        return (F.pmod(index, F.lit(self.dates)) * self.days_apart).cast("int")

    def date(self, index: Column) -> Column:
        """Return the date for ``index``, wrapping around the cycle."""
        return F.date_add(F.lit(self.start), self.day_offset(index))


EVERY_DAY = DateCycle(dates=365, days_apart=1)
EVERY_TWELFTH_DAY = DateCycle(dates=30, days_apart=12)


def with_row_position(
    stop_times: DataFrame, tie_breaker: Column | None = None
) -> DataFrame:
    """Add ``row_pos``, a zero-based global index in ``SCHEDULE_ORDER``, without a single-partition sort.

    Rows with equal sort keys land in one partition. ``tie_breaker``, any deterministic value that
    distinguishes duplicates, spreads even a very large group of them across partitions.
    """
    with_tie_breaker = stop_times.withColumn(
        "_copy", F.lit(0) if tie_breaker is None else tie_breaker
    )
    return with_row_index(with_tie_breaker, [*SCHEDULE_ORDER, "_copy"], "row_pos").drop(
        "_copy"
    )


def assign_dates_by_row(indexed_df: DataFrame, cycle: DateCycle) -> DataFrame:
    """Add ``day_offset`` and ``service_date`` by ``row_pos``. A trip's stops fall on different dates."""
    return _with_service_date(indexed_df, cycle, F.col("row_pos"))


def assign_dates_by_trip(
    stop_times: DataFrame, cycle: DateCycle, seed: int = SEED
) -> DataFrame:
    """Add ``day_offset`` and ``service_date`` by hashing ``trip_id``: one date per trip, with no shuffle."""
    return _with_service_date(
        stop_times, cycle, seeded_hash("trip date", seed, "trip_id")
    )


def _with_service_date(df: DataFrame, cycle: DateCycle, index: Column) -> DataFrame:
    return df.withColumns(
        {"day_offset": cycle.day_offset(index), "service_date": cycle.date(index)}
    )
