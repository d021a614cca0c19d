"""Boundary-value tests for column expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punctual.functions import clock, dates, delay, display, numbers, weather
from tests.odd_tables import INVALID_TIMES


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to literals cast to a given type."""

    def apply_to_literals(column_fn, data_type, *values):
        return list(
            spark.range(1)
            .select(*[column_fn(F.lit(value).cast(data_type)) for value in values])
            .first()
        )

    return apply_to_literals


def test_strict_clock_accepts_only_zero_padded_ascii_digits(evaluate):
    assert evaluate(clock.is_strict_clock, "string", "08:05:00", "25:60:99") == [
        True,
        True,
    ]
    assert not any(evaluate(clock.is_strict_clock, "string", *INVALID_TIMES))


def test_hours_wrap_after_midnight(evaluate):
    assert evaluate(clock.service_hour, "string", "25:00:00") == [25]
    assert evaluate(
        clock.hour_of_day, "string", "23:59:59", "24:00:00", "99:00:00"
    ) == [23, 0, 3]


def test_lenient_clock_ignores_spaces_and_seconds(evaluate):
    assert evaluate(
        clock.lenient_minute_of_day, "string", " 8:5:59 ", "0025:100:0"
    ) == [485, 1600]
    assert not any(
        evaluate(
            clock.is_lenient_clock,
            "string",
            "8:05",
            "\t8:05:00",
            "00008:05:00",
            "-8:05:00",
        )
    )


def test_rush_hour_and_late_night_flags(evaluate):
    def get_matching_hours(predicate):
        return [
            hour
            for hour, matches in enumerate(evaluate(predicate, "int", *range(24)))
            if matches
        ]

    assert get_matching_hours(clock.is_rush_hour) == [7, 8, 9, 16, 17, 18]
    assert get_matching_hours(clock.is_late_night) == [0, 1, 2, 3, 4, 5, 22, 23]


def test_seasons_and_month_names(evaluate):
    assert evaluate(dates.season, "int", 12, 2, 3, 8, 9, None) == [
        "Winter",
        "Winter",
        "Spring",
        "Summer",
        "Fall",
        None,
    ]
    assert evaluate(dates.month_name, "int", 1, 12, 13) == ["January", "December", None]
    assert evaluate(dates.month_number, "string", "March", "march") == [3, None]


def test_wall_clock_times_ignore_daylight_saving(evaluate):
    def format_dst_gap_hour(date):
        return dates.format_iso_hour(dates.timestamp_at_hour(date, F.lit(2)))

    def count_hours_in_day(date):
        return dates.hours_between(
            dates.timestamp_at_hour(date, F.lit(0)),
            dates.timestamp_at_hour(date, F.lit(24)),
        )

    assert evaluate(format_dst_gap_hour, "date", dt.date(2025, 3, 9)) == [
        "2025-03-09T02:00:00"
    ]
    assert evaluate(
        count_hours_in_day, "date", dt.date(2025, 3, 9), dt.date(2025, 11, 2)
    ) == [24.0, 24.0]


def test_rounded_ratio_rounds_half_up(evaluate):
    # 29/200 is slightly below 0.145 when represented as a double.
    assert evaluate(
        lambda numerator: numbers.rounded_ratio(numerator, F.lit(200), 2),
        "bigint",
        29,
        25,
        0,
    ) == [0.15, 0.13, 0.0]


def test_fahrenheit_conversion(evaluate):
    assert evaluate(weather.fahrenheit, "double", -40, 10, None) == [-40, 50, None]
    assert evaluate(weather.guarded_fahrenheit, "double", 45, 50, None) == [
        113,
        50,
        None,
    ]


def test_climate_falls_back_to_january_without_an_offset(evaluate):
    assert evaluate(
        lambda n: weather.HOME_CLIMATE.at(n, n)["temp"], "int", 7, 0, 24
    ) == [77 - 5, 26 - 8, 26]


def test_five_minute_delay_is_labelled_on_time(evaluate):
    assert evaluate(delay.delayed_label, "int", -9, 5, 6, None) == [0, 0, 1, None]


def test_risk_band_lower_bounds_are_inclusive(evaluate):
    bands = evaluate(delay.risk_band, "double", 0.19, 0.2, 0.4, 0.6, None)
    assert bands == ["Low", "Medium", "High", "Very High", None]


def test_map_labels_and_marker_radius(evaluate):
    assert evaluate(display.hour_label, "int", 0, 11, 12, 23) == [
        "12:00 AM",
        "11:00 AM",
        "12:00 PM",
        "11:00 PM",
    ]
    assert evaluate(display.percent_text, "double", 0.07, 0.1234, 1, 0) == [
        "7.0%",
        "12.3%",
        "100.0%",
        "0.0%",
    ]
    assert evaluate(display.marker_radius, "double", -1, 0.5, 2, None) == [
        4,
        8,
        12,
        None,
    ]
    assert evaluate(
        lambda p: display.marker_radius(p, display.LARGE_MARKERS), "double", 0, 0.5, 1
    ) == [5, 10, 15]
