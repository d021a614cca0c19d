"""Temperature conversions, weather thresholds and the city's climate normals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit(celsius: Column) -> Column:
    """Convert Celsius to Fahrenheit."""
    return celsius * 9 / 5 + 32


def guarded_fahrenheit(temp: Column) -> Column:
    """Convert a temperature of unknown unit to Fahrenheit, assuming values below 50 are Celsius."""
    return F.when(temp < 50, fahrenheit(temp)).otherwise(temp)


def is_freezing(temp_f: Column) -> Column:
    """Return whether the temperature is below 32 degrees Fahrenheit."""
    return temp_f < 32


def is_wet(precip_mm: Column) -> Column:
    """Return whether there is any precipitation."""
    return precip_mm > 0


def is_windy(wind_kmh: Column) -> Column:
    """Return whether the wind speed exceeds 20 km/h."""
    return wind_kmh > 20


def is_extreme(temp_f: Column, precip_mm: Column) -> Column:
    """Return whether the temperature is below 20 or above 90 degrees Fahrenheit, or precipitation exceeds 5 mm."""
    return (temp_f < 20) | (temp_f > 90) | (precip_mm > 5)


def _lookup_or_default(
    values: Sequence[float], index: Column, default: float
) -> Column:
    lookup_array = F.lit([float(value) for value in values])
    return F.coalesce(F.get(lookup_array, index), F.lit(float(default)))


@dataclass(frozen=True)
class Climate:
    """A city's climate normals: 12 monthly values from January and 24 hourly temperature offsets from midnight."""

    temp_f: Sequence[float]
    precip: Sequence[float]
    wind_speed: Sequence[float]
    hourly_offset_f: Sequence[float]

    def at(self, month: Column, hour: Column) -> dict[str, Column]:
        """Return ``temp``, ``precip`` and ``wind_speed``, keyed by column name. Unknown months default to January."""
        index = month - 1
        return {
            "temp": _lookup_or_default(self.temp_f, index, self.temp_f[0])
            + _lookup_or_default(self.hourly_offset_f, hour, 0),
            "precip": _lookup_or_default(self.precip, index, self.precip[0]),
            "wind_speed": _lookup_or_default(
                self.wind_speed, index, self.wind_speed[0]
            ),
        }


# Monthly normals of the home city and its daily temperature curve.
HOME_CLIMATE = Climate(
    temp_f=(26, 30, 41, 53, 63, 73, 77, 76, 68, 56, 42, 31),
    precip=(51, 48, 68, 93, 99, 102, 99, 107, 85, 83, 76, 63),
    wind_speed=(11, 11, 12, 12, 11, 10, 9, 9, 10, 11, 11, 11),
    hourly_offset_f=(
        -8,
        -9,
        -9,
        -10,
        -10,
        -9,
        -7,
        -5,
        -2,
        1,
        3,
        5,
        6,
        7,
        7,
        7,
        6,
        4,
        2,
        0,
        -2,
        -4,
        -6,
        -7,
    ),
)
