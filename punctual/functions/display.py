"""Display labels and marker sizes for the map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker radius in pixels at probability 0 and at probability 1.
COMPACT_MARKERS = (4, 12)
LARGE_MARKERS = (5, 15)


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with ``Unknown``."""
    return F.coalesce(text, F.lit("Unknown"))


def hour_label(hour: Column) -> Column:
    """Format an hour (0 to 23) in 12-hour time, such as ``12:00 AM`` or ``3:00 PM``."""
    hour_12 = (hour + 11) % 12 + 1
    return F.concat(
        hour_12.cast("string"), F.when(hour < 12, ":00 AM").otherwise(":00 PM")
    )


def marker_radius(
    probability: Column, sizes: tuple[int, int] = COMPACT_MARKERS
) -> Column:
    """Linearly interpolate the marker radius between the two ``sizes`` by probability."""
    min_radius, max_radius = sizes
    clamped = (
        F.when(probability < 0, 0.0).when(probability > 1, 1.0).otherwise(probability)
    )
    return min_radius + (max_radius - min_radius) * clamped


def percent_text(probability: Column) -> Column:
    """Format a probability as a percentage with one decimal place, such as ``7.0%``."""
    return F.concat(
        (probability * 100).try_cast("decimal(10,1)").cast("string"), F.lit("%")
    )


def feature_label(name: Column) -> Column:
    """Replace the underscores in a feature name with spaces."""
    return F.translate(name, "_", " ")
