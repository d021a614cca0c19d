"""Enrich visits with hourly weather.

Nearest-time matching runs only on tables with at most one row per hour. The visits are then equi-joined
to a materialized table of that grain, which Spark broadcasts automatically because it is known to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.clock import HOURS_PER_DAY
from punctual.functions.dates import timestamp_at_hour, calendar_fields
from punctual.functions.weather import fahrenheit
from punctual.sources.files import materialize

READING_COLUMNS = ("temp_c", "precip", "wind_speed", "conditions")

# Mild weather used as the fallback for an hour with no reading.
DEFAULT_READING = {
    "temp_c": 10.0,
    "precip": 0.0,
    "wind_speed": 10.0,
    "conditions": "Clear",
}


def visit_time() -> Column:
    """Return the hourly timestamp used as the weather join key. Service after midnight stays on its ``service_date``."""
    return timestamp_at_hour(F.col("service_date"), F.col("hour"))


def join_nearest_in_time(
    times: DataFrame, time_col: str, events: DataFrame, event_time_col: str
) -> DataFrame:
    """Add ``nearest``, a struct of the event closest in time, with no distance limit. Ties go to the earlier event.

    Both tables must have one row per timestamp. They are unioned into a timeline partitioned by year, where
    windows find each timestamp's previous and next event. The first and last event of every year are also
    candidates for all timestamps, which covers gaps across year boundaries and years without events.
    """
    event = F.struct(
        event_time_col, *[name for name in events.columns if name != event_time_col]
    )
    year_bounds = events.groupBy(F.year(event_time_col)).agg(
        F.array(F.min(event), F.max(event)).alias("ends")
    )
    boundary_events = year_bounds.agg(F.flatten(F.collect_list("ends"))).scalar()

    timeline = times.unionByName(
        events.select(F.col(event_time_col).alias(time_col), event.alias("_event")),
        allowMissingColumns=True,
    )
    year_window = Window.partitionBy(F.year(time_col))
    neighbours = F.array(
        F.last("_event", ignorenulls=True).over(year_window.orderBy(F.asc(time_col))),
        F.last("_event", ignorenulls=True).over(year_window.orderBy(F.desc(time_col))),
    )

    def key_by_distance(candidate: Column) -> Column:
        return F.struct(
            F.abs(candidate[event_time_col] - F.col(time_col)).alias("distance"),
            candidate.alias("event"),
        )

    candidates = F.array_compact(F.concat("_neighbours", "_year_ends"))
    return (
        timeline.withColumn("_neighbours", neighbours)
        .filter(F.col("_event").isNull())
        .withColumn("_year_ends", boundary_events)
        .select(
            *times.columns,
            F.array_min(F.transform(candidates, key_by_distance))["event"].alias(
                "nearest"
            ),
        )
    )


def with_nearest_weather(
    visits: DataFrame, weather: DataFrame, dates: DataFrame | None = None
) -> DataFrame:
    """Add ``visit_time`` and the nearest reading: ``obs_time``, ``temp`` (Celsius), ``precip``, ``wind_speed``
    and ``conditions``. The result is empty if there are no readings.

    ``dates`` is any table whose ``service_date`` values include those of the visits. It defaults to the
    visits; pass a cheaper table if they are expensive to compute twice.
    """
    days = (visits if dates is None else dates).select("service_date").distinct()
    hours = days.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
    )
    times = hours.select(visit_time().alias("visit_time"))
    nearest = join_nearest_in_time(
        times, "visit_time", weather.select("obs_time", *READING_COLUMNS), "obs_time"
    )
    readings = (
        materialize(nearest)
        .filter(F.isnotnull("nearest"))
        .select("visit_time", "nearest.*")
    )
    keyed_visits = visits.withColumn("visit_time", visit_time())
    return keyed_visits.join(readings.withColumnRenamed("temp_c", "temp"), "visit_time")


def with_city_weather(
    visits: DataFrame, weather: DataFrame, first_day_fallback: bool = True
) -> DataFrame:
    """Add the weather at ``visit_time``, with ``temp`` in Fahrenheit, and the calendar fields.

    ``weather_source`` records where the reading came from: the matching hour (``exact``), the same hour of the
    archive's first day (``first_day``) or ``DEFAULT_READING`` (``default``). Fallback applies to whole readings,
    so null fields are not filled from the next source. ``visits`` may be a streaming DataFrame.
    """
    reading = F.struct(*READING_COLUMNS)
    exact_readings = weather.select(
        F.col("obs_time").alias("visit_time"), reading.alias("_exact")
    )
    joined = visits.withColumn("visit_time", visit_time()).join(
        exact_readings, "visit_time", "left"
    )
    if first_day_fallback:
        joined = joined.join(F.broadcast(_first_day_readings(weather)), "hour", "left")
    else:
        joined = joined.withColumn("_first_day", F.lit(None))

    default = F.struct(
        *[F.lit(value).alias(name) for name, value in DEFAULT_READING.items()]
    )
    resolved_reading = F.coalesce("_exact", "_first_day", default)
    source = (
        F.when(F.isnotnull("_exact"), "exact")
        .when(F.isnotnull("_first_day"), "first_day")
        .otherwise("default")
    )
    return joined.withColumns(
        {
            "weather_source": source,
            "temp": fahrenheit(resolved_reading["temp_c"]),
            **{name: resolved_reading[name] for name in READING_COLUMNS},
            **calendar_fields(F.col("service_date")),
        }
    ).drop("_exact", "_first_day")


def _first_day_readings(weather: DataFrame) -> DataFrame:
    """Return the hourly readings of the archive's first day: at most 24 rows, as ``obs_time`` is unique."""
    first_day = weather.agg(F.min("obs_time").cast("date")).scalar()
    hour = F.hour("obs_time")
    first_day_weather = weather.filter(
        F.col("obs_time") == timestamp_at_hour(first_day, hour)
    )
    return first_day_weather.select(
        hour.alias("hour"), F.struct(*READING_COLUMNS).alias("_first_day")
    )


def compute_climate_normals(readings: DataFrame) -> DataFrame:
    """Compute the mean temperature per city, calendar month and hour, along with monthly weather means."""
    value_cols = ("temp_f", "precip", "wind_speed")
    hourly = readings.groupBy(
        "city", F.month("obs_time").alias("month"), F.hour("obs_time").alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        *[F.sum(name).alias(f"{name}_sum") for name in value_cols],
        *[F.count(name).alias(f"{name}_count") for name in value_cols],
    )
    month_window = Window.partitionBy("city", "month")

    def monthly_mean(name: str) -> Column:
        return F.try_divide(
            F.sum(f"{name}_sum").over(month_window),
            F.sum(f"{name}_count").over(month_window),
        )

    return hourly.select(
        "city",
        "month",
        "hour",
        "readings",
        F.try_divide("temp_f_sum", "temp_f_count").alias("hour_temp"),
        monthly_mean("temp_f").alias("month_temp"),
        monthly_mean("precip").alias("month_precip"),
        monthly_mean("wind_speed").alias("month_wind_speed"),
    )
