"""Incremental jobs that run an initial load of a table, then update it with newly arrived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.sources.tables import InputTables
from punctual.sources.weather_documents import extract_hourly_readings, parse_responses
from punctual.sources.workspace import Workspace
from punctual.streaming.deliveries import Deliveries
from punctual.streaming.increments import RunFeatures, StopHourHistory, WeatherArchive

HOME_CITY = "metro"
GRACE_DAYS = 2


def backfill_weather_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city: str = HOME_CITY,
) -> DataFrame:
    """Backfill missing hours in the weather archive from the city's raw weather responses."""
    data = InputTables(spark, data_dir)
    archive = WeatherArchive(Workspace(spark, out_dir))
    archive.create(data.weather)
    archive.backfill(
        extract_hourly_readings(
            parse_responses(data.weather_responses.filter(F.col("city") == city))
        )
    )
    return archive.read()


def refresh_stop_hour_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stop-hour history by merging in only unprocessed visits.

    The first run loads the visits logged before the latest month, then merges in those logged since.
    """
    workspace = Workspace(spark, out_dir)
    deliveries = Deliveries(InputTables(spark, data_dir), workspace)
    history = StopHourHistory(workspace)
    batch_count = deliveries.take_new()
    if history.last_delivery() < 1:
        visits = deliveries.read(0)
        month_start = visits.agg(F.trunc(F.max("service_date"), "month")).first()[0]
        in_initial_load = F.col("logged_at") < F.lit(month_start).cast("timestamp_ntz")
        history.apply(0, visits.filter(in_initial_load))
        history.apply(1, visits.filter(~in_initial_load))
    for batch_id in range(history.last_delivery(), batch_count):
        history.apply(batch_id + 1, deliveries.read(batch_id))
    return history.read()


def refresh_late_service_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Write run features for visits logged within ``grace_days``, then recompute dates with late-arriving data."""
    visits = InputTables(spark, data_dir).visits
    table = RunFeatures(Workspace(spark, out_dir))
    is_logged_late = (
        F.datediff(F.col("logged_at").cast("date"), "service_date") > grace_days
    )
    table.create(visits.filter(~is_logged_late))
    table.repair(visits.filter(is_logged_late))
    return table.read().select(
        "visit_id",
        "trip_id",
        "service_date",
        "upstream_delay",
        "is_last_stop",
        "rewritten",
    )
