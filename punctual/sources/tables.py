"""The input tables and their declared schemas."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.session import ensure_parallelism
from punctual.sources.files import MissingInputError, exists, join_path

log = logging.getLogger(__name__)

_CALL_COLUMNS = {
    "stop_id": "bigint",
    "stop_sequence": "int",
    "arrival_time": "string",
    "departure_time": "string",
    "stop_headsign": "string",
    "pickup_type": "int",
    "shape_dist_traveled": "double",
}

COLUMNS = {
    "stop_visits": {
        "visit_id": "bigint",
        "trip_id": "bigint",
        "service_date": "date",
        **_CALL_COLUMNS,
        "delay_minutes": "int",
        "logged_at": "timestamp_ntz",
    },
    "stop_times": {"trip_id": "bigint", **_CALL_COLUMNS},
    "stops": {
        "stop_id": "bigint",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "trips": {"trip_id": "bigint", "route_id": "string", "direction_id": "int"},
    "routes": {"route_id": "string", "route_short_name": "string", "route_type": "int"},
    "transfers": {"from_stop_id": "bigint", "to_stop_id": "bigint"},
    "weather_hours": {
        "obs_time": "timestamp_ntz",
        "temp_c": "double",
        "precip": "double",
        "wind_speed": "double",
        "conditions": "string",
    },
    "weather_responses": {
        "response_id": "bigint",
        "city": "string",
        "requested_hour": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
        "status_code": "int",
        "body": "string",
    },
    "feed_lines": {
        "feed_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
}

# Visit log columns used in analyses. The rest can be large and are only passed through.
VISIT_COLUMNS = (
    "visit_id",
    "trip_id",
    "service_date",
    "stop_id",
    "stop_sequence",
    "arrival_time",
    "delay_minutes",
    "logged_at",
)


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(data_type).alias(name) for name, data_type in columns.items()
    ]
    return spark.range(0).select(*null_columns).filter(F.lit(False))


@dataclass(frozen=True)
class InputTables:
    """The input tables in a directory, each a Parquet file or directory named ``<table>.parquet``.

    If ``through`` is set, the visit log is filtered to service dates up to and including it.
    """

    spark: SparkSession
    folder: str
    through: dt.date | None = None

    def path(self, name: str) -> str:
        """Return a table's expected path."""
        return join_path(self.folder, f"{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return exists(self.spark, self.path(name))

    def required_path(self, name: str) -> str:
        """Return a required table's path, raising ``MissingInputError`` if it does not exist."""
        if not self.has(name):
            raise MissingInputError(
                f"Input table '{name}' is missing: expected {self.path(name)}"
            )
        return self.path(name)

    def required(self, name: str) -> DataFrame:
        """Read a required table with its declared schema."""
        return self.spark.read.schema(to_schema_ddl(COLUMNS[name])).parquet(
            self.required_path(name)
        )

    def optional(self, name: str) -> DataFrame:
        """Read an optional table. If it is missing, log a warning and return an empty DataFrame."""
        if self.has(name):
            return self.required(name)
        log.warning(
            "Input table '%s' is missing from %s; going on without it.",
            name,
            self.folder,
        )
        return create_empty_df(self.spark, COLUMNS[name])

    @cached_property
    def visit_log(self) -> DataFrame:
        """One row per logged stop visit, with its service date and delay."""
        visits = self.required("stop_visits")
        return (
            visits.filter(F.col("service_date") <= self.through)
            if self.through
            else visits
        )

    @cached_property
    def visits(self) -> DataFrame:
        """The visit log projected to ``VISIT_COLUMNS``."""
        return self.visit_log.select(*VISIT_COLUMNS)

    @cached_property
    def stop_times(self) -> DataFrame:
        """The static schedule, without service dates: one row per scheduled stop of a trip."""
        return self.required("stop_times")

    @cached_property
    def stops(self) -> DataFrame:
        """One row per stop, with its name and coordinates."""
        return self.required("stops")

    @cached_property
    def trips(self) -> DataFrame:
        """One row per trip, with its route and direction."""
        return self.required("trips")

    @cached_property
    def routes(self) -> DataFrame:
        """One row per route, with its name and mode. Optional."""
        return self.optional("routes")

    @cached_property
    def transfers(self) -> DataFrame:
        """Pairs of stops between which riders can transfer. Optional."""
        return self.optional("transfers")

    @cached_property
    def weather(self) -> DataFrame:
        """The city's weather archive: at most one reading per hour."""
        return self.required("weather_hours")

    @cached_property
    def weather_responses(self) -> DataFrame:
        """Raw weather API responses."""
        return ensure_parallelism(self.required("weather_responses"))
