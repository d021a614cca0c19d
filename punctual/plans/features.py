"""Jobs that build the label and feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.numbers import total
from punctual.learning.matrix import FULL_FEATURES, SPATIAL_FEATURES
from punctual.operators.features import (
    CONDITION_FLAGS,
    summarise_features,
    with_condition_flags,
    with_service_features,
    with_spatial_features,
)
from punctual.operators.history import with_prior_delay_history
from punctual.operators.joins import join_summary
from punctual.operators.network import with_route, with_stop_attributes, with_trip
from punctual.operators.runs import RUN_KEYS, find_runs, with_labels, with_run_progress
from punctual.operators.visits import (
    filter_before_midnight,
    filter_valid_time_visits,
    filter_labelled_visits,
)
from punctual.operators.weather import with_city_weather, with_nearest_weather
from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace

LABELLED = "labeled_stop_times"
FEATURES = "labeled_with_spatial"

_VISIT = ("visit_id", "trip_id", "service_date")
_BASIC_TABLE = (
    *_VISIT,
    "stop_id",
    "stop_sequence",
    "hour",
    "delayed",
    "temp",
    "precip",
    "wind_speed",
    "conditions",
    "stop_lat",
    "stop_lon",
    "route_id",
    "route_type",
    *SPATIAL_FEATURES,
)
_FULL_TABLE = (
    *_VISIT,
    "stop_id",
    "stop_name",
    "route_id",
    "route_name",
    "direction",
    "conditions",
    "delayed",
    *FULL_FEATURES,
)


def build_basic_features(
    data: InputTables, stop_ids: Sequence[int] | None = None
) -> DataFrame:
    """Build a lazy plan that adds the nearest weather observation and spatial features to visits before midnight.

    If ``stop_ids`` is given, return only visits at those stops and shuffle only the runs that serve them.
    """
    visits = filter_before_midnight(filter_valid_time_visits(data.visits))
    runs, stop_filter = find_runs(visits), F.lit(True)
    if stop_ids is not None:
        stop_filter = F.col("stop_id").isin(list(stop_ids))
        visits = join_summary(
            visits,
            visits.filter(stop_filter).select(*RUN_KEYS).distinct(),
            list(RUN_KEYS),
            "left_semi",
        )
    spatial_features = with_run_progress(
        with_stop_attributes(visits, data.stops.drop("stop_name"), data.transfers), runs
    )
    return with_nearest_weather(
        spatial_features.filter(stop_filter), data.weather, dates=data.visits
    )


def build_full_features(data: InputTables, prior_history: bool = False) -> DataFrame:
    """Build a lazy plan that adds citywide weather and all ``FULL_FEATURES`` to visits."""
    service_features = with_service_features(
        filter_valid_time_visits(data.visits),
        data.stops,
        data.transfers,
        data.trips,
        prior_history,
    )
    return with_condition_flags(with_city_weather(service_features, data.weather))


def build_features_without_rates(data: InputTables) -> DataFrame:
    """Like ``build_full_features``, but omit the two delay rates, for models that supply their own."""
    spatial_features = with_spatial_features(
        filter_valid_time_visits(data.visits), data.stops, data.transfers
    )
    return with_condition_flags(
        with_city_weather(with_trip(spatial_features, data.trips), data.weather)
    )


def add_remaining_features(
    data: InputTables, visits_with_rates: DataFrame
) -> DataFrame:
    """Add the remaining features needed to match ``build_full_features``.

    ``visits_with_rates`` must contain every visit with a valid arrival time, with its route and both delay rates.
    """
    spatial_features = with_spatial_features(
        visits_with_rates,
        data.stops,
        data.transfers,
        runs=find_runs(filter_valid_time_visits(data.visits)),
    )
    return with_condition_flags(with_city_weather(spatial_features, data.weather))


def store_labels(workspace: Workspace, visits: DataFrame) -> DataFrame:
    """Overwrite ``labeled_stop_times`` with all visit columns and their labels."""
    labels = with_labels(visits).drop("state_tenths")
    return workspace.replace(LABELLED, labels, figures={"delay_rate": F.avg("delayed")})


def store_basic_features(workspace: Workspace, features: DataFrame) -> DataFrame:
    """Overwrite ``labeled_with_spatial`` with the basic feature table."""
    return workspace.replace(
        FEATURES, features.select(*_BASIC_TABLE), figures=_spatial_metrics()
    )


def store_full_features(workspace: Workspace, features: DataFrame) -> DataFrame:
    """Overwrite ``labeled_with_spatial`` with the full feature table."""
    metrics = {
        **_spatial_metrics(),
        **{f"{name}_visits": total(name) for name in CONDITION_FLAGS},
    }
    stored_features = workspace.replace(
        FEATURES, features.select(*_FULL_TABLE), figures=metrics
    )
    route_stops = stored_features.select("route_id", "stop_id").distinct()
    coverage = route_stops.agg(
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct("stop_id").alias("stops"),
    )
    workspace.report(f"{FEATURES}_coverage", coverage.first().asDict())
    return stored_features


def _spatial_metrics() -> dict[str, Column]:
    means = {
        f"mean_{name}": F.avg(name)
        for name in ("distance_from_loop", "segment_length", "upstream_delay")
    }
    return {"hub_visits": total("is_transfer_hub"), **means}


def label_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each visit as delayed or on time, and add the delay state accumulated earlier in its run."""
    return store_labels(
        Workspace(spark, out_dir), InputTables(spark, data_dir).visit_log
    ).select(
        *_VISIT,
        "stop_sequence",
        "scheduled_minute",
        "hour",
        "delay_minutes",
        "delayed",
        "upstream_factor",
    )


def build_spatial_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the basic feature table: position, hub flag, route type, upstream delay and segment length."""
    data = InputTables(spark, data_dir)
    features = with_route(
        with_trip(build_basic_features(data), data.trips), data.routes
    )
    return store_basic_features(Workspace(spark, out_dir), features)


def build_advanced_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the full feature table: spatial, route, time, weather, position and history features."""
    data = InputTables(spark, data_dir)
    return store_full_features(
        Workspace(spark, out_dir), with_route(build_full_features(data), data.routes)
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the full feature table in one row of counts, ranges and means, as a sanity check."""
    return summarise_features(build_full_features(InputTables(spark, data_dir))).select(
        "records",
        "unique_routes",
        "unique_stops",
        "first_date",
        "last_date",
        "min_temp",
        "max_temp",
        "mean_distance",
        "mean_segment_length",
        "mean_upstream_delay",
        "hub_visits",
        "rush_hour_visits",
        "rush_hour_share",
        "weekend_evening_visits",
        "late_night_visits",
        "cold_rush_hour_visits",
        "rain_rush_hour_visits",
        "extreme_weather_visits",
    )


def run_progress_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upstream delay, segment length and position within each run, including visits with invalid times."""
    data = InputTables(spark, data_dir)
    visits_with_stops = data.visits.join(data.stops, "stop_id", "left")
    return with_run_progress(visits_with_stops, find_runs(data.visits)).select(
        *_VISIT,
        "stop_sequence",
        "upstream_delay",
        "segment_length",
        "stop_sequence_norm",
        "is_first_stop",
        "is_last_stop",
    )


def prior_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stop-hour and route delay rates from earlier days only, to avoid target leakage."""
    data = InputTables(spark, data_dir)
    visits = filter_labelled_visits(data.visits)
    return with_prior_delay_history(
        with_trip(visits, data.trips), visits, data.trips
    ).select(
        "visit_id",
        "service_date",
        "stop_id",
        "hour",
        "route_id",
        "stop_hour_visits",
        "stop_hour_avg_delay",
        "route_visits",
        "route_avg_delay",
    )
