"""Delay reports by location and time. Visits are aggregated before being joined to the network tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.functions.clock import is_late_night, is_rush_hour
from punctual.functions.dates import is_weekend, season
from punctual.functions.delay import delayed_label
from punctual.functions.display import fill_unknown
from punctual.operators.features import with_condition_flags
from punctual.operators.geodesic import with_distance_km
from punctual.operators.network import (
    with_centre_distance,
    with_hub_flag,
    with_route,
    with_stop_name,
    with_trip,
)
from punctual.operators.runs import RUN_KEYS, traversals, with_labels, with_run_position
from punctual.operators.visits import count_delays, delay_rate, filter_labelled_visits
from punctual.operators.weather import with_city_weather
from punctual.sources.files import materialize
from punctual.sources.tables import InputTables

# Distinct-count sketches keep 2^14 hashes: exact up to that many values, within about 1% beyond.
SKETCH_BITS = 14
# Percentile sketches have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def _delay_metrics() -> list[Column]:
    return [
        F.count("*").alias("visits"),
        F.avg("delayed").alias("delay_rate"),
        F.avg("delay_minutes").alias("mean_delay_minutes"),
    ]


def delay_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate by hour of day. Service after midnight wraps around to the early hours."""
    return count_delays(
        filter_labelled_visits(InputTables(spark, data_dir).visits), "hour"
    ).withColumn("delay_rate", delay_rate())


def busiest_stops(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Rank the top ``count`` stops by labelled visits, with their share of all visits and their delay rates."""
    data = InputTables(spark, data_dir)
    stop_counts = materialize(
        count_delays(filter_labelled_visits(data.visits), "stop_id")
    )
    sort_order = F.desc("visits"), F.asc("stop_id")
    top_stops = stop_counts.orderBy(*sort_order).limit(count)
    ranked_stops = top_stops.withColumn(
        "rank", F.row_number().over(Window.orderBy(*sort_order))
    )
    visit_share = F.col("visits") / stop_counts.agg(F.sum("visits")).scalar()
    return with_stop_name(ranked_stops, data.stops).select(
        "stop_id",
        "rank",
        "stop_name",
        "visits",
        visit_share.alias("visit_share"),
        delay_rate().alias("delay_rate"),
    )


def stop_hour_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by stop and hour, with the mean upstream delay and the transfer hub flag."""
    data = InputTables(spark, data_dir)
    stop_hour_stats = (
        with_run_position(filter_labelled_visits(data.visits))
        .groupBy("stop_id", "hour")
        .agg(*_delay_metrics(), F.avg("upstream_delay").alias("mean_upstream_delay"))
    )
    enriched_df = with_hub_flag(
        with_stop_name(stop_hour_stats, data.stops), data.transfers
    )
    return enriched_df.select(
        "stop_id", "hour", "stop_name", "is_transfer_hub", *stop_hour_stats.columns[2:]
    )


def route_season_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall, rush-hour, late-night and weekend delay rates by route, direction and season."""
    data = InputTables(spark, data_dir)
    date, hour = F.col("service_date"), F.col("hour")
    period_filters = {
        "delay_rate": F.lit(True),
        "rush_rate": is_rush_hour(hour),
        "late_night_rate": is_late_night(hour),
        "weekend_rate": is_weekend(date),
    }
    labels = {
        rate: F.when(in_period, F.col("delayed"))
        for rate, in_period in period_filters.items()
    }
    run_counts = (
        filter_labelled_visits(data.visits)
        .groupBy(*RUN_KEYS)
        .agg(
            *[F.count(label).alias(f"{rate}_visits") for rate, label in labels.items()],
            *[F.sum(label).alias(f"{rate}_delayed") for rate, label in labels.items()],
        )
    )
    route_season_stats = (
        with_trip(run_counts, data.trips, "inner")
        .fillna({"direction": -1})
        .groupBy("route_id", "direction", season(F.month(date)).alias("season"))
        .agg(
            F.sum("delay_rate_visits").alias("visits"),
            F.count("*").alias("runs"),
            *[
                F.try_divide(F.sum(f"{rate}_delayed"), F.sum(f"{rate}_visits")).alias(
                    rate
                )
                for rate in period_filters
            ],
        )
    )
    return with_route(route_season_stats, data.routes).select(
        "route_id",
        "direction",
        "season",
        "route_name",
        "route_type",
        "visits",
        "runs",
        *period_filters,
    )


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by conditions, extreme weather and rush hour, for visits with an exact-hour weather match.

    ``lift`` is the delay rate relative to that of all such visits with the same ``rush_hour`` flag.
    """
    data = InputTables(spark, data_dir)
    visits_with_weather = with_city_weather(
        filter_labelled_visits(data.visits), data.weather, first_day_fallback=False
    )
    weather_stats = (
        with_condition_flags(
            visits_with_weather.filter(F.col("weather_source") == "exact")
        )
        .groupBy(
            fill_unknown("conditions").alias("conditions"),
            "extreme_weather",
            "rush_hour",
        )
        .agg(*_delay_metrics(), F.sum("delayed").alias("delayed_visits"))
    )
    rush_hour_window = Window.partitionBy("rush_hour")
    baseline_rate = F.sum("delayed_visits").over(rush_hour_window) / F.sum(
        "visits"
    ).over(rush_hour_window)
    return weather_stats.withColumn(
        "lift", F.try_divide("delay_rate", baseline_rate)
    ).drop("delayed_visits")


def delay_propagation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate by route and prior delay state. ``lift`` is relative to state 0 on the same route."""
    data = InputTables(spark, data_dir)
    visits_with_route = with_trip(
        with_labels(data.visits).filter(F.isnotnull("delayed")), data.trips, "inner"
    )
    state_stats = visits_with_route.groupBy("route_id", "state_tenths").agg(
        *_delay_metrics()
    )
    baseline_rate = F.max(F.when(F.col("state_tenths") == 0, F.col("delay_rate"))).over(
        Window.partitionBy("route_id")
    )
    return state_stats.withColumn("lift", F.try_divide("delay_rate", baseline_rate))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean change in delay, onset and recovery counts, and length of each stop-to-stop segment."""
    data = InputTables(spark, data_dir)
    was_delayed = delayed_label(F.col("from_delay"))
    is_delayed = delayed_label(F.col("to_delay"))
    segments = (
        traversals(data.visits)
        .groupBy("from_stop_id", "to_stop_id")
        .agg(
            F.count("*").alias("traversals"),
            F.avg(F.col("to_delay").cast("bigint") - F.col("from_delay")).alias(
                "mean_gain"
            ),
            F.count_if(is_delayed > was_delayed).alias("onsets"),
            F.count_if(is_delayed < was_delayed).alias("recoveries"),
        )
    )
    segments_with_coords = segments
    endpoint_coords = []
    for prefix in ("from", "to"):
        stops = data.stops.select(
            *[
                F.col(name).alias(f"{prefix}_{name}")
                for name in ("stop_id", "stop_lat", "stop_lon")
            ]
        )
        segments_with_coords = segments_with_coords.join(
            stops, f"{prefix}_stop_id", "left"
        )
        endpoint_coords.append(
            (F.col(f"{prefix}_stop_lat"), F.col(f"{prefix}_stop_lon"))
        )
    return with_distance_km(
        segments_with_coords, "segment_km", *endpoint_coords
    ).select(*segments.columns, "segment_km")


def distance_ring_delays(
    spark: SparkSession, data_dir: str, ring_width_km: int = 5
) -> DataFrame:
    """Compute the delay rate by distance band from the city centre, separately for hubs and other stops."""
    data = InputTables(spark, data_dir)
    stops = with_hub_flag(
        with_centre_distance(data.stops.dropna(subset=["stop_lat", "stop_lon"])),
        data.transfers,
    )
    ring_km = (
        F.floor(F.col("distance_from_loop") / ring_width_km) * ring_width_km
    ).cast("int")
    return (
        count_delays(filter_labelled_visits(data.visits), "stop_id")
        .join(stops, "stop_id")
        .groupBy(ring_km.alias("ring_km"), "is_transfer_hub")
        .agg(
            F.count("*").alias("stop_count"),
            F.sum("visits").alias("visits"),
            (F.sum("delayed_visits") / F.sum("visits")).alias("delay_rate"),
        )
    )


def approx_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stops, trips and runs per route and month.

    Bounded-size Theta sketches are shuffled instead of the IDs. The estimates are unaffected by
    duplicates or row order.
    """
    data = InputTables(spark, data_dir)
    distinct_keys = {
        "approx_stops": F.col("stop_id"),
        "approx_trips": F.col("trip_id"),
        "approx_runs": F.xxhash64(*RUN_KEYS),
    }
    return (
        with_trip(data.visits, data.trips, "inner")
        .groupBy("route_id", F.trunc("service_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("visits"),
            *[
                F.theta_sketch_estimate(F.theta_sketch_agg(key, SKETCH_BITS)).alias(
                    name
                )
                for name, key in distinct_keys.items()
            ],
        )
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles and maximum delay per route and hour, using one mergeable sketch per group."""
    data = InputTables(spark, data_dir)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = F.percentile_approx(
        "delay_minutes", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        with_trip(filter_labelled_visits(data.visits), data.trips, "inner")
        .groupBy("route_id", "hour")
        .agg(
            F.count("*").alias("visits"),
            F.max("delay_minutes").alias("max_delay"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
