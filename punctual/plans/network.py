"""Jobs that analyse the transit network of stops, trips and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.numbers import total
from punctual.operators.graph import find_connected_stops, compute_hops_to_hubs
from punctual.operators.joins import join_summary
from punctual.operators.network import (
    get_hub_ids,
    rail_routes,
    rail_trips,
    with_centre_distance,
    with_hub_flag,
)
from punctual.operators.sampling import sample_by_key
from punctual.operators.visits import count_delays, filter_labelled_visits
from punctual.sources.tables import InputTables


def stop_spatial_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from the city centre and the transfer hub flag for each stop in the stops table."""
    data = InputTables(spark, data_dir)
    stops = with_hub_flag(with_centre_distance(data.stops), data.transfers)
    return stops.select("stop_id", "stop_name", "distance_from_loop", "is_transfer_hub")


def rail_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled trips, stop times, distinct stops and transfer hubs of each rail route."""
    data = InputTables(spark, data_dir)
    trips = rail_trips(data.trips, data.routes)
    trip_counts = trips.groupBy("route_id").agg(F.count("*").alias("trip_count"))
    route_stops = (
        data.stop_times.join(trips, "trip_id").groupBy("route_id", "stop_id").count()
    )
    stop_counts = (
        with_hub_flag(route_stops, data.transfers)
        .groupBy("route_id")
        .agg(
            F.sum("count").alias("call_count"),
            F.count("*").alias("stop_count"),
            F.sum("is_transfer_hub").alias("hub_count"),
        )
    )
    summary = (
        rail_routes(data.routes)
        .join(trip_counts, "route_id", "left")
        .join(stop_counts, "route_id", "left")
    )
    return summary.fillna(0, ["trip_count", "call_count", "stop_count", "hub_count"])


def sample_whole_trips(
    spark: SparkSession, data_dir: str, share: float = 0.1
) -> DataFrame:
    """Sample stop times by ``trip_id``, keeping trips complete so that within-trip features stay valid."""
    return sample_by_key(InputTables(spark, data_dir).stop_times, "trip_id", share)


def transfer_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops into connected components of the transfer graph, each with its size and delay rate."""
    data = InputTables(spark, data_dir)
    members = (
        get_hub_ids(data.transfers)
        .join(find_connected_stops(data.transfers), "stop_id", "left")
        .withColumn("complex_id", F.coalesce("complex_id", "stop_id"))
    )
    complex_stats = (
        members.join(
            count_delays(filter_labelled_visits(data.visits), "stop_id"),
            "stop_id",
            "left",
        )
        .groupBy("complex_id")
        .agg(
            F.count("*").alias("complex_size"),
            total("visits").alias("complex_visits"),
            F.try_divide(F.sum("delayed_visits"), F.sum("visits")).alias(
                "complex_delay_rate"
            ),
        )
    )
    return join_summary(members, complex_stats, "complex_id").select(
        "stop_id", *complex_stats.columns
    )


def stops_to_nearest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled stop's nearest hub and the number of hops to reach it along scheduled trips."""
    data = InputTables(spark, data_dir)
    nearest_hubs = compute_hops_to_hubs(data.stop_times, get_hub_ids(data.transfers))
    scheduled_stops = data.stop_times.select("stop_id").distinct()
    return scheduled_stops.join(nearest_hubs, "stop_id", "left").select(
        "stop_id", F.col("hops").cast("int"), "hub_stop_id"
    )
