"""Enrich visits with attributes from the stops, trips, routes and transfers tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.display import fill_unknown
from punctual.operators.geodesic import with_distance_km
from punctual.operators.joins import broadcast_if_small, join_summary

# Latitude and longitude of the downtown loop, from which distances are measured.
CITY_CENTRE = (41.8781, -87.6298)

# GTFS route types that run on rails: tram, metro and rail.
RAIL_ROUTE_TYPES = (0, 1, 2)


def _transfer_endpoints(transfers: DataFrame) -> DataFrame:
    return transfers.select(
        F.explode(F.array("from_stop_id", "to_stop_id")).alias("stop_id")
    ).dropna()


def get_hub_ids(transfers: DataFrame) -> DataFrame:
    """Return the distinct ``stop_id`` values at either end of a transfer."""
    return _transfer_endpoints(transfers).distinct()


def with_hub_flag(df: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add ``is_transfer_hub``: 1 if the row's stop appears in any transfer, else 0."""
    hubs = get_hub_ids(transfers).withColumn("is_transfer_hub", F.lit(1))
    return join_summary(df, hubs, "stop_id").fillna({"is_transfer_hub": 0})


def with_centre_distance(
    stops: DataFrame, centre: tuple[float, float] = CITY_CENTRE
) -> DataFrame:
    """Add ``distance_from_loop`` in kilometres; null if a coordinate is missing."""
    start = F.lit(centre[0]), F.lit(centre[1])
    return with_distance_km(
        stops, "distance_from_loop", start, (F.col("stop_lat"), F.col("stop_lon"))
    )


def with_stop_attributes(
    df: DataFrame,
    stops: DataFrame,
    transfers: DataFrame,
    centre: tuple[float, float] = CITY_CENTRE,
) -> DataFrame:
    """Add ``stop_name``, ``stop_lat``, ``stop_lon``, ``distance_from_loop`` and ``is_transfer_hub``.

    Stops and hubs are merged first, since a hub may be missing from ``stops``. This way ``df`` needs only
    one join and the distance is computed once per stop. Drop ``stop_name`` from ``stops`` if it is not
    needed, so that more stops fit within the broadcast limit.
    """
    hubs = _transfer_endpoints(transfers).withColumn("is_transfer_hub", F.lit(1))
    attribute_cols = (
        *{"stop_name"}.intersection(stops.columns),
        "stop_lat",
        "stop_lon",
        "is_transfer_hub",
    )
    stop_attributes = (
        stops.unionByName(hubs, allowMissingColumns=True)
        .groupBy("stop_id")
        .agg(*[F.max(name).alias(name) for name in attribute_cols])
    )
    return join_summary(
        df, broadcast_if_small(with_centre_distance(stop_attributes, centre)), "stop_id"
    ).fillna({"is_transfer_hub": 0})


def filter_mappable_stops(stops: DataFrame) -> DataFrame:
    """Return the stops that have both coordinates, filling null names with ``Unknown``."""
    stops_with_coords = stops.filter(F.isnotnull("stop_lat") & F.isnotnull("stop_lon"))
    return stops_with_coords.select(
        "stop_id", fill_unknown("stop_name").alias("stop_name"), "stop_lon", "stop_lat"
    )


def with_stop_name(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``stop_name``, defaulting to ``Unknown`` for unnamed or unmatched stops."""
    joined = df.join(stops.select("stop_id", "stop_name"), "stop_id", "left")
    return joined.withColumn("stop_name", fill_unknown("stop_name"))


def with_trip(df: DataFrame, trips: DataFrame, how: str = "left") -> DataFrame:
    """Add ``route_id`` and ``direction``. With ``how="inner"``, rows with no matching trip are dropped."""
    trip_attributes = trips.select(
        "trip_id", "route_id", F.col("direction_id").alias("direction")
    )
    return df.join(broadcast_if_small(trip_attributes), "trip_id", how)


def with_route(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``route_name`` and ``route_type``, null for unknown routes."""
    route_attributes = routes.select(
        "route_id", F.col("route_short_name").alias("route_name"), "route_type"
    )
    return df.join(route_attributes, "route_id", "left")


def rail_routes(routes: DataFrame) -> DataFrame:
    """Filter to rail routes. Routes with a null ``route_type`` are excluded."""
    return routes.filter(F.col("route_type").isin(*RAIL_ROUTE_TYPES))


def rail_trips(
    trips: DataFrame, routes: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Filter to trips on rail routes, joining on ``route_id`` and any ``extra_keys``."""
    return trips.join(rail_routes(routes), [*extra_keys, "route_id"], "left_semi")
