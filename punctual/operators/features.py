"""The two feature tables.

Only ``with_condition_flags`` needs the weather. Everything else can come before or after it is attached,
and coming before keeps the weather columns out of the shuffle by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.clock import is_evening, is_late_night, is_rush_hour
from punctual.functions.delay import risk_band, risk_percent
from punctual.functions.numbers import to_indicator, total
from punctual.functions.weather import is_extreme, is_freezing, is_wet
from punctual.operators.history import with_delay_history, with_prior_delay_history
from punctual.operators.network import CITY_CENTRE, with_stop_attributes, with_trip
from punctual.operators.ordered import SkewAwareGroups
from punctual.operators.runs import find_runs, with_run_progress

CONDITION_FLAGS = (
    "rush_hour",
    "late_night",
    "weekend_evening",
    "cold_rush_hour",
    "rain_rush_hour",
    "extreme_weather",
)


def with_spatial_features(
    visits: DataFrame,
    stops: DataFrame,
    transfers: DataFrame,
    centre: tuple[float, float] = CITY_CENTRE,
    runs: SkewAwareGroups | None = None,
) -> DataFrame:
    """Add the stop's attributes and the progress along the run. Only the given rows form the runs.

    For visits that have been through joins, pass the ``runs`` that were found before those.
    """
    return with_run_progress(
        with_stop_attributes(visits, stops, transfers, centre),
        runs or find_runs(visits),
    )


def with_service_features(
    visits: DataFrame,
    stops: DataFrame,
    transfers: DataFrame,
    trips: DataFrame,
    prior_history: bool = False,
    centre: tuple[float, float] = CITY_CENTRE,
) -> DataFrame:
    """``with_spatial_features`` plus route, direction and delay history.

    The history covers all the given visits or, with ``prior_history``, only those of earlier dates.
    """
    # As an aggregate, the names cost no join at all in a plan that does not use them.
    names = stops.groupBy("stop_id").agg(F.max("stop_name").alias("stop_name"))
    places = stops.drop("stop_name")
    if prior_history:
        # Rates by date are too many to broadcast, so the visits are shuffled to them while they are still narrow.
        rated = with_prior_delay_history(with_trip(visits, trips), visits, trips)
        spatial = with_spatial_features(
            rated, places, transfers, centre, find_runs(visits)
        )
        return spatial.join(names, "stop_id", "left")
    spatial = with_spatial_features(visits, places, transfers, centre)
    return with_delay_history(with_trip(spatial, trips), visits, trips, names)


def with_condition_flags(visits: DataFrame) -> DataFrame:
    """Add the 1-or-0 ``CONDITION_FLAGS`` from ``hour``, ``is_weekend``, ``temp`` (°F) and ``precip``."""
    hour = F.col("hour")
    temp = F.col("temp")
    precip = F.col("precip")
    rush = is_rush_hour(hour)
    return visits.withColumns(
        {
            "rush_hour": to_indicator(rush),
            "late_night": to_indicator(is_late_night(hour)),
            "weekend_evening": to_indicator(
                (F.col("is_weekend") == 1) & is_evening(hour)
            ),
            "cold_rush_hour": to_indicator(rush & is_freezing(temp)),
            "rain_rush_hour": to_indicator(rush & is_wet(precip)),
            "extreme_weather": to_indicator(is_extreme(temp, precip)),
        }
    )


def with_rule_risk(visits: DataFrame) -> DataFrame:
    """Add ``risk_percent``, ``risk`` and ``band`` to visits that carry ``hour`` and ``state_tenths``.

    ``precip`` and ``wind_speed`` count as 0 if the columns are absent.
    """
    precip, wind = (
        F.col(name) if name in visits.columns else F.lit(0)
        for name in ("precip", "wind_speed")
    )
    risk = F.col("risk_percent") / 100
    scored = visits.withColumn(
        "risk_percent", risk_percent(F.col("hour"), precip, wind, F.col("state_tenths"))
    )
    return scored.withColumns({"risk": risk, "band": risk_band(risk)})


def summarise_features(features: DataFrame) -> DataFrame:
    """One row of counts, ranges and means over the full feature table."""
    means = {
        "mean_distance": "distance_from_loop",
        "mean_segment_length": "segment_length",
        "mean_upstream_delay": "upstream_delay",
    }
    flag_counts = {
        "hub_visits": "is_transfer_hub",
        **{f"{name}_visits": name for name in CONDITION_FLAGS},
    }

    # Counting two distinct columns at once triples the rows, so it is done on one row per route and stop.
    per_route_and_stop = features.groupBy("route_id", "stop_id").agg(
        F.count("*").alias("records"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        *[F.sum(name).alias(name) for name in (*means.values(), *flag_counts.values())],
        *[F.count(name).alias(f"{name}_count") for name in means.values()],
    )
    return per_route_and_stop.agg(
        total("records").alias("records"),
        F.count_distinct("route_id").alias("unique_routes"),
        F.count_distinct("stop_id").alias("unique_stops"),
        *[F.min(name).alias(name) for name in ("first_date", "min_temp")],
        *[F.max(name).alias(name) for name in ("last_date", "max_temp")],
        *[
            F.try_divide(F.sum(name), F.sum(f"{name}_count")).alias(mean)
            for mean, name in means.items()
        ],
        *[total(name).alias(count) for count, name in flag_counts.items()],
    ).withColumn("rush_hour_share", F.try_divide("rush_hour_visits", "records"))
