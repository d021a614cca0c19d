"""DuckDB reference queries for the exact (non-approximate) reports."""

from punctual.plans.features_sql import VISIT_STATES
from punctual.plans.network_sql import STOP_SPATIAL_ATTRIBUTES
from punctual.plans.shared_sql import (
    RUN_WINDOW,
    EXTREME_WEATHER,
    IS_HUB,
    LABELLED_VISITS,
    LATE_NIGHT,
    RUSH_HOUR,
    SEASON,
    UPSTREAM_DELAY,
    with_vincenty_distance,
)
from punctual.plans.weather_sql import ENRICH_WEATHER_CITYWIDE

_DELAY_METRICS = "count(*) AS visits, avg(delayed) AS delay_rate, avg(delay_minutes) AS mean_delay_minutes"

DELAY_RATE_BY_HOUR = f"""
    SELECT hour, count(*) AS visits, sum(delayed)::BIGINT AS delayed_visits, avg(delayed) AS delay_rate
    FROM ({LABELLED_VISITS}) GROUP BY hour
"""

BUSIEST_STOPS = f"""
    SELECT stop_id, row_number() OVER (ORDER BY visits DESC, stop_id)::INTEGER AS rank,
           coalesce(stop_name, 'Unknown') AS stop_name, visits, visits / sum(visits) OVER () AS visit_share, delay_rate
    FROM (SELECT stop_id, {_DELAY_METRICS} FROM ({LABELLED_VISITS}) GROUP BY stop_id) LEFT JOIN stops USING (stop_id)
    QUALIFY rank <= 50
"""

STOP_HOUR_DELAY_PROFILE = f"""
    SELECT stop_id, hour, coalesce(stop_name, 'Unknown') AS stop_name, is_transfer_hub, {_DELAY_METRICS},
           avg(upstream_delay) AS mean_upstream_delay
    FROM (SELECT *, {IS_HUB} AS is_transfer_hub, {UPSTREAM_DELAY} AS upstream_delay FROM ({LABELLED_VISITS}))
    LEFT JOIN stops USING (stop_id) GROUP BY ALL
"""

ROUTE_SEASON_SCORECARD = f"""
    SELECT route_id, coalesce(direction_id, -1) AS direction, {SEASON} AS season, route_short_name AS route_name,
           route_type, count(*) AS visits, count(DISTINCT (trip_id, service_date)) AS runs, avg(delayed) AS delay_rate,
           avg(delayed) FILTER ({RUSH_HOUR}) AS rush_rate, avg(delayed) FILTER ({LATE_NIGHT}) AS late_night_rate,
           avg(delayed) FILTER (isodow(service_date) >= 6) AS weekend_rate
    FROM ({LABELLED_VISITS}) JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id) GROUP BY ALL
"""

WEATHER_DELAY_IMPACT = f"""
    SELECT conditions, extreme_weather, rush_hour, {_DELAY_METRICS}, avg(delayed) / nullif(min(usual_rate), 0) AS lift
    FROM (
        SELECT coalesce(conditions, 'Unknown') AS conditions, {EXTREME_WEATHER}::INTEGER AS extreme_weather,
               ({RUSH_HOUR})::INTEGER AS rush_hour, delayed, delay_minutes,
               avg(delayed) OVER (PARTITION BY {RUSH_HOUR}) AS usual_rate
        FROM ({ENRICH_WEATHER_CITYWIDE}) WHERE delayed IS NOT NULL AND weather_source = 'exact'
    ) GROUP BY ALL
"""

DELAY_PROPAGATION_PROFILE = f"""
    WITH states AS MATERIALIZED (
        SELECT route_id, state_tenths, {_DELAY_METRICS}
        FROM ({VISIT_STATES}) JOIN trips USING (trip_id) WHERE delayed IS NOT NULL GROUP BY ALL
    )
    SELECT states.*, states.delay_rate / nullif(calm.delay_rate, 0) AS lift
    FROM states LEFT JOIN states calm ON calm.route_id = states.route_id AND calm.state_tenths = 0
"""

_SEGMENTS = f"""
    SELECT from_stop_id, to_stop_id, count(*) AS traversals, avg(to_delay::BIGINT - from_delay) AS mean_gain,
           count(*) FILTER (from_delay <= 5 AND to_delay > 5) AS onsets,
           count(*) FILTER (from_delay > 5 AND to_delay <= 5) AS recoveries,
           origin.stop_lat AS from_lat, origin.stop_lon AS from_lon,
           target.stop_lat AS to_lat, target.stop_lon AS to_lon
    FROM (
        SELECT lag(stop_id) OVER ({RUN_WINDOW}) AS from_stop_id, stop_id AS to_stop_id,
               lag(delay_minutes) OVER ({RUN_WINDOW}) AS from_delay, delay_minutes AS to_delay
        FROM stop_visits)
    LEFT JOIN stops origin ON origin.stop_id = from_stop_id LEFT JOIN stops target ON target.stop_id = to_stop_id
    WHERE from_stop_id <> to_stop_id AND from_delay IS NOT NULL AND to_delay IS NOT NULL GROUP BY ALL
"""

SEGMENT_DELAY_GAIN = f"""
    SELECT from_stop_id, to_stop_id, traversals, mean_gain, onsets, recoveries, km AS segment_km
    FROM ({with_vincenty_distance(_SEGMENTS, "from_lat", "from_lon", "to_lat", "to_lon")})
"""

DISTANCE_RING_DELAYS = f"""
    SELECT (floor(distance_from_loop / 5) * 5)::INTEGER AS ring_km, is_transfer_hub,
           count(DISTINCT stop_id) AS stop_count, count(*) AS visits, avg(delayed) AS delay_rate
    FROM ({LABELLED_VISITS}) JOIN ({STOP_SPATIAL_ATTRIBUTES}) USING (stop_id)
    WHERE distance_from_loop IS NOT NULL GROUP BY ALL
"""
