"""DuckDB reference queries for the label and feature jobs."""

from punctual.plans.shared_sql import (
    RUN_WINDOW,
    EXTREME_WEATHER,
    IS_HUB,
    LABELLED_VISITS,
    LATE_NIGHT,
    RUN_PARTITION,
    RUSH_HOUR,
    STOP_DISTANCES,
    UPSTREAM_DELAY,
    with_vincenty_distance,
)
from punctual.plans.weather_sql import ENRICH_WEATHER_CITYWIDE, ENRICH_WEATHER_NEAREST

# Each visit with its incoming delay state, computed by reducing over the preceding rows of its run in order.
VISIT_STATES = f"""
    SELECT *, list_reduce(
        [0] || coalesce(list(step) OVER ({RUN_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []),
        lambda state, move: least(10, greatest(0, state + move))) AS state_tenths
    FROM (
        SELECT visit_id, trip_id, service_date, stop_id, stop_sequence,
               parts[1]::INTEGER * 60 + parts[2]::INTEGER AS scheduled_minute, parts[1]::INTEGER % 24 AS hour,
               if(parts IS NULL, 0, logged_delay) AS delay_minutes,
               if(parts IS NULL, NULL, (logged_delay > 5)::INTEGER) AS delayed,
               CASE delayed WHEN 1 THEN 3 WHEN 0 THEN -1 ELSE 0 END AS step
        FROM (
            SELECT * RENAME (delay_minutes AS logged_delay),
                   if(regexp_full_match(trim(arrival_time, ' '), '[0-9]{{1,4}}(:[0-9]{{1,4}}){{2}}'),
                      string_split(trim(arrival_time, ' '), ':'), NULL) AS parts
            FROM stop_visits))
"""

LABEL_VISITS = f"""
    SELECT visit_id, trip_id, service_date, stop_sequence, scheduled_minute, hour, delay_minutes, delayed,
           state_tenths / 10 AS upstream_factor
    FROM ({VISIT_STATES})
"""


def _with_progress(source: str) -> str:
    windowed_query = f"""
        SELECT *, {IS_HUB} AS is_transfer_hub, {UPSTREAM_DELAY} AS upstream_delay,
               lag(stop_lat) OVER ({RUN_WINDOW}) AS from_lat, lag(stop_lon) OVER ({RUN_WINDOW}) AS from_lon,
               min(stop_sequence::BIGINT) OVER ({RUN_PARTITION}) AS first_sequence,
               max(stop_sequence::BIGINT) OVER ({RUN_PARTITION}) AS last_sequence
        FROM ({source}) LEFT JOIN ({STOP_DISTANCES}) USING (stop_id)
    """
    return f"""
        SELECT *, coalesce(km, 0) AS segment_length,
               (stop_sequence - first_sequence) / (last_sequence - first_sequence + 1) AS stop_sequence_norm,
               (stop_sequence = first_sequence)::INTEGER AS is_first_stop,
               (stop_sequence = last_sequence)::INTEGER AS is_last_stop
        FROM ({with_vincenty_distance(windowed_query, "from_lat", "from_lon", "stop_lat", "stop_lon")})
    """


RUN_PROGRESS_FEATURES = f"""
    SELECT visit_id, trip_id, service_date, stop_sequence, upstream_delay, segment_length, stop_sequence_norm,
           is_first_stop, is_last_stop
    FROM ({_with_progress("FROM stop_visits")})
"""

BUILD_SPATIAL_FEATURES = f"""
    SELECT visit_id, trip_id, service_date, stop_id, stop_sequence, hour, delayed, temp, precip, wind_speed, conditions,
           stop_lat, stop_lon, route_id, route_type, distance_from_loop, is_transfer_hub, upstream_delay, segment_length
    FROM ({_with_progress(ENRICH_WEATHER_NEAREST)}) LEFT JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id)
"""

BUILD_ADVANCED_FEATURES = f"""
    SELECT visit_id, trip_id, service_date, stop_id, stop_name, route_id, route_short_name AS route_name,
           direction_id AS direction, conditions, delayed, stop_sequence, hour, temp, precip, wind_speed,
           day_of_week, month, is_weekend, distance_from_loop, is_transfer_hub, upstream_delay, segment_length,
           ({RUSH_HOUR})::INTEGER AS rush_hour,
           ({LATE_NIGHT})::INTEGER AS late_night,
           (is_weekend = 1 AND hour >= 18)::INTEGER AS weekend_evening,
           coalesce({RUSH_HOUR} AND temp < 32, false)::INTEGER AS cold_rush_hour,
           coalesce({RUSH_HOUR} AND precip > 0, false)::INTEGER AS rain_rush_hour,
           {EXTREME_WEATHER}::INTEGER AS extreme_weather,
           stop_sequence_norm, is_first_stop, is_last_stop,
           avg(delayed) OVER (PARTITION BY stop_id, hour) AS stop_hour_avg_delay,
           if(route_id IS NULL, NULL, avg(delayed) OVER (PARTITION BY route_id)) AS route_avg_delay
    FROM ({_with_progress(ENRICH_WEATHER_CITYWIDE)}) LEFT JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id)
"""

FEATURE_SUMMARY = f"""
    SELECT count(*) AS records, count(DISTINCT route_id) AS unique_routes, count(DISTINCT stop_id) AS unique_stops,
           min(service_date) AS first_date, max(service_date) AS last_date,
           min(temp) AS min_temp, max(temp) AS max_temp,
           avg(distance_from_loop) AS mean_distance, avg(segment_length) AS mean_segment_length,
           avg(upstream_delay) AS mean_upstream_delay,
           count(*) FILTER (is_transfer_hub = 1) AS hub_visits,
           count(*) FILTER (rush_hour = 1) AS rush_hour_visits, avg(rush_hour) AS rush_hour_share,
           count(*) FILTER (weekend_evening = 1) AS weekend_evening_visits,
           count(*) FILTER (late_night = 1) AS late_night_visits,
           count(*) FILTER (cold_rush_hour = 1) AS cold_rush_hour_visits,
           count(*) FILTER (rain_rush_hour = 1) AS rain_rush_hour_visits,
           count(*) FILTER (extreme_weather = 1) AS extreme_weather_visits
    FROM ({BUILD_ADVANCED_FEATURES})
"""

PRIOR_DELAY_HISTORY = f"""
    SELECT visit_id, service_date, stop_id, hour, route_id,
           count(*) OVER at_stop AS stop_hour_visits, avg(delayed) OVER at_stop AS stop_hour_avg_delay,
           count(route_id) OVER on_route AS route_visits,
           if(route_id IS NULL, NULL, avg(delayed) OVER on_route) AS route_avg_delay
    FROM ({LABELLED_VISITS}) LEFT JOIN trips USING (trip_id)
    WINDOW at_stop AS (PARTITION BY stop_id, hour ORDER BY service_date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           on_route AS (PARTITION BY route_id ORDER BY service_date
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
