"""DuckDB reference queries for the jobs that process scheduled stop times."""

from punctual.plans.feeds_sql import CHECKED_LINES
from punctual.plans.shared_sql import (
    CALENDAR_FIELDS,
    EXTREME_WEATHER,
    LATE_NIGHT,
    RUSH_HOUR,
    SERVICE_HOUR,
    VALID_ARRIVAL_TIME,
    with_vincenty_distance,
)


def _first_line_per_key(table: str, key: str, columns: str) -> str:
    return f"""
        SELECT feed_id, {key}, {columns} FROM accepted WHERE file_name = '{table}.txt'
        QUALIFY line_no = min(line_no) OVER (PARTITION BY feed_id, {key})
    """


_STOPS = _first_line_per_key("stops", "stop_id", "stop_name, stop_lat, stop_lon")
_TRIPS = _first_line_per_key("trips", "trip_id", "route_id, direction_id AS direction")
_ROUTES = _first_line_per_key(
    "routes", "route_id", "cell['route_short_name'] AS route_name, route_type"
)

BUILD_FEED_FEATURES = f"""
    WITH {CHECKED_LINES},
    numbered AS (
        SELECT feed_id, line_no, trip_id, stop_id, stop_sequence, arrival_time,
               row_number() OVER (PARTITION BY feed_id ORDER BY trip_id, stop_sequence, line_no) - 1 AS row_pos
        FROM accepted WHERE file_name = 'stop_times.txt'
    ),
    calls AS (
        SELECT *, {SERVICE_HOUR} % 24 AS hour, DATE '2025-01-01' + (12 * (row_pos % 30))::INTEGER AS service_date
        FROM numbered WHERE {VALID_ARRIVAL_TIME}
    ),
    placed AS (
        SELECT * RENAME (km AS distance_from_loop)
        FROM ({with_vincenty_distance(_STOPS, "41.8781", "-87.6298", "stop_lat", "stop_lon")})
    ),
    hubs AS (
        SELECT DISTINCT feed_id, unnest([cell['from_stop_id'], cell['to_stop_id']]) AS stop_id, 1 AS hub
        FROM accepted WHERE file_name = 'transfers.txt'
    ),
    joined AS MATERIALIZED (
        SELECT * REPLACE (if(obs_time IS NULL, 0, precip) AS precip, if(obs_time IS NULL, 10, wind_speed) AS wind_speed,
                          if(obs_time IS NULL, 'Clear', conditions) AS conditions),
               if(obs_time IS NULL, 10, temp_c) * 9 / 5 + 32 AS temp,
               lag(stop_lat) OVER along AS from_lat, lag(stop_lon) OVER along AS from_lon,
               min(stop_sequence::BIGINT) OVER trip AS first_sequence,
               max(stop_sequence::BIGINT) OVER trip AS last_sequence
        FROM calls
        LEFT JOIN placed USING (feed_id, stop_id)
        LEFT JOIN hubs USING (feed_id, stop_id)
        LEFT JOIN ({_TRIPS}) USING (feed_id, trip_id)
        LEFT JOIN ({_ROUTES}) USING (feed_id, route_id)
        LEFT JOIN weather_hours ON obs_time = service_date + to_hours(hour)
        WINDOW trip AS (PARTITION BY feed_id, trip_id), along AS (PARTITION BY feed_id, trip_id ORDER BY row_pos)
    )
    SELECT feed_id, row_pos, line_no, trip_id, stop_id, stop_sequence, hour, service_date AS date,
           temp, precip, wind_speed, conditions, {CALENDAR_FIELDS},
           stop_name, stop_lat, stop_lon, route_id, route_name, route_type, direction, distance_from_loop,
           coalesce(hub, 0) AS is_transfer_hub, coalesce(km, 0) AS segment_length,
           ({RUSH_HOUR})::INTEGER AS rush_hour,
           ({LATE_NIGHT})::INTEGER AS late_night,
           (is_weekend = 1 AND hour >= 18)::INTEGER AS weekend_evening,
           coalesce({RUSH_HOUR} AND temp < 32, false)::INTEGER AS cold_rush_hour,
           coalesce({RUSH_HOUR} AND precip > 0, false)::INTEGER AS rain_rush_hour,
           {EXTREME_WEATHER}::INTEGER AS extreme_weather,
           (stop_sequence - first_sequence) / (last_sequence - first_sequence + 1) AS stop_sequence_norm,
           (stop_sequence = first_sequence)::INTEGER AS is_first_stop,
           (stop_sequence = last_sequence)::INTEGER AS is_last_stop
    FROM ({with_vincenty_distance("FROM joined", "from_lat", "from_lon", "stop_lat", "stop_lon")})
"""
