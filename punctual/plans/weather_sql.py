"""DuckDB reference queries for the weather jobs."""

from punctual.plans.shared_sql import (
    CALENDAR_FIELDS,
    VALID_TIME_VISITS,
    SERVICE_HOUR,
    VALID_ARRIVAL_TIME,
)

_DOCUMENTS = """
    SELECT DISTINCT response_id, city, requested_hour, fetched_at, status_code,
           if(status_code = 200 AND json_valid(body), body, NULL) AS document
    FROM weather_responses
"""

_READING_VALUES = """
    (reading ->> 'precip')::DOUBLE AS precip, (reading ->> 'windspeed')::DOUBLE AS wind_speed,
    reading ->> 'conditions' AS conditions, reading ->> 'icon' AS icon
"""

INGEST_WEATHER_RESPONSES = f"""
    WITH days AS (
        SELECT city, fetched_at, response_id, unnest(list) AS day, generate_subscripts(list, 1) AS day_no
        FROM (SELECT *, json_extract(document, '$.days[*]') AS list FROM ({_DOCUMENTS}))
    ),
    hours AS (
        SELECT * EXCLUDE (list), unnest(list) AS reading, generate_subscripts(list, 1) AS hour_no
        FROM (SELECT * EXCLUDE (day), day ->> 'datetime' AS date, json_extract(day, '$.hours[*]') AS list FROM days)
    ),
    timed AS (
        SELECT *, date || ' ' || (reading ->> 'datetime') AS stamp, try_strptime(stamp, '%Y-%m-%d %H:%M:%S') AS obs_time
        FROM hours
    )
    SELECT city, obs_time, response_id, (reading ->> 'temp')::DOUBLE AS temp_c, temp_c * 9 / 5 + 32 AS temp_f,
           {_READING_VALUES}
    FROM timed WHERE strftime(obs_time, '%Y-%m-%d %H:%M:%S') = stamp
    QUALIFY row_number() OVER (PARTITION BY city, obs_time ORDER BY fetched_at, response_id, day_no, hour_no) = 1
"""

WEATHER_FIRST_HOUR = f"""
    SELECT response_id, city,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
                WHEN json_type(reading) = 'OBJECT' THEN 'ok' ELSE 'no_data' END AS outcome,
           reading ->> 'datetime' AS hour_text,
           coalesce(hour_text = strftime(requested_hour, '%H:00:00'), false) AS is_requested_hour,
           (reading ->> 'temp')::DOUBLE AS temp, if(temp < 50, temp * 9 / 5 + 32, temp) AS temp_guarded,
           {_READING_VALUES}
    FROM (SELECT *, json_extract(document, '$.days[0].hours[0]') AS reading FROM ({_DOCUMENTS}))
"""

CLIMATE_NORMALS_BY_CITY = f"""
    WITH readings AS MATERIALIZED (
        SELECT *, month(obs_time)::INTEGER AS month, hour(obs_time)::INTEGER AS hour FROM ({INGEST_WEATHER_RESPONSES})
    )
    SELECT * FROM (SELECT city, month, hour, count(*) AS readings, avg(temp_f) AS hour_temp FROM readings GROUP BY ALL)
    JOIN (
        SELECT city, month, avg(temp_f) AS month_temp, avg(precip) AS month_precip, avg(wind_speed) AS month_wind_speed
        FROM readings GROUP BY ALL
    ) USING (city, month)
"""


def _with_nearest_time(source: str) -> str:
    return f"""
        SELECT v.*, CASE WHEN later.obs_time - v.visit_time < v.visit_time - earlier.obs_time THEN later.obs_time
                         ELSE coalesce(earlier.obs_time, later.obs_time) END AS obs_time
        FROM ({source}) v
        ASOF LEFT JOIN weather_hours earlier ON v.visit_time >= earlier.obs_time
        ASOF LEFT JOIN weather_hours later ON v.visit_time <= later.obs_time
    """


ENRICH_WEATHER_NEAREST = f"""
    SELECT visit_id, trip_id, service_date, stop_id, stop_sequence, delay_minutes, delayed, hour, visit_time,
           obs_time, temp_c AS temp, precip, wind_speed, conditions
    FROM ({_with_nearest_time(f"{VALID_TIME_VISITS} AND {SERVICE_HOUR} < 24")}) JOIN weather_hours USING (obs_time)
"""

_READINGS = "SELECT obs_time, struct_pack(temp_c, precip, wind_speed, conditions) AS reading FROM weather_hours"
_DEFAULT_READING = (
    "{'temp_c': 10e0, 'precip': 0e0, 'wind_speed': 10e0, 'conditions': 'Clear'}"
)

ENRICH_WEATHER_CITYWIDE = f"""
    SELECT visit_id, trip_id, service_date, stop_id, stop_sequence, delay_minutes, delayed, hour, visit_time,
           weather_source, chosen.temp_c * 9 / 5 + 32 AS temp, unnest(chosen), {CALENDAR_FIELDS}
    FROM (
        SELECT v.*, coalesce(own.reading, early.reading, {_DEFAULT_READING}) AS chosen,
               CASE WHEN own.obs_time IS NOT NULL THEN 'exact'
                    WHEN early.obs_time IS NOT NULL THEN 'first_day' ELSE 'default' END AS weather_source
        FROM (SELECT *, (SELECT min(obs_time)::DATE FROM weather_hours) AS first_day FROM ({VALID_TIME_VISITS})) v
        LEFT JOIN ({_READINGS}) own ON own.obs_time = v.visit_time
        LEFT JOIN ({_READINGS}) early ON early.obs_time = v.first_day + to_hours(v.hour)
    )
"""

_NUMBERED_SCHEDULE = f"""
    SELECT *, {SERVICE_HOUR} % 24 AS hour FROM (
        SELECT *, row_number() OVER (ORDER BY trip_id, stop_sequence, arrival_time NULLS FIRST, stop_id) - 1 AS row_pos
        FROM stop_times
    ) WHERE {VALID_ARRIVAL_TIME}
"""

_OVER_YEAR = f"""
    SELECT *, (row_pos % 365)::INTEGER AS day_offset, DATE '2025-01-01' + day_offset + to_hours(hour) AS visit_time
    FROM ({_NUMBERED_SCHEDULE} AND {SERVICE_HOUR} < 24)
"""

SCHEDULE_WEATHER_OVER_YEAR = f"""
    SELECT row_pos, trip_id, stop_sequence, stop_id, hour, day_offset, visit_time,
           (row_pos % 7)::INTEGER AS position_weekday, temp_c AS temp, precip, wind_speed, conditions
    FROM ({_with_nearest_time(_OVER_YEAR)}) JOIN weather_hours USING (obs_time)
"""

SCHEDULE_WEATHER_SAMPLED_DATES = f"""
    SELECT row_pos, trip_id, stop_sequence, stop_id, hour, service_date AS date,
           chosen.temp_c * 9 / 5 + 32 AS temp, unnest(chosen), {CALENDAR_FIELDS}
    FROM (
        SELECT *, coalesce(reading, {_DEFAULT_READING}) AS chosen
        FROM (SELECT *, DATE '2025-01-01' + (12 * (row_pos % 30))::INTEGER AS service_date FROM ({_NUMBERED_SCHEDULE}))
        LEFT JOIN ({_READINGS}) ON obs_time = service_date + to_hours(hour)
    )
"""

_NEEDED_HOURS = (
    f"SELECT visit_time, count(*) AS visits FROM ({VALID_TIME_VISITS}) GROUP BY ALL"
)

WEATHER_COVERAGE_GAPS = f"""
    SELECT visit_time, visits, obs_time AS nearest_obs_time,
           abs(epoch(obs_time) - epoch(visit_time)) / 3600 AS gap_hours
    FROM ({_with_nearest_time(_NEEDED_HOURS)}) WHERE visit_time NOT IN (SELECT obs_time FROM weather_hours)
"""
