"""DuckDB reference queries for the incremental jobs. Each one rebuilds its table from scratch."""

from punctual.plans.shared_sql import LABELLED_VISITS, RUN_PARTITION, UPSTREAM_DELAY
from punctual.plans.weather_sql import INGEST_WEATHER_RESPONSES

BACKFILL_WEATHER_ARCHIVE = f"""
    SELECT obs_time, temp_c, precip, wind_speed, conditions, 'archive' AS source, NULL::BIGINT AS response_id
    FROM weather_hours
    UNION ALL
    SELECT obs_time, temp_c, precip, wind_speed, conditions, 'response', response_id
    FROM ({INGEST_WEATHER_RESPONSES}) ANTI JOIN weather_hours USING (obs_time) WHERE city = 'metro'
"""

REFRESH_STOP_HOUR_HISTORY = f"""
    SELECT stop_id, hour, count(*) AS visits, sum(delayed)::BIGINT AS delayed_visits,
           avg(delayed) AS stop_hour_avg_delay, max(service_date) AS last_service_date,
           count(*) FILTER (logged_at >= (SELECT date_trunc('month', max(service_date)) FROM stop_visits)) AS new_visits
    FROM ({LABELLED_VISITS}) GROUP BY stop_id, hour
"""

REFRESH_LATE_SERVICE_DATES = f"""
    SELECT visit_id, trip_id, service_date, {UPSTREAM_DELAY} AS upstream_delay,
           (stop_sequence = max(stop_sequence) OVER ({RUN_PARTITION}))::INTEGER AS is_last_stop,
           bool_or(logged_at::DATE - service_date > 2) OVER (PARTITION BY service_date) AS rewritten
    FROM stop_visits
"""
