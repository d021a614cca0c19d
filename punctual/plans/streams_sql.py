"""DuckDB reference queries for the live tables after the full visit log has been processed."""

from punctual.plans.features_sql import VISIT_STATES
from punctual.plans.shared_sql import IS_HUB, LABELLED_VISITS, SERVICE_HOUR
from punctual.plans.weather_sql import ENRICH_WEATHER_CITYWIDE

STREAM_ENRICH_VISITS = f"""
    SELECT visit_id, service_date, stop_id, route_id, {IS_HUB} AS is_transfer_hub, hour, delayed, weather_source,
           temp, precip, wind_speed, conditions
    FROM ({ENRICH_WEATHER_CITYWIDE}) LEFT JOIN trips USING (trip_id)
"""

STREAM_ROUTE_HOUR_DELAYS = f"""
    SELECT route_id, service_date + to_hours({SERVICE_HOUR}) AS hour_start, count(*) AS visits,
           sum(delayed)::BIGINT AS delayed_visits, avg(delayed) AS delay_rate, max(delay_minutes) AS max_delay
    FROM ({LABELLED_VISITS}) JOIN trips USING (trip_id) GROUP BY ALL
"""

STREAM_RUN_STATE = f"""
    SELECT trip_id, service_date, count(*) AS visits, count(*) FILTER (delayed = 1) AS delayed_visits,
           coalesce(sum(delay_minutes), 0)::BIGINT AS total_delay, max(stop_sequence) AS last_stop_sequence,
           last(stop_id ORDER BY stop_sequence, visit_id) AS last_stop_id,
           last(least(10, greatest(0, state_tenths + step)) ORDER BY stop_sequence, visit_id) / 10 AS upstream_factor
    FROM ({VISIT_STATES}) GROUP BY trip_id, service_date
"""

STREAM_UPSERT_LATEST_VISITS = """
    SELECT trip_id, service_date, stop_sequence, stop_id, visit_id, arrival_time, delay_minutes, logged_at,
           count(*) OVER same_call AS versions
    FROM stop_visits WINDOW same_call AS (PARTITION BY trip_id, service_date, stop_sequence, stop_id)
    QUALIFY row_number() OVER (same_call ORDER BY logged_at DESC, visit_id DESC) = 1
"""
