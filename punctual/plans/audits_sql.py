"""DuckDB reference queries for the audit jobs."""

from punctual.plans.shared_sql import SERVICE_HOUR, VALID_ARRIVAL_TIME

VISIT_REFERENCE_GAPS = """
    SELECT problem, key_value, count(*) AS visits, min(service_date) AS first_date, max(service_date) AS last_date
    FROM (
        SELECT 'unknown_stop' AS problem, stop_id::VARCHAR AS key_value, service_date
        FROM stop_visits ANTI JOIN stops USING (stop_id)
        UNION ALL
        SELECT 'stop_without_position', stop_id::VARCHAR, service_date
        FROM stop_visits JOIN stops USING (stop_id) WHERE stop_lat IS NULL OR stop_lon IS NULL
        UNION ALL
        SELECT 'unknown_trip', trip_id::VARCHAR, service_date FROM stop_visits ANTI JOIN trips USING (trip_id)
        UNION ALL
        SELECT 'unknown_route', route_id, service_date
        FROM stop_visits JOIN trips USING (trip_id) ANTI JOIN routes USING (route_id)
    ) GROUP BY ALL
"""

VISIT_FILTER_AUDIT = f"""
    SELECT service_date, count(*) AS visits,
           count(*) FILTER (arrival_time IS NULL) AS null_clock,
           count(*) FILTER (NOT {VALID_ARRIVAL_TIME}) AS malformed_clock,
           count(*) FILTER ({VALID_ARRIVAL_TIME} AND delay_minutes IS NULL) AS unlabelled,
           count(delay_minutes) FILTER ({VALID_ARRIVAL_TIME}) AS trainable,
           count(*) FILTER ({VALID_ARRIVAL_TIME} AND {SERVICE_HOUR} >= 24) AS past_midnight,
           trainable / visits AS trainable_share
    FROM stop_visits GROUP BY service_date
"""
