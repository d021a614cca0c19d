"""DuckDB reference query for the stored run summaries."""

from punctual.plans.features_sql import RUN_PROGRESS_FEATURES
from punctual.plans.shared_sql import RUN_WINDOW

SUMMARISE_STORED_RUNS = f"""
    SELECT trip_id, service_date, route_id, direction_id, count(*) AS visits,
           arg_min(stop_id, place) AS first_stop_id, arg_max(stop_id, place) AS last_stop_id,
           sum(segment_length) AS run_km, max(upstream_delay) AS peak_upstream_delay,
           avg(delay_minutes) FILTER (is_first_stop = 1) AS start_delay,
           avg(delay_minutes) FILTER (is_last_stop = 1) AS end_delay,
           arg_min(stop_id, place) FILTER (delay_minutes > 5) AS onset_stop_id,
           arg_min(stop_sequence_norm, place) FILTER (delay_minutes > 5) AS onset_position,
           arg_min(km_so_far, place) FILTER (delay_minutes > 5) AS onset_km
    FROM (
        SELECT *, row_number() OVER ({RUN_WINDOW}) AS place, sum(segment_length) OVER ({RUN_WINDOW}) AS km_so_far
        FROM ({RUN_PROGRESS_FEATURES}) JOIN (SELECT visit_id, stop_id, delay_minutes FROM stop_visits) USING (visit_id)
    ) LEFT JOIN trips USING (trip_id)
    GROUP BY ALL
"""
