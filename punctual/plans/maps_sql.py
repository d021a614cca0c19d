"""DuckDB reference queries for the map jobs, excluding model-predicted probabilities."""

from punctual.plans.features_sql import BUILD_SPATIAL_FEATURES
from punctual.plans.grid_sql import SCORING_GRID
from punctual.plans.risk_sql import RISK_SCORED_VISITS
from punctual.plans.shared_sql import LABELLED_VISITS, MAPPABLE_STOPS, SEASON

STOP_HOUR_POINTS = f"""
    WITH features AS MATERIALIZED ({BUILD_SPATIAL_FEATURES}),
    busiest AS (SELECT stop_id FROM features GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 50),
    cells AS (
        SELECT stop_id, hour, distance_from_loop, is_transfer_hub,
               avg(temp) AS temp, avg(precip) AS precip, avg(wind_speed) AS wind_speed,
               coalesce(first(conditions ORDER BY alike DESC, conditions), 'Unknown') AS conditions,
               first(service_date ORDER BY trip_id, service_date) AS service_date
        FROM (SELECT *, count(conditions) OVER (PARTITION BY stop_id, hour, conditions) AS alike FROM features)
        SEMI JOIN busiest USING (stop_id) GROUP BY stop_id, hour, distance_from_loop, is_transfer_hub
    )
    SELECT stop_id, hour, stop_name, stop_lon, stop_lat, temp, precip, wind_speed, conditions, distance_from_loop,
           is_transfer_hub = 1 AS is_transfer_hub, service_date AS date, {SEASON} AS season
    FROM cells JOIN ({MAPPABLE_STOPS}) USING (stop_id)
"""

MONTHLY_POINTS = f"""
    SELECT month, stop_id, hour, monthname(service_date) AS date, {SEASON} AS season, stop_name, stop_lon, stop_lat,
           temp, precip, wind_speed, distance_from_loop, is_transfer_hub = 1 AS is_transfer_hub
    FROM ({SCORING_GRID}) JOIN ({MAPPABLE_STOPS}) USING (stop_id)
"""

_MONTHLY_CELLS = f"""
    SELECT month(service_date)::INTEGER AS month, monthname(service_date) AS date, stop_id, hour,
           stop_name, stop_lon, stop_lat, count(*) AS visits, sum(delayed)::BIGINT AS delayed_visits
    FROM ({LABELLED_VISITS}) JOIN ({MAPPABLE_STOPS}) USING (stop_id) GROUP BY ALL
"""

MAP_LAYER_FEED = f"""
    SELECT month, stop_id, hour, date, stop_lon, stop_lat, hundredths / 100 AS delay_probability,
           strftime(DATE '2000-01-01' + to_hours(hour), '%-I:00 %p') AS hour_label,
           ['Low', 'Medium', 'High', 'Very High'][least(hundredths // 20, 3) + 1] AS band,
           4 + 8 * delay_probability AS radius, hundredths || '.0%' AS percent_text
    FROM (SELECT *, (200 * delayed_visits + visits) // (2 * visits) AS hundredths FROM ({_MONTHLY_CELLS}))
    WHERE hour IN (0, 3, 6, 8, 12, 15, 17, 20, 23)
"""

MONTHLY_DELAY_HOTSPOTS = f"""
    SELECT month, hour,
           row_number() OVER (PARTITION BY month, hour ORDER BY delayed_visits DESC, visits, stop_id)::INTEGER AS rank,
           stop_id, stop_name, stop_lon, stop_lat, visits, delayed_visits, delayed_visits / visits AS delay_rate
    FROM ({_MONTHLY_CELLS}) WHERE delayed_visits > 0 QUALIFY rank <= 10
"""

# Risk map points, excluding the serialised JSON because its whitespace and number formatting may vary.
STOP_HOUR_RISK_POINTS = f"""
    SELECT stop_id, hour, stop_name, stop_lon, stop_lat, count(*) AS visits,
           (20 * sum(hundredths) + count(*)) // (2 * count(*)) / 1000 AS delay_probability,
           coalesce(first(conditions ORDER BY alike DESC, conditions), 'Unknown') AS conditions
    FROM (
        SELECT *, count(conditions) OVER (PARTITION BY stop_id, hour, conditions) AS alike FROM ({RISK_SCORED_VISITS}))
    JOIN ({MAPPABLE_STOPS}) USING (stop_id)
    GROUP BY stop_id, hour, stop_name, stop_lon, stop_lat
"""
