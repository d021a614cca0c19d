"""DuckDB reference queries for the expected counts at each flow stage."""

from punctual.plans.features_sql import LABEL_VISITS
from punctual.plans.shared_sql import VALID_TIME_VISITS, MAPPABLE_STOPS
from punctual.plans.weather_sql import ENRICH_WEATHER_NEAREST

RUN_BASIC_END_TO_END = f"""
    WITH weathered AS MATERIALIZED ({ENRICH_WEATHER_NEAREST}),
    busiest AS (SELECT stop_id FROM weathered GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 50),
    points AS (
        SELECT DISTINCT stop_id, hour
        FROM weathered JOIN busiest USING (stop_id) JOIN ({MAPPABLE_STOPS}) USING (stop_id)
    )
    SELECT 1 AS stage_no, 'load' AS stage, count(*) AS row_count, count(DISTINCT stop_id) AS stop_count FROM stop_times
    UNION ALL SELECT 2, 'label', count(*), count(DISTINCT stop_id) FROM stop_visits
    UNION ALL SELECT 3, 'weather', count(*), count(DISTINCT stop_id) FROM weathered
    UNION ALL SELECT 4, 'features', count(*), count(DISTINCT stop_id) FROM weathered
    UNION ALL SELECT 5, 'train', count(*), count(DISTINCT stop_id) FROM weathered WHERE delayed IS NOT NULL
    UNION ALL SELECT 6, 'publish', count(*), count(DISTINCT stop_id) FROM points
"""

_VISIT_COUNTS = """
    count(*) AS row_count, count(DISTINCT visit_id) AS distinct_visits, count(*) FILTER (delayed = 1) AS delayed_visits
"""

RESUME_FEATURE_BUILD = f"""
    SELECT 1 AS stage_no, 'label' AS stage, true AS reused, {_VISIT_COUNTS} FROM ({LABEL_VISITS})
    UNION ALL SELECT 2, 'weather', true, {_VISIT_COUNTS} FROM ({VALID_TIME_VISITS})
    UNION ALL SELECT 3, 'features', false, {_VISIT_COUNTS} FROM ({VALID_TIME_VISITS})
"""
