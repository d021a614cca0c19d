"""DuckDB reference queries for the dataset jobs with deterministic results."""

from punctual.learning.matrix import FULL_FEATURES
from punctual.plans.features_sql import BUILD_ADVANCED_FEATURES
from punctual.plans.shared_sql import LABELLED_VISITS
from punctual.plans.weather_sql import ENRICH_WEATHER_CITYWIDE, ENRICH_WEATHER_NEAREST

TRAINING_MATRIX = f"""
    SELECT visit_id, delayed, {", ".join(f"{name}::DOUBLE AS {name}" for name in FULL_FEATURES)}
    FROM ({BUILD_ADVANCED_FEATURES}) WHERE delayed IS NOT NULL
"""

FEATURE_GROUP_PROFILE = f"""
    SELECT feature,
           list_filter([
               if(regexp_matches(feature, 'distance|segment|transfer|upstream'), 'spatial', NULL),
               if(regexp_matches(feature, 'hour|day|week|month|rush|night'), 'temporal', NULL),
               if(regexp_matches(feature, 'temp|precip|wind|weather|rain|cold'), 'weather', NULL),
               if(regexp_matches(feature, 'route|direction'), 'route', NULL),
               if(regexp_matches(feature, 'cold_rush|rain_rush|weekend_evening|extreme'), 'interaction', NULL)
           ], lambda tag: tag IS NOT NULL) AS tags,
           count(value) AS filled_rows, count(visit_id) - count(value) AS null_rows,
           min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
    FROM (SELECT unnest({list(FULL_FEATURES)}) AS feature)
    LEFT JOIN (
        FROM ({TRAINING_MATRIX}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FULL_FEATURES)}))
    ) USING (feature)
    GROUP BY feature
"""

ONE_HOT_CATEGORIES = f"""
    WITH held AS MATERIALIZED (
        SELECT visit_id, unnest([1, 2, 3]) AS family, unnest([0, 0, direction_id]) AS number,
               unnest(['conditions_' || conditions, 'route_name_' || route_short_name, 'direction_' || direction_id])
                   AS name
        FROM ({ENRICH_WEATHER_CITYWIDE}) LEFT JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id)
        WHERE delayed IS NOT NULL
    ),
    indicators AS (
        SELECT name, (row_number() OVER (ORDER BY family, number, name) - 1)::INTEGER AS position FROM (
            FROM (SELECT DISTINCT family, number, name FROM held WHERE name IS NOT NULL)
            QUALIFY row_number() OVER (PARTITION BY family ORDER BY number, name) > 1)
    )
    SELECT visit_id, (SELECT count(*) FROM indicators)::INTEGER AS width,
           coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS positions,
           coalesce(list(name ORDER BY position) FILTER (position IS NOT NULL), []) AS names
    FROM held LEFT JOIN indicators USING (name) GROUP BY visit_id
"""

TOP_STOP_MATRIX = f"""
    WITH starting AS MATERIALIZED (FROM ({ENRICH_WEATHER_NEAREST}) WHERE delayed IS NOT NULL),
    busiest AS (SELECT stop_id FROM starting GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 50)
    SELECT visit_id, stop_id, delayed, stop_sequence, hour, hour // 4 % 7 AS day_of_week, temp, precip, wind_speed,
           [(listed IS NOT DISTINCT FROM conditions)::INTEGER FOR listed IN all_conditions[2:]] AS condition_flags,
           [(listed = stop_id)::INTEGER FOR listed IN all_stops[2:]] AS stop_flags
    FROM (
        SELECT *, (SELECT list_sort(list_distinct(list(conditions))) FROM starting) AS all_conditions,
               (SELECT list(stop_id ORDER BY stop_id) FROM busiest) AS all_stops
        FROM starting SEMI JOIN busiest USING (stop_id))
"""

CLASS_BALANCE = f"""
    SELECT delayed, visits, visits / sum(visits) OVER () AS share,
           sum(visits) OVER () / (2 * visits) AS balanced_weight,
           max(visits) OVER () - visits AS rows_to_parity
    FROM (SELECT delayed, count(*) AS visits FROM ({LABELLED_VISITS}) GROUP BY delayed)
"""
