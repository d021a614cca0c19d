"""DuckDB reference queries for the grid jobs."""

from punctual.functions.weather import HOME_CLIMATE
from punctual.learning.matrix import FULL_FEATURES
from punctual.plans.datasets_sql import FEATURE_GROUP_PROFILE
from punctual.plans.features_sql import BUILD_ADVANCED_FEATURES
from punctual.plans.shared_sql import (
    VALID_TIME_VISITS,
    IS_HUB,
    MAPPABLE_STOPS,
    SEASON,
    STOP_DISTANCES,
)

MID_MONTH_DATES = f"""
    WITH days AS (SELECT service_date, count(*) AS visits FROM ({VALID_TIME_VISITS}) GROUP BY ALL),
    main_year AS (SELECT year(service_date) FROM days GROUP BY ALL ORDER BY sum(visits) DESC, 1 LIMIT 1)
    SELECT month, monthname(service_date) AS month_name, {SEASON} AS season, service_date, days_off, visits
    FROM (
        SELECT *, month(service_date)::INTEGER AS month,
               abs(service_date - make_date((FROM main_year), month(service_date), 15))::INTEGER AS days_off
        FROM days)
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY days_off, service_date) = 1
"""

CLIMATE_GRID = f"""
    SELECT month, stop_id, hour, service_date, printf('%02d:00:00', hour) AS arrival_time,
           ({list(HOME_CLIMATE.temp_f)}[month] + {list(HOME_CLIMATE.hourly_offset_f)}[hour + 1])::DOUBLE AS temp,
           {list(HOME_CLIMATE.precip)}[month]::DOUBLE AS precip,
           {list(HOME_CLIMATE.wind_speed)}[month]::DOUBLE AS wind_speed,
           coalesce(distance_from_loop, 0) AS distance_from_loop, {IS_HUB} AS is_transfer_hub
    FROM (
        SELECT *, month(service_date)::INTEGER AS month, unnest(range(24))::INTEGER AS hour
        FROM (
            SELECT stop_id, unnest((SELECT list(service_date) FROM ({MID_MONTH_DATES}))) AS service_date
            FROM (SELECT DISTINCT stop_id FROM ({VALID_TIME_VISITS})))
    ) LEFT JOIN ({STOP_DISTANCES}) USING (stop_id)
"""

_RUN_AND_FLAG_FEATURES = (
    "upstream_delay",
    "segment_length",
    "rush_hour",
    "late_night",
    "weekend_evening",
    "cold_rush_hour",
    "rain_rush_hour",
    "extreme_weather",
    "stop_sequence_norm",
    "is_first_stop",
    "is_last_stop",
    "stop_hour_avg_delay",
    "route_avg_delay",
)
_MEANS = ", ".join(
    f"avg({name}) AS {name}"
    for name in (
        "delayed",
        "stop_sequence",
        "temp",
        "precip",
        "wind_speed",
        "day_of_week",
        "month",
        "is_weekend",
        *_RUN_AND_FLAG_FEATURES,
    )
)
_FIRST_NON_NULL_STRINGS = ", ".join(
    f"first({name} ORDER BY trip_id, stop_sequence, visit_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("route_id", "route_name", "conditions")
)

DAILY_STOP_HOUR_MEANS = f"""
    SELECT service_date, stop_id, hour, count(*) AS visits, {_MEANS}, {_FIRST_NON_NULL_STRINGS}
    FROM ({BUILD_ADVANCED_FEATURES}) GROUP BY service_date, stop_id, hour
"""


def _coalesce_cell_and_day(*columns: str) -> str:
    return ", ".join(
        f"coalesce(cells.{name}, days.{name}) AS {name}" for name in columns
    )


SCORING_GRID = f"""
    WITH features AS MATERIALIZED ({BUILD_ADVANCED_FEATURES}),
    cells AS (SELECT service_date, stop_id, hour, {_MEANS} FROM features GROUP BY service_date, stop_id, hour),
    days AS (SELECT service_date, {_MEANS} FROM features GROUP BY service_date)
    SELECT grid.month, stop_id, hour, service_date, is_transfer_hub, {_coalesce_cell_and_day("stop_sequence")}, grid.temp,
           coalesce(cells.precip, grid.precip) AS precip, coalesce(cells.wind_speed, grid.wind_speed) AS wind_speed,
           {_coalesce_cell_and_day("day_of_week", "is_weekend")}, distance_from_loop, {_coalesce_cell_and_day(*_RUN_AND_FLAG_FEATURES)}
    FROM ({CLIMATE_GRID}) grid LEFT JOIN cells USING (service_date, stop_id, hour) LEFT JOIN days USING (service_date)
"""

SCORING_GRID_DRIFT = f"""
    WITH cells AS (
        FROM (SELECT month AS grid_month, COLUMNS({list(FULL_FEATURES)})::DOUBLE FROM ({SCORING_GRID}))
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FULL_FEATURES)}))
    )
    SELECT grid_month AS month, feature, min_value AS train_min, mean_value AS train_mean, max_value AS train_max,
           count(*) AS cells, count(*) - count(value) AS null_cells,
           min(value) AS grid_min, avg(value) AS grid_mean, max(value) AS grid_max,
           count(*) FILTER (value < min_value - 0.001) AS cells_below,
           count(*) FILTER (value > max_value + 0.001) AS cells_above,
           (cells_below + cells_above) / count(*) AS outside_share
    FROM cells JOIN ({FEATURE_GROUP_PROFILE}) USING (feature)
    GROUP BY grid_month, feature, min_value, mean_value, max_value
"""

GRID_COMPLETENESS = f"""
    SELECT month, service_date, count(DISTINCT stop_id) AS stop_count, 24 * stop_count AS expected_rows,
           count(*) AS grid_rows, grid_rows = expected_rows AS is_complete,
           count(seen) AS observed_rows, count(stop_lat) AS publishable_rows
    FROM ({CLIMATE_GRID})
    LEFT JOIN (SELECT DISTINCT service_date, stop_id, hour, true AS seen FROM ({VALID_TIME_VISITS}))
        USING (service_date, stop_id, hour)
    LEFT JOIN ({MAPPABLE_STOPS}) USING (stop_id)
    GROUP BY month, service_date
"""
