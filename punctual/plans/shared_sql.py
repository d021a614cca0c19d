"""DuckDB SQL fragments that several jobs' statements share."""

VALID_ARRIVAL_TIME = "regexp_full_match(arrival_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')"
SERVICE_HOUR = "TRY_CAST(left(arrival_time, 2) AS INTEGER)"
RUSH_HOUR = "hour IN (7, 8, 9, 16, 17, 18)"
LATE_NIGHT = "hour NOT BETWEEN 6 AND 21"
EXTREME_WEATHER = "coalesce(temp < 20 OR temp > 90 OR precip > 5, false)"

RUN_PARTITION = "PARTITION BY trip_id, service_date"
RUN_WINDOW = f"{RUN_PARTITION} ORDER BY stop_sequence, visit_id"
UPSTREAM_DELAY = f"coalesce(sum(delay_minutes) OVER ({RUN_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT"

SEASON = "['Winter', 'Spring', 'Summer', 'Fall'][month(service_date) % 12 // 3 + 1]"
CALENDAR_FIELDS = """
    (isodow(service_date) - 1)::INTEGER AS day_of_week, month(service_date)::INTEGER AS month,
    (isodow(service_date) >= 6)::INTEGER AS is_weekend
"""

VALID_TIME_VISITS = f"""
    SELECT *, {SERVICE_HOUR} % 24 AS hour, (delay_minutes > 5)::INTEGER AS delayed,
           service_date + to_hours({SERVICE_HOUR} % 24) AS visit_time
    FROM stop_visits WHERE {VALID_ARRIVAL_TIME}
"""
LABELLED_VISITS = f"SELECT * FROM ({VALID_TIME_VISITS}) WHERE delayed IS NOT NULL"

HUBS = """
    SELECT from_stop_id AS stop_id FROM transfers WHERE from_stop_id IS NOT NULL
    UNION SELECT to_stop_id FROM transfers WHERE to_stop_id IS NOT NULL
"""
IS_HUB = f"(stop_id IN ({HUBS}))::INTEGER"

MAPPABLE_STOPS = """
    SELECT stop_id, coalesce(stop_name, 'Unknown') AS stop_name, stop_lon, stop_lat
    FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
"""

_FLATTENING = "(1 / 298.257223563)"
_VINCENTY_ITERATIONS = 6


def with_vincenty_distance(
    source: str, lat1: str, lon1: str, lat2: str, lon2: str
) -> str:
    """A query's rows with ``km``, by Vincenty's iteration.

    That is a different method from the jobs' own, and unlike it fails for nearly opposite points.
    """
    query = f"""
        SELECT *, atan((1 - {_FLATTENING}) * tan(radians({lat1}))) AS u1,
               atan((1 - {_FLATTENING}) * tan(radians({lat2}))) AS u2,
               radians({lon2} - ({lon1})) AS dlon, {{'lam': radians({lon2} - ({lon1}))}} AS v
        FROM ({source})
    """
    for _ in range(_VINCENTY_ITERATIONS):
        query = f"""
            SELECT * EXCLUDE (v, s, sig, sa, ca2, cm, c), {{
                'lam': dlon + (1 - c) * {_FLATTENING} * sa * (sig + c * s * (cm + c * cos(sig) * (2 * cm * cm - 1))),
                'sig': sig, 'cm': cm, 'k': ca2 * (1 / (1 - {_FLATTENING}) ^ 2 - 1)}} AS v
            FROM (
                SELECT *,
                    sqrt((cos(u2) * sin(v.lam)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(v.lam)) ^ 2) AS s,
                    atan2(s, sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(v.lam)) AS sig,
                    if(s = 0, 0, cos(u1) * cos(u2) * sin(v.lam) / s) AS sa,
                    1 - sa ^ 2 AS ca2,
                    if(ca2 = 0, 0, cos(sig) - 2 * sin(u1) * sin(u2) / ca2) AS cm,
                    {_FLATTENING} / 16 * ca2 * (4 + {_FLATTENING} * (4 - 3 * ca2)) AS c
                FROM ({query}))
        """
    return f"""
        SELECT * EXCLUDE (u1, u2, dlon, v, b),
            6378.137 * (1 - {_FLATTENING}) * (1 + v.k / 16384 * (4096 + v.k * (v.k * (320 - 175 * v.k) - 768)))
            * (v.sig - b * sin(v.sig) * (v.cm + b / 4 * (cos(v.sig) * (2 * v.cm ^ 2 - 1)
               - b / 6 * v.cm * (4 * sin(v.sig) ^ 2 - 3) * (4 * v.cm ^ 2 - 3)))) AS km
        FROM (SELECT *, v.k / 1024 * (256 + v.k * (v.k * (74 - 47 * v.k) - 128)) AS b FROM ({query}))
    """


STOP_DISTANCES = f"""
    SELECT * RENAME (km AS distance_from_loop)
    FROM ({with_vincenty_distance("SELECT * FROM stops", "41.8781", "-87.6298", "stop_lat", "stop_lon")})
"""
