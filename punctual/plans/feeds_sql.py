"""DuckDB reference queries for the feed jobs."""

_CALL_COLUMNS = """
    trip_id, stop_id, stop_sequence, arrival_time, departure_time, stop_headsign, pickup_type, shape_dist_traveled
"""

# Unpivot to one row per line and known column, validate the values, then aggregate back to one row per line.
CHECKED_LINES = r"""
    layout(file_name, names) AS (VALUES
        ('stops.txt', ['stop_id', 'stop_name', 'stop_lat', 'stop_lon']),
        ('routes.txt', ['route_id', 'route_short_name', 'route_type']),
        ('trips.txt', ['trip_id', 'route_id', 'direction_id']),
        ('stop_times.txt', ['trip_id', 'stop_id', 'stop_sequence', 'arrival_time', 'departure_time',
                            'stop_headsign', 'pickup_type', 'shape_dist_traveled']),
        ('transfers.txt', ['from_stop_id', 'to_stop_id'])
    ),
    cleaned AS (
        SELECT feed_id, file_name, line_no,
               regexp_replace(if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line), '\r$', '') AS text
        FROM feed_lines
    ),
    split AS MATERIALIZED (
        SELECT *, list_transform(
            regexp_extract_all(',' || text, ',(?:"(?:[^"]|"")*"|[^,]*)'),
            lambda f: if(starts_with(f, ',"'), replace(f[3:-2], '""', '"'), f[2:])) AS fields
        FROM cleaned
    ),
    cells AS (
        SELECT l.feed_id, l.file_name, l.line_no, len(l.fields) <> len(h.fields) AS miscounted, name,
               nullif(l.fields[list_position(h.fields, name)], '') AS value
        FROM split l
        JOIN split h ON h.feed_id = l.feed_id AND h.file_name = l.file_name AND h.line_no = 1
        JOIN (SELECT file_name, unnest(names) AS name FROM layout) n ON n.file_name = l.file_name
        WHERE l.line_no > 1 AND l.text <> ''
    ),
    checked AS MATERIALIZED (
        SELECT feed_id, file_name, line_no, map(list(name), list(value)) AS cell, CASE
            WHEN bool_or(miscounted) THEN 'wrong_field_count'
            WHEN bool_or(name IN ('stop_sequence', 'pickup_type', 'direction_id', 'route_type') AND value IS NOT NULL
                         AND (NOT regexp_full_match(value, '-?[0-9]+') OR TRY_CAST(value AS INTEGER) IS NULL))
              OR bool_or(name IN ('stop_lat', 'stop_lon', 'shape_dist_traveled')
                         AND NOT regexp_full_match(value, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')) THEN 'bad_number'
            WHEN bool_or(name IN ('stop_id', 'trip_id', 'route_id', 'stop_sequence') AND value IS NULL)
                THEN 'missing_required'
            ELSE 'accepted' END AS outcome
        FROM cells GROUP BY ALL
    ),
    accepted AS MATERIALIZED (
        SELECT feed_id, file_name, line_no, cell, cell['trip_id'] AS trip_id, cell['stop_id'] AS stop_id,
               cell['stop_sequence']::INTEGER AS stop_sequence, cell['arrival_time'] AS arrival_time,
               cell['departure_time'] AS departure_time, cell['stop_headsign'] AS stop_headsign,
               cell['pickup_type']::INTEGER AS pickup_type, cell['shape_dist_traveled']::DOUBLE AS shape_dist_traveled,
               cell['stop_name'] AS stop_name,
               cell['stop_lat']::DOUBLE AS stop_lat, cell['stop_lon']::DOUBLE AS stop_lon,
               cell['route_id'] AS route_id, cell['direction_id']::INTEGER AS direction_id,
               cell['route_type']::INTEGER AS route_type
        FROM checked WHERE outcome = 'accepted'
    )
"""

LOAD_FEED = f"""
    WITH {CHECKED_LINES}
    SELECT * EXCLUDE (line_no, cell, route_type) FROM accepted
    WHERE file_name IN ('stops.txt', 'trips.txt', 'stop_times.txt')
"""

LOAD_FEED_SAMPLE = f"""
    WITH {CHECKED_LINES},
    taken AS (
        SELECT feed_id, file_name, line_no FROM checked WHERE file_name = 'stop_times.txt'
        QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY line_no) <= 50000
    )
    SELECT feed_id, line_no, {_CALL_COLUMNS} FROM accepted JOIN taken USING (feed_id, file_name, line_no)
"""

LOAD_RAIL_FEED = f"""
    WITH {CHECKED_LINES},
    complete AS (
        SELECT feed_id FROM feed_lines
        WHERE line_no = 1 AND file_name IN ('stops.txt', 'routes.txt', 'trips.txt', 'stop_times.txt')
        GROUP BY feed_id HAVING count(*) = 4
    ),
    rail_routes AS (SELECT feed_id, route_id FROM accepted WHERE file_name = 'routes.txt' AND route_type IN (0, 1, 2)),
    rail_trips AS (
        SELECT feed_id, trip_id FROM accepted SEMI JOIN rail_routes USING (feed_id, route_id)
        WHERE file_name = 'trips.txt'
    )
    SELECT feed_id, {_CALL_COLUMNS} FROM accepted SEMI JOIN rail_trips USING (feed_id, trip_id)
    WHERE file_name = 'stop_times.txt' AND feed_id IN (FROM complete)
"""

FEED_FILE_REPORT = f"""
    WITH {CHECKED_LINES}
    SELECT feed_id, file_name, header IS NOT NULL AS present, count(outcome) AS data_lines,
           count(*) FILTER (outcome = 'wrong_field_count') AS wrong_field_count,
           count(*) FILTER (outcome = 'bad_number') AS bad_number,
           count(*) FILTER (outcome = 'missing_required') AS missing_required,
           count(*) FILTER (outcome = 'accepted') AS accepted
    FROM (SELECT feed_id, unnest((SELECT list(file_name) FROM layout)) AS file_name FROM feed_lines GROUP BY feed_id)
    LEFT JOIN (SELECT feed_id, file_name, line AS header FROM feed_lines WHERE line_no = 1) USING (feed_id, file_name)
    LEFT JOIN checked USING (feed_id, file_name)
    GROUP BY ALL
"""

FEED_KEY_VIOLATIONS = f"""
    WITH {CHECKED_LINES},
    listed AS (
        SELECT feed_id, 'stop' AS kind, stop_id AS id FROM accepted WHERE file_name = 'stops.txt'
        UNION ALL SELECT feed_id, 'route', route_id FROM accepted WHERE file_name = 'routes.txt'
        UNION ALL SELECT feed_id, 'trip', trip_id FROM accepted WHERE file_name = 'trips.txt'
    ),
    used AS (
        SELECT feed_id, 'stop' AS kind, stop_id AS id FROM accepted WHERE file_name = 'stop_times.txt'
        UNION ALL SELECT feed_id, 'trip', trip_id FROM accepted WHERE file_name = 'stop_times.txt'
        UNION ALL SELECT feed_id, 'route', route_id FROM accepted WHERE file_name = 'trips.txt'
    ),
    repeated AS (
        SELECT feed_id, trip_id FROM accepted WHERE file_name = 'stop_times.txt'
        QUALIFY count(*) OVER (PARTITION BY feed_id, trip_id, stop_sequence) > 1
    )
    SELECT feed_id, 'duplicate_' || kind AS rule, id AS key_value, count(*) AS line_count
    FROM listed GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT feed_id, 'unknown_' || kind, id, count(*) FROM used ANTI JOIN listed USING (feed_id, kind, id) GROUP BY ALL
    UNION ALL
    SELECT feed_id, 'duplicate_sequence', trip_id, count(*) FROM repeated GROUP BY ALL
"""
