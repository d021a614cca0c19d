"""DuckDB reference queries for the network jobs."""

from punctual.plans.shared_sql import HUBS, IS_HUB, LABELLED_VISITS, STOP_DISTANCES

STOP_SPATIAL_ATTRIBUTES = f"""
    SELECT stop_id, stop_name, distance_from_loop, {IS_HUB} AS is_transfer_hub FROM ({STOP_DISTANCES})
"""

RAIL_NETWORK_SUMMARY = f"""
    SELECT route_id, route_short_name, route_type, count(DISTINCT trip_id) AS trip_count, count(stop_id) AS call_count,
           count(DISTINCT stop_id) AS stop_count, count(DISTINCT stop_id) FILTER ({IS_HUB} = 1) AS hub_count
    FROM routes LEFT JOIN trips USING (route_id) LEFT JOIN stop_times USING (trip_id)
    WHERE route_type IN (0, 1, 2) GROUP BY route_id, route_short_name, route_type
"""

TRANSFER_COMPLEXES = f"""
    WITH RECURSIVE links(here, there) AS (
        SELECT from_stop_id, to_stop_id FROM transfers UNION SELECT to_stop_id, from_stop_id FROM transfers
    ),
    reached(stop_id, origin) AS (
        SELECT stop_id, stop_id FROM ({HUBS})
        UNION SELECT there, origin FROM reached JOIN links ON here = stop_id WHERE there > origin
    ),
    members AS (SELECT stop_id, min(origin) AS complex_id FROM reached GROUP BY stop_id),
    rates AS (
        SELECT complex_id, count(delayed) AS complex_visits, avg(delayed) AS complex_delay_rate
        FROM members LEFT JOIN ({LABELLED_VISITS}) USING (stop_id) GROUP BY complex_id
    )
    SELECT stop_id, complex_id, count(*) OVER (PARTITION BY complex_id) AS complex_size,
           complex_visits, complex_delay_rate
    FROM members JOIN rates USING (complex_id)
"""

# Multi-source breadth-first search from the hubs, following trip edges in reverse to unvisited stops.
STOPS_TO_NEAREST_HUB = f"""
    WITH RECURSIVE calls AS (
        SELECT DISTINCT trip_id, stop_id, dense_rank() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS place
        FROM stop_times
    ),
    moves AS MATERIALIZED (
        SELECT DISTINCT a.stop_id AS here, b.stop_id AS there
        FROM calls a JOIN calls b ON a.trip_id = b.trip_id AND b.place = a.place + 1
    ),
    reached(stop_id, hops, hub_stop_id) USING KEY (stop_id) AS (
        SELECT stop_id, 0, stop_id FROM ({HUBS})
        UNION ALL
        SELECT here, min(hops) + 1, min(hub_stop_id) FROM reached JOIN moves ON there = stop_id
        WHERE here NOT IN (SELECT stop_id FROM recurring.reached) GROUP BY here
    )
    SELECT * FROM (SELECT DISTINCT stop_id FROM stop_times) LEFT JOIN reached USING (stop_id)
"""
