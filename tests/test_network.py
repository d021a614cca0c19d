"""Tests for the graph algorithms against reference results on worst-case topologies."""

import random
from collections import defaultdict

from punctual.operators.graph import find_connected_stops, compute_hops_to_hubs
from tests.support import index_by_key


def test_long_chain_and_star_each_form_one_connected_component(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    star = range(1000, 1500)
    edges = [
        *zip(chain, chain[1:]),
        *[(1499, stop) for stop in star],
        (2000, 2000),
        (2001, None),
    ]
    transfers_df = spark.createDataFrame(edges, "from_stop_id long, to_stop_id long")
    actual = index_by_key(find_connected_stops(transfers_df), "stop_id", "complex_id")
    assert actual == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys(star[1:], 1000),
    }


def breadth_first_search(stop_times, hubs):
    stops_by_trip = defaultdict(lambda: defaultdict(set))
    for trip, sequence, stop in stop_times:
        stops_by_trip[trip][sequence].add(stop)
    edges = {
        (src, dst)
        for trip in stops_by_trip.values()
        for src_sequence, dst_sequence in zip(sorted(trip), sorted(trip)[1:])
        for src in trip[src_sequence]
        for dst in trip[dst_sequence]
    }
    nearest_hub = {hub: (0, hub) for hub in hubs}
    while frontier := sorted(
        (nearest_hub[dst], src)
        for src, dst in edges
        if dst in nearest_hub and src not in nearest_hub
    ):
        for (hops, hub), stop in frontier:
            nearest_hub.setdefault(stop, (hops + 1, hub))
    return nearest_hub


def test_hops_to_hubs_match_breadth_first_search(spark):
    rng, hubs = random.Random(6), [3, 4, 1400]
    intersecting_trips = [
        (trip, rng.randrange(7), rng.randrange(60))
        for trip in range(25)
        for _ in range(7)
    ]
    long_trip = [(100, 5 * position, 1000 + position) for position in range(500)]
    tied_sequence_trip = [(101, 1, 70), (101, 1, 3)]
    stop_times = intersecting_trips + long_trip + tied_sequence_trip
    hops_df = compute_hops_to_hubs(
        spark.createDataFrame(
            stop_times, "trip_id long, stop_sequence int, stop_id long"
        ),
        spark.createDataFrame([(hub,) for hub in hubs], "stop_id long"),
    )
    expected = breadth_first_search(stop_times, hubs)
    assert expected[1000] == (400, 1400) and 70 not in expected and 1401 not in expected
    assert index_by_key(hops_df, "stop_id", "hops", "hub_stop_id") == expected
