"""Iterative graph algorithms on the stop network.

Each iteration is checkpointed in place of the previous one, which truncates the query plan and limits
recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.numbers import to_indicator
from punctual.operators.joins import join_summary
from punctual.operators.ordered import (
    SkewAwareGroups,
    max_before,
    min_before,
    sum_before,
)
from punctual.sources.files import materialize, rolling_scratch, scratch_scope


def find_connected_stops(transfers: DataFrame) -> DataFrame:
    """Find the connected components of the transfer graph.

    Returns ``stop_id`` and ``complex_id``, the minimum stop ID in its component. The minimum stop itself is
    omitted. Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014): the edge count
    never grows, and the number of iterations is logarithmic in the length of the longest chain of transfers.
    """
    endpoints = F.col("from_stop_id"), F.col("to_stop_id")
    edges = transfers.filter(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    checkpoint = rolling_scratch()
    while True:
        edges = checkpoint(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select(
                F.col("high").alias("stop_id"), F.col("low").alias("complex_id")
            )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum lower neighbour, if any."""
    joined = join_summary(edges, _min_neighbours(edges, "low"), "low")
    return joined.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each stop's edge to its minimum neighbour and reconnect its other lower neighbours to that minimum."""
    joined = join_summary(edges, _min_neighbours(edges, "high"), "high", "inner")
    needs_rewiring = F.col("low") != F.col("lowest")
    high = F.when(needs_rewiring, F.col("low")).otherwise(F.col("high"))
    rewired_edges = joined.withColumns(
        {"high": high, "low": F.col("lowest"), "moved": needs_rewiring | F.col("moved")}
    )
    return rewired_edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def compute_hops_to_hubs(stop_times: DataFrame, hubs: DataFrame) -> DataFrame:
    """Compute the minimum number of hops along trips from each stop to a hub.

    Returns ``stop_id``, ``hops`` and ``hub_stop_id``, breaking ties by lowest hub ID. Stops that cannot reach
    a hub are omitted. Each iteration scans the trips that serve a stop whose path just improved, and
    propagates the best path back to earlier stops. The iteration count therefore depends on trip changes
    rather than hops, and stop pairs are never enumerated.
    """
    trip_groups = SkewAwareGroups.of(stop_times, ["trip_id"])
    trip_stops = materialize(_with_hop_number(stop_times, trip_groups))
    best_paths = hubs.select(
        "stop_id",
        F.lit(0).cast("bigint").alias("hops"),
        F.col("stop_id").alias("hub_stop_id"),
    )
    frontier = best_paths
    checkpoint = rolling_scratch()
    while True:
        current_paths = best_paths.select(
            "stop_id", "hops", "hub_stop_id", F.lit(False).alias("improved")
        )
        shortest_path = F.min(F.struct("hops", "hub_stop_id", "improved")).alias(
            "choice"
        )
        with scratch_scope(stop_times.sparkSession):
            candidate_paths = _propagate_hops(
                trip_stops, trip_groups, frontier
            ).withColumn("improved", F.lit(True))
            best_paths = checkpoint(
                current_paths.unionByName(candidate_paths)
                .groupBy("stop_id")
                .agg(shortest_path)
                .select("stop_id", "choice.*")
            )
        frontier = best_paths.filter("improved")
        if frontier.isEmpty():
            return best_paths.drop("improved")


def _with_hop_number(stop_times: DataFrame, trip_groups: SkewAwareGroups) -> DataFrame:
    """Return each trip's stops with ``hop_no``, the zero-based dense rank of ``stop_sequence`` within the trip."""
    sequence = F.col("stop_sequence")
    is_new_hop = to_indicator(sequence > F.col("_before"))
    trip_stops = stop_times.select("trip_id", "stop_sequence", "stop_id").distinct()
    passes = {"_before": max_before(sequence)}, {"_hops": sum_before(is_new_hop)}
    ranked_stops = trip_groups.scan(trip_stops, ["stop_sequence", "stop_id"], *passes)
    return ranked_stops.select(
        "trip_id", "stop_id", (F.col("_hops") + is_new_hop).alias("hop_no")
    )


def _propagate_hops(
    trip_stops: DataFrame, trip_groups: SkewAwareGroups, frontier: DataFrame
) -> DataFrame:
    """Return each trip stop's shortest path to a hub via a later ``frontier`` stop on the same trip."""
    active_trips = (
        trip_stops.join(frontier.select("stop_id"), "stop_id", "left_semi")
        .select("trip_id")
        .distinct()
    )
    trip_stops = join_summary(trip_stops, active_trips, "trip_id", "left_semi")
    hops_from_start = F.col("hops") + F.col("hop_no")
    # Scan trips in reverse. Stops with the same hop number cannot reach each other, so sort ties
    # worst first: a path propagated within a tie then never improves on a stop's existing path.
    stops_with_paths = join_summary(trip_stops, frontier, "stop_id").select(
        "trip_id",
        "stop_id",
        (-F.col("hop_no")).alias("backwards"),
        F.struct(-hops_from_start, F.bitwise_not("hub_stop_id")).alias("worst_first"),
        F.when(
            hops_from_start.isNotNull(),
            F.struct(hops_from_start.alias("hops"), "hub_stop_id"),
        ).alias("way"),
    )
    candidate_paths = trip_groups.scan(
        stops_with_paths,
        ["backwards", "worst_first", "stop_id"],
        {"offer": min_before(F.col("way"))},
    )
    return candidate_paths.filter(F.isnotnull("offer")).select(
        "stop_id",
        (F.col("offer.hops") + F.col("backwards")).alias("hops"),
        "offer.hub_stop_id",
    )
