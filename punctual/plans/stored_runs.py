"""Jobs that bucket the visit log by trip once, then summarise runs without reshuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.operators.ordered import SkewAwareGroups
from punctual.operators.runs import RUN_KEYS, find_runs, summarise_runs
from punctual.session import overridden
from punctual.sources.tables import InputTables
from punctual.sources.trip_store import TripStore
from punctual.sources.workspace import Workspace

STORE = "by_trip"
RUN_SUMMARIES = "run_summaries"

# Disabling this lets a join on (trip_id, stop_id) use bucketing on trip_id alone.
ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def _with_stop_coordinates(store: TripStore, positions: DataFrame) -> DataFrame:
    """Add stop coordinates to the bucketed visits, even when the stops table is too large to broadcast.

    To avoid shuffling the visits, the distinct (trip_id, stop_id) pairs are joined to the coordinates and then
    shuffled back to match the trip buckets.
    """
    trip_stops = (
        store.visits.select("trip_id", "stop_id").distinct().join(positions, "stop_id")
    )
    return store.visits.join(trip_stops, ["trip_id", "stop_id"], "left")


def run_summaries(store: TripStore, stops: DataFrame) -> DataFrame:
    """Apply ``summarise_runs`` to the stored visits and add each trip's ``route_id`` and ``direction_id``."""
    positions = stops.select("stop_id", "stop_lat", "stop_lon")

    def build_summaries(visits: DataFrame, runs: SkewAwareGroups) -> DataFrame:
        summaries = summarise_runs(visits, runs)
        enriched = summaries.join(store.trips, "trip_id", "left")
        return enriched.select(
            *RUN_KEYS, "route_id", "direction_id", *summaries.drop(*RUN_KEYS).columns
        )

    bucketed_summaries = build_summaries(
        _with_stop_coordinates(store, positions),
        SkewAwareGroups(RUN_KEYS, long_keys=None),
    )
    skewed_visits = store.heavy_visits
    if skewed_visits.isEmpty():
        return bucketed_summaries
    return bucketed_summaries.unionByName(
        build_summaries(
            skewed_visits.join(positions, "stop_id", "left"), find_runs(skewed_visits)
        )
    )


def store_run_summaries(workspace: Workspace, stops: DataFrame) -> DataFrame:
    """Overwrite ``run_summaries`` using only ``stops`` and the visits and trips stored in the workspace."""
    with overridden(workspace.spark, ALL_JOIN_KEYS, False):
        summaries = run_summaries(
            TripStore(workspace.spark, workspace.path(STORE)), stops
        )
        return workspace.replace(
            RUN_SUMMARIES, summaries, figures={"delayed_runs": F.count("onset_stop_id")}
        )


def summarise_stored_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_store: bool = False,
) -> DataFrame:
    """Bucket the visit log by trip, then report each run's distance and delay onset.

    With ``from_store``, reuse the existing store in ``out_dir`` and read only ``stops`` from the input tables.
    """
    data = InputTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    if not from_store:
        TripStore.replace(workspace.path(STORE), data.visit_log, data.trips)
    return store_run_summaries(workspace, data.stops)
