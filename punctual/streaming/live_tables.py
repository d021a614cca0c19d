"""Tables maintained incrementally from a stream of visits.

Visits can arrive weeks late and none may be dropped, so a watermark could never evict state. State is
therefore kept in Parquet rather than in Spark's state store, and each micro-batch reads back only the affected
hours, runs or stop calls, using the same operators as the batch jobs. Each table's checkpoint is stored
alongside it in the workspace; the two must be kept together.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from punctual.functions.clock import service_hour
from punctual.functions.dates import timestamp_at_hour
from punctual.learning.models import PROBABILITY_COLUMN, DelayModel
from punctual.operators.features import with_spatial_features
from punctual.operators.network import with_hub_flag, with_trip
from punctual.operators.runs import RUN_KEYS, run_states
from punctual.operators.visits import (
    filter_before_midnight,
    filter_valid_time_visits,
    filter_labelled_visits,
)
from punctual.operators.weather import with_city_weather, with_nearest_weather
from punctual.sources.batches import BATCH_ID_COLUMN, AppendTable, UpsertTable
from punctual.sources.files import MissingInputError, exists, materialize, scratch_scope
from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace


class LiveTable(ABC):
    """A workspace table updated from a stream of visits. ``data`` holds the static tables."""

    name: str

    def __init__(self, data: InputTables, workspace: Workspace) -> None:
        self.data = data
        self.workspace = workspace
        self.path = workspace.path(self.name)

    def start(
        self, visits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        With a ``trigger_interval``, such as ``"1 minute"``, the query keeps running; otherwise it stops after
        processing all available data.
        """
        spark = self.workspace.spark
        checkpoint = self.workspace.path("checkpoints", self.name)
        if exists(spark, self.path) and not exists(spark, checkpoint):
            # Batch IDs would restart, and new batches would be mistaken for ones already committed.
            raise MissingInputError(
                f"Table '{self.name}' cannot go on without its checkpoint {checkpoint}"
            )
        writer = self._sink(self._prepare(visits).writeStream).option(
            "checkpointLocation", checkpoint
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, visits: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        self.start(visits).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    @abstractmethod
    def _prepare(self, visits: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede the sink."""

    @abstractmethod
    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared rows. Writes must be idempotent when a batch is replayed."""


class EnrichedVisits(LiveTable):
    """One row per visit with a strictly valid time, enriched with its label, city weather, route and hub flag.

    Uses Spark's built-in file sink, so any Spark job can read the directory as a Parquet table.
    """

    name = "enriched_visits"

    def read(self) -> DataFrame:
        return self.workspace.spark.read.parquet(self.path)

    def _prepare(self, visits: DataFrame) -> DataFrame:
        visits_with_weather = with_city_weather(
            filter_valid_time_visits(visits), self.data.weather
        )
        return with_hub_flag(
            with_trip(visits_with_weather, self.data.trips), self.data.transfers
        ).select(
            "visit_id",
            "service_date",
            "stop_id",
            "route_id",
            "is_transfer_hub",
            "hour",
            "delayed",
            "weather_source",
            "temp",
            "precip",
            "wind_speed",
            "conditions",
        )

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.path)


class UpsertedTable(LiveTable):
    """A live table with one row per key, upserted by each micro-batch."""

    keys: tuple[str, ...]
    dated_by = "service_date"

    def __init__(self, data: InputTables, workspace: Workspace) -> None:
        super().__init__(data, workspace)
        self.table = UpsertTable(workspace.spark, self.path, self.keys, self.dated_by)

    def read(self) -> DataFrame:
        return self.table.read()

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.workspace.spark):
                self._upsert(batch_df, batch_id)

        return writer.foreachBatch(upsert_batch)

    @abstractmethod
    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows affected by one micro-batch."""


class RouteHourDelays(UpsertedTable):
    """Delay counts per route and wall-clock hour. A late-arriving visit updates its event-time hour."""

    name = "route_hour_delays"
    keys = ("route_id", "hour_start")
    dated_by = "hour_start"

    def _prepare(self, visits: DataFrame) -> DataFrame:
        hour_start = timestamp_at_hour(
            F.col("service_date"), service_hour(F.col("arrival_time"))
        )
        return filter_labelled_visits(visits).select(
            "trip_id",
            hour_start.alias("hour_start"),
            F.lit(1).alias("visits"),
            F.col("delayed").alias("delayed_visits"),
            F.col("delay_minutes").alias("max_delay"),
        )

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        trip_totals = with_trip(
            self._totals(batch_df, "trip_id"), self.data.trips, "inner"
        )
        self.table.merge(batch_id, self._totals(trip_totals), self._totals)

    @staticmethod
    def _totals(counts: DataFrame, key: str = "route_id") -> DataFrame:
        return counts.groupBy(key, "hour_start").agg(
            F.sum("visits").alias("visits"),
            F.sum("delayed_visits").alias("delayed_visits"),
            (F.sum("delayed_visits") / F.sum("visits")).alias("delay_rate"),
            F.max("max_delay").alias("max_delay"),
        )


class LatestVisits(UpsertedTable):
    """The latest logged version of each stop call, with its version count."""

    name = "latest_visits"
    keys = (*RUN_KEYS, "stop_sequence", "stop_id")
    _version = ("visit_id", "arrival_time", "delay_minutes", "logged_at")

    def _prepare(self, visits: DataFrame) -> DataFrame:
        return visits.select(
            *self.keys, *self._version, F.lit(1).cast("bigint").alias("versions")
        )

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, batch_df, self._combine)

    def _combine(self, versions: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self._version), F.struct("logged_at", "visit_id"))
        stop_calls = versions.groupBy(*self.keys).agg(
            latest.alias("latest"), F.sum("versions").alias("versions")
        )
        return stop_calls.select(*self.keys, "latest.*", "versions")


class _RunLevelTable(UpsertedTable):
    """A table computed from whole runs. Each batch appends its visits to a log and recomputes the affected runs."""

    def __init__(self, data: InputTables, workspace: Workspace) -> None:
        super().__init__(data, workspace)
        self.log = AppendTable(
            workspace.spark, workspace.path(f"{self.name}_visits"), self.dated_by
        )

    def _prepare(self, visits: DataFrame) -> DataFrame:
        return visits.select(
            "visit_id",
            *RUN_KEYS,
            "stop_id",
            "stop_sequence",
            "arrival_time",
            "delay_minutes",
        )

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        new_visits = self.log.put(batch_id, batch_df)
        # Only visits from other batches need joining to the affected runs, so the new visits avoid that shuffle.
        existing_visits = (
            self.log.touched_by(new_visits, RUN_KEYS)
            .filter(F.col(BATCH_ID_COLUMN) != batch_id)
            .drop(BATCH_ID_COLUMN)
        )
        self.table.put(
            batch_id,
            self._compute(
                new_visits.dropna(subset=list(RUN_KEYS)).unionByName(existing_visits)
            ),
        )

    @abstractmethod
    def _compute(self, visits: DataFrame) -> DataFrame:
        """Compute the output rows from all visits of the affected runs."""


class RunStates(_RunLevelTable):
    """Each run's position, total delay and delay state, as if its visits had arrived in order."""

    name = "run_states"
    keys = RUN_KEYS

    def _compute(self, visits: DataFrame) -> DataFrame:
        return run_states(visits)


class VisitScores(_RunLevelTable):
    """Per-visit scores from a model trained on the basic features. A late-arriving visit rescores its run."""

    name = "visit_scores"
    keys = ("visit_id",)

    def __init__(
        self, data: InputTables, workspace: Workspace, model: DelayModel
    ) -> None:
        super().__init__(data, workspace)
        self.model = model

    def read(self) -> DataFrame:
        return super().read().drop("service_date")

    def _prepare(self, visits: DataFrame) -> DataFrame:
        return filter_before_midnight(
            filter_valid_time_visits(super()._prepare(visits))
        ).drop("arrival_time")

    def _compute(self, visits: DataFrame) -> DataFrame:
        run_visits = materialize(visits)
        spatial_features = with_spatial_features(
            run_visits, self.data.stops.drop("stop_name"), self.data.transfers
        )
        scored = self.model.score(
            with_nearest_weather(spatial_features, self.data.weather, dates=run_visits)
        )
        return scored.select(
            "visit_id",
            "service_date",
            "stop_id",
            "hour",
            "delayed",
            "upstream_delay",
            "segment_length",
            PROBABILITY_COLUMN,
        )
