"""Incremental table updates from a single delivery. Applying a delivery is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.numbers import total
from punctual.operators.ordered import SkewAwareGroups
from punctual.operators.runs import RUN_KEYS, with_run_position
from punctual.operators.visits import filter_labelled_visits
from punctual.operators.weather import READING_COLUMNS
from punctual.sources.batches import BATCH_ID_COLUMN, UpsertTable
from punctual.sources.files import materialize
from punctual.sources.tables import COLUMNS, to_schema_ddl
from punctual.sources.workspace import Workspace


class WeatherArchive:
    """An append-only table of hourly readings, each tagged with its ``source``."""

    name = "weather_archive"

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace

    def create(self, weather: DataFrame) -> None:
        """Initialize the archive from ``weather`` unless it already exists."""
        if not self.workspace.is_finished(self.name):
            provenance_columns = F.lit("archive").alias("source"), F.lit(None).cast(
                "bigint"
            ).alias("response_id")
            self.workspace.replace(
                self.name,
                weather.select("obs_time", *READING_COLUMNS, *provenance_columns),
            )

    def backfill(self, readings: DataFrame) -> None:
        """Append one city's ingested readings for the hours missing from the archive."""
        missing_readings = readings.join(self.read(), "obs_time", "left_anti")
        new_rows = missing_readings.select(
            "obs_time",
            *READING_COLUMNS,
            F.lit("response").alias("source"),
            "response_id",
        )
        new_rows.write.mode("append").parquet(self.workspace.path(self.name))

    def read(self) -> DataFrame:
        """Read the archive."""
        return self.workspace.read(self.name)


class StopHourHistory:
    """Delay counts per stop and hour, updated incrementally from numbered deliveries of visits."""

    name = "stop_hour_history"
    keys = ("stop_id", "hour")

    def __init__(self, workspace: Workspace) -> None:
        self.table = UpsertTable(workspace.spark, workspace.path(self.name), self.keys)

    def apply(self, delivery_id: int, visits: DataFrame) -> None:
        """Upsert a delivery's counts. Delivery 0 is the initial load, and IDs must increase."""
        counts = (
            filter_labelled_visits(visits)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("visits"),
                F.sum("delayed").alias("delayed_visits"),
                F.max("service_date").alias("last_service_date"),
            )
        )
        self.table.merge(delivery_id, counts, self._combine)

    def last_delivery(self) -> int:
        """Return the ID of the latest merged delivery, or -1 if there is none."""
        last_batch_id = self.table.last_batch()
        return -1 if last_batch_id is None else last_batch_id

    def _combine(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.keys).agg(
            F.sum("visits").alias("visits"),
            F.sum("delayed_visits").alias("delayed_visits"),
            F.max("last_service_date").alias("last_service_date"),
            total(F.when(F.isnull(BATCH_ID_COLUMN), F.col("visits"))).alias(
                "added_visits"
            ),
        )

    def read(self) -> DataFrame:
        """Read the history, with ``new_visits`` counting the visits added by the latest delivery."""
        is_new = (F.col(BATCH_ID_COLUMN) == self.table.last_batch()) & (
            F.col(BATCH_ID_COLUMN) > 0
        )
        return self.table.current().select(
            *self.keys,
            "visits",
            "delayed_visits",
            (F.col("delayed_visits") / F.col("visits")).alias("stop_hour_avg_delay"),
            "last_service_date",
            F.when(is_new, F.col("added_visits")).otherwise(0).alias("new_visits"),
        )


class RunFeatures:
    """Within-run features, partitioned by ``service_date`` so late-arriving visits rewrite only their partitions."""

    name = "run_features"
    _inputs = ("visit_id", *RUN_KEYS, "stop_sequence", "delay_minutes")

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace

    def create(self, visits: DataFrame) -> None:
        """Build the table from scratch."""
        self.workspace.replace(
            self.name,
            self._compute(visits, rewritten=False),
            partition_by=["service_date"],
        )

    def repair(self, late_visits: DataFrame) -> None:
        """Upsert late-arriving visits and recompute the affected date partitions."""
        updates = materialize(late_visits.select(*self._inputs))
        # Safe to collect: at most one value per calendar day. A literal list enables partition pruning.
        affected_dates = updates.agg(F.collect_set("service_date")).first()[0]
        if not affected_dates:
            return
        existing_visits = (
            self.read()
            .filter(F.col("service_date").isin(affected_dates))
            .select(*self._inputs)
        )
        visits = existing_visits.join(updates, "visit_id", "left_anti").unionByName(
            updates
        )
        writer = (
            self._compute(visits, rewritten=True)
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic")
        )
        writer.partitionBy("service_date").parquet(self.workspace.path(self.name))

    def read(self) -> DataFrame:
        """Read the table. ``rewritten`` flags rows in partitions recomputed by ``repair``."""
        input_schema = to_schema_ddl(
            {name: COLUMNS["stop_visits"][name] for name in self._inputs}
        )
        return self.workspace.read(
            self.name,
            f"{input_schema}, upstream_delay bigint, is_last_stop int, rewritten boolean",
        )

    def _compute(self, visits: DataFrame, rewritten: bool) -> DataFrame:
        # Range partitioning keeps the output file count low while still splitting a skewed date across tasks.
        runs = SkewAwareGroups.of(
            visits, ["service_date", "trip_id"], in_key_order=True
        )
        features = with_run_position(visits.select(*self._inputs), runs)
        return features.select(
            *self._inputs,
            "upstream_delay",
            "is_last_stop",
            F.lit(rewritten).alias("rewritten"),
        )
