"""Stream visit logs, and incrementally ingest a growing log as numbered deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.sources import files
from punctual.sources.tables import COLUMNS, VISIT_COLUMNS, InputTables, to_schema_ddl
from punctual.sources.workspace import Workspace

LANDING_DIR = "deliveries"
REPLAY_BATCHES = 3
FILES_PER_BATCH = 1000

_SCHEMA = to_schema_ddl({name: COLUMNS["stop_visits"][name] for name in VISIT_COLUMNS})


def read_visit_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream visits from Parquet files as they arrive in a directory or its partition subdirectories."""
    return (
        spark.readStream.schema(_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


class Deliveries:
    """Incremental loads (deliveries) of the visit log in the workspace, numbered from 0. Each visit is in exactly one.

    Deliveries are range-partitioned by service date regardless of the source layout. Each micro-batch then
    touches only a few dates, which keeps updates to a live table cheap.
    """

    def __init__(self, data: InputTables, workspace: Workspace) -> None:
        self.data = data
        self.workspace = workspace
        self.spark = workspace.spark

    def take_new(self) -> int:
        """Ingest any new log files as a delivery and return the total number of deliveries.

        Previously ingested files are skipped. If any have since been rewritten or compacted,
        incoming visits are deduplicated against earlier deliveries by ``visit_id``.
        """
        num_deliveries = len(
            files.glob_paths(
                self.spark,
                self.workspace.path(LANDING_DIR, "visits-*", files.SUCCESS_MARKER),
            )
        )
        with files.scratch_scope(self.spark):
            current_files = files.materialize(self._log_files())
            ingested_files = (
                self.spark.read.parquet(self._folder("files", num_deliveries - 1))
                if num_deliveries
                else current_files.limit(0)
            )
            new_paths = (
                current_files.subtract(ingested_files)
                .select("path")
                .toArrow()["path"]
                .to_pylist()
            )
            if num_deliveries and not new_paths:
                return num_deliveries
            visits = self._read_files(new_paths)
            # Give each micro-batch one file per input split to preserve parallelism.
            num_partitions = REPLAY_BATCHES * max(1, visits.rdd.getNumPartitions())
            if not ingested_files.subtract(current_files).isEmpty():
                visits = visits.join(
                    self.read(*range(num_deliveries)), "visit_id", "left_anti"
                )
            current_files.write.mode("overwrite").parquet(
                self._folder("files", num_deliveries)
            )
            partitioned_visits = visits.repartitionByRange(
                num_partitions, "service_date", "visit_id"
            )
            partitioned_visits.write.mode("overwrite").options(
                **files.MARK_SUCCESS
            ).parquet(self._folder("visits", num_deliveries))
        return num_deliveries + 1

    def read(self, *delivery_ids: int) -> DataFrame:
        """Read the visits in the given deliveries."""
        return self.spark.read.schema(_SCHEMA).parquet(
            *(self._folder("visits", delivery_id) for delivery_id in delivery_ids)
        )

    def stream(self) -> DataFrame:
        """Stream all deliveries, splitting the first into at least ``REPLAY_BATCHES`` micro-batches."""
        num_files = files.count_matching_paths(
            self.spark, files.join_path(self._folder("visits", 0), "part-*")
        )
        files_per_batch = min(max(1, num_files // REPLAY_BATCHES), FILES_PER_BATCH)
        return read_visit_stream(
            self.spark, self.workspace.path(LANDING_DIR, "visits-*"), files_per_batch
        )

    def _folder(self, prefix: str, delivery_id: int) -> str:
        return self.workspace.path(LANDING_DIR, f"{prefix}-{delivery_id:08d}")

    def _log_files(self) -> DataFrame:
        listing = self.spark.read.format("binaryFile").load(
            self.data.required_path("stop_visits")
        )
        return listing.select("path", "length", "modificationTime")

    def _read_files(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.data.visits.limit(0)
        log_path = self.data.path("stop_visits")
        base_path = (
            log_path if files.is_folder(self.spark, log_path) else self.data.folder
        )
        return (
            self.spark.read.schema(_SCHEMA)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*VISIT_COLUMNS)
        )


def replay(data: InputTables, workspace: Workspace) -> DataFrame:
    """Replay the stored log as a stream of several micro-batches. Later calls add newly logged visits."""
    deliveries = Deliveries(data, workspace)
    deliveries.take_new()
    return deliveries.stream()
