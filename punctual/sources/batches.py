"""Parquet tables written in numbered batches, for streaming and incremental jobs.

Each batch is written to its own directory and becomes visible only once committed. Writes are idempotent:
a committed batch is skipped and an uncommitted one is overwritten, so replays and restarts are safe.

Each batch also stores an index from dates to batch directories, so the next batch reads only the directories and
weekly partitions for the dates it affects. A date fragmented across too many directories is compacted into the
next batch. I/O per batch therefore depends on its dates, not on the number of earlier batches.

To limit storage growth in long-running streams, a writer deletes its own superseded partitions after a grace
period that lets readers finish. Files from earlier writers are never deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punctual.operators.joins import first_per_key, join_summary
from punctual.sources import files

BATCH_ID_COLUMN = "batch_id"
FOLDERS_PER_DATE = 8

# Superseded partitions are retained for this many batches so that existing DataFrames remain readable.
GRACE_BATCHES = 32

_DAY_COLUMN = "stored_day"
_WEEK_COLUMN = "stored_week"
_FOLDER_COLUMN = "stored_in"
_SCHEMA_FILE = "_schema.json"
_INDEX_FILE = "_folders_by_day.json"

PartitionIndex = dict[int, list[int]]


class AppendTable:
    """An append-only table made up of its committed batches. Supports one writer at a time.

    ``dated_by`` names a non-null date or timestamp column. If omitted, all rows are indexed under a single date.
    """

    def __init__(
        self, spark: SparkSession, path: str, dated_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.dated_by = dated_by
        self._written: int | None = None
        self._own_weeks: dict[str, Callable[[], None]] = {}
        self._unused_for: dict[str, int] = {}

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, if any. The writer caches it on commit to avoid directory listings."""
        if self._written is not None:
            return self._written
        markers = files.glob_paths(
            self.spark, files.join_path(self.path, "batch-*", files.SUCCESS_MARKER)
        )
        return max(
            (int(re.findall(r"/batch-(\d+)/", marker)[-1]) for marker in markers),
            default=None,
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(
            self.spark, files.join_path(self._folder(batch_id), files.SUCCESS_MARKER)
        )

    def put(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows. New batch IDs must increase."""
        metadata_columns = {
            BATCH_ID_COLUMN: F.lit(batch_id).cast("bigint"),
            _DAY_COLUMN: self._day(),
            _FOLDER_COLUMN: F.lit(batch_id).cast("bigint"),
        }
        batch_df = df.withColumns(metadata_columns)
        if not self.has(batch_id):
            self._write(batch_id, batch_df)
        stored = self.spark.read.schema(batch_df.schema).parquet(self._folder(batch_id))
        return stored.filter(F.col(BATCH_ID_COLUMN) == batch_id).select(*df.columns)

    def current(self) -> DataFrame:
        """Return the current rows with their metadata columns, including the original ``batch_id``."""
        return self._resolve(self._versions(self._index()))

    def read(self) -> DataFrame:
        """Return the current rows without metadata columns."""
        return self.current().drop(BATCH_ID_COLUMN, _DAY_COLUMN, _FOLDER_COLUMN)

    def touched_by(self, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return current rows, with ``batch_id``, whose key is in ``incoming``. The key must determine the date."""
        versions = self._versions(self._days(incoming)).drop(
            _DAY_COLUMN, _FOLDER_COLUMN
        )
        return self._resolve(
            join_summary(
                versions, incoming.select(*keys).distinct(), list(keys), "left_semi"
            )
        )

    def _resolve(self, versions: DataFrame) -> DataFrame:
        """Resolve stored versions to current rows. An append-only table keeps all of them."""
        return versions

    def _day(self) -> Column:
        return (
            F.unix_date(F.col(self.dated_by).cast("date"))
            if self.dated_by
            else F.lit(0)
        )

    def _days(self, df: DataFrame) -> list[int]:
        return df.agg(F.collect_set(self._day())).first()[0]

    def _folder(self, batch_id: int) -> str:
        return files.join_path(self.path, f"batch-{batch_id:08d}")

    def _weeks(self, index_entries: Iterable[tuple[int, int]]) -> set[str]:
        return {
            files.join_path(self._folder(batch_id), f"{_WEEK_COLUMN}={day // 7}")
            for day, batch_id in index_entries
        }

    def _index(self) -> PartitionIndex:
        if (last_batch_id := self.last_batch()) is None:
            return {}
        return dict(
            json.loads(
                files.read_text(
                    self.spark,
                    files.join_path(self._folder(last_batch_id), _INDEX_FILE),
                )
            )
        )

    def _versions(self, days: Iterable[int]) -> DataFrame:
        """Read all stored row versions for the given days, excluding copies superseded by compaction."""
        if (last_batch_id := self.last_batch()) is None:
            raise files.MissingInputError(f"No finished batch in {self.path}")
        index = self._index()
        index_entries = [
            (day, batch_id) for day in days for batch_id in index.get(day, ())
        ]
        schema_json = files.read_text(
            self.spark, files.join_path(self._folder(last_batch_id), _SCHEMA_FILE)
        )
        schema = StructType.fromJson(json.loads(schema_json))
        if not index_entries:
            return self.spark.createDataFrame([], schema).limit(0)
        stored = self.spark.read.schema(schema).parquet(*self._weeks(index_entries))
        days_sql = ", ".join({str(day) for day, _ in index_entries})
        packed_keys_sql = ", ".join(
            f"{(day << 40) + batch_id}L" for day, batch_id in index_entries
        )
        return stored.filter(
            f"{_DAY_COLUMN} IN ({days_sql}) AND (bigint({_DAY_COLUMN}) << 40) + {_FOLDER_COLUMN} IN ({packed_keys_sql})"
        )

    def _write(self, batch_id: int, df: DataFrame) -> None:
        last_batch_id, index, batch_dir = (
            self.last_batch(),
            self._index(),
            self._folder(batch_id),
        )
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {last_batch_id} in {self.path}"
            )
        if days_to_compact := [
            day
            for day, batch_ids in index.items()
            if len(batch_ids) >= FOLDERS_PER_DATE
        ]:
            df = self._resolve(df.unionByName(self._versions(days_to_compact))).select(
                *df.columns
            )
            df = df.withColumn(_FOLDER_COLUMN, F.lit(batch_id).cast("bigint"))
            index |= {day: [] for day in days_to_compact}
        sorted_df = df.withColumn(
            _WEEK_COLUMN, F.floor(F.col(_DAY_COLUMN) / 7)
        ).sortWithinPartitions(_WEEK_COLUMN, _DAY_COLUMN)
        self._own_weeks |= files.write_partitions(sorted_df, batch_dir, _WEEK_COLUMN)
        files.write_text(
            self.spark, files.join_path(batch_dir, _SCHEMA_FILE), df.schema.json()
        )

        for day in self._days(self.spark.read.schema(df.schema).parquet(batch_dir)):
            index.setdefault(day, []).append(batch_id)
        files.write_text(
            self.spark,
            files.join_path(batch_dir, _INDEX_FILE),
            json.dumps(sorted(index.items())),
        )
        files.write_success_marker(self.spark, batch_dir)
        self._written = batch_id
        self._free_superseded(index)

    def _free_superseded(self, index: PartitionIndex) -> None:
        active_paths = self._weeks(
            (day, batch_id)
            for day, batch_ids in index.items()
            for batch_id in batch_ids
        )
        self._unused_for = {
            path: self._unused_for.get(path, 0) + 1
            for path in self._own_weeks.keys() - active_paths
        }
        for path, batches_unused in self._unused_for.items():
            if batches_unused > GRACE_BATCHES:
                self._own_weeks.pop(path)()


class UpsertTable(AppendTable):
    """A table with one row per key, where later batches replace earlier rows with the same key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        dated_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, dated_by)
        self.keys = keys

    def merge(
        self,
        batch_id: int,
        incoming: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch by combining incoming rows with the stored rows for the same keys.

        ``combine`` receives the union of the incoming and matching current rows and must return one row per
        key. ``batch_id`` is null on the incoming rows.
        """
        if self.has(batch_id):
            return
        df = incoming.withColumn(BATCH_ID_COLUMN, F.lit(None).cast("bigint"))
        if self.last_batch() is not None:
            df = files.materialize(df)
            df = df.unionByName(self.touched_by(df, self.keys).select(*df.columns))
        self.put(batch_id, combine(df))

    def _resolve(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.keys, [-F.col(BATCH_ID_COLUMN)])
