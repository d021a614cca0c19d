"""Bucketed storage for visits and trips, so per-run operations need no shuffle.

Both are session catalog tables, bucketed identically by ``trip_id``, with visits sorted in run order. A layout
file is saved next to the data so that later sessions can register them without a metastore. Skewed trips that
exceed the bucket row limit are stored separately, range-partitioned on the same sort columns, so that no single
task has to read one in full.

Writes alternate between two subdirectories (*sides*), and the layout file names the active one. New tables go to the
inactive side and are published by atomically replacing that file. The old tables stay readable until the next write.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from punctual.operators.ordered import SkewAwareGroups
from punctual.operators.runs import RUN_KEYS, STOP_ORDER
from punctual.session import shuffle_partitions
from punctual.sources import files
from punctual.sources.staging import SIDES, write_text_atomically

ROWS_PER_BUCKET = 8_000_000

_LAYOUT_FILE = "layout.json"
_SKEWED_VISITS_TABLE = "heavy_visits"
_SORT_COLUMNS = {"visits": (*RUN_KEYS, *STOP_ORDER), "trips": ("trip_id",)}


@dataclass(frozen=True)
class TripStore:
    """The bucketed visit and trip tables stored under one directory."""

    spark: SparkSession
    folder: str

    def _location(self, side: str, name: str) -> str:
        """Return a table's fully qualified path, since the catalog resolves relative paths against its warehouse."""
        fs, hadoop_path = files.resolve_hadoop_path(
            self.spark, files.join_path(self.folder, side, name)
        )
        return fs.makeQualified(hadoop_path).toString()

    def _table_name(self, side: str, name: str) -> str:
        return f"punctual_{name}_{hashlib.sha256(self._location(side, name).encode()).hexdigest()[:16]}"

    @classmethod
    def replace(
        cls,
        folder: str,
        visits: DataFrame,
        trips: DataFrame,
        bucket_rows: int = ROWS_PER_BUCKET,
    ) -> TripStore:
        """Fully rewrite both tables. The old ones stay active until the write completes, so they can be inputs."""
        store = cls(visits.sparkSession, folder)
        spark = visits.sparkSession
        row_count = visits.count()
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            max(shuffle_partitions(spark), math.ceil(row_count / bucket_rows)),
            max_buckets,
        )
        skewed_trips = SkewAwareGroups.of(
            visits, ["trip_id"], limit=bucket_rows
        ).long_keys
        skewed_visits = visits.limit(0)
        if skewed_trips is not None:
            skewed_visits, regular_visits = (
                visits.join(skewed_trips, "trip_id", how)
                for how in ("left_semi", "left_anti")
            )
            skewed_visits, visits = skewed_visits.select(
                *visits.columns
            ), regular_visits.select(*visits.columns)

        layout_path = files.join_path(folder, _LAYOUT_FILE)
        active_side = (
            store._layout["side"] if files.exists(spark, layout_path) else None
        )
        side = next(side for side in SIDES if side != active_side)
        sorted_skewed_visits = skewed_visits.repartitionByRange(
            *_SORT_COLUMNS["visits"]
        ).sortWithinPartitions(*_SORT_COLUMNS["visits"])
        sorted_skewed_visits.write.mode("overwrite").parquet(
            store._location(side, _SKEWED_VISITS_TABLE)
        )
        tables = {"visits": visits, "trips": trips}
        for name, table in tables.items():
            # Repartition to match the bucketing so that each task writes one file.
            writer = (
                table.repartition(num_buckets, "trip_id")
                .write.bucketBy(num_buckets, "trip_id")
                .sortBy(*_SORT_COLUMNS[name])
            )
            writer.saveAsTable(
                store._table_name(side, name),
                "parquet",
                "overwrite",
                path=store._location(side, name),
            )
        schemas = {name: table.schema.toDDL() for name, table in tables.items()}
        write_text_atomically(
            spark,
            layout_path,
            json.dumps({"side": side, "buckets": num_buckets, "schemas": schemas}),
        )
        return cls(spark, folder)

    @cached_property
    def _layout(self) -> dict:
        path = files.join_path(self.folder, _LAYOUT_FILE)
        if not files.exists(self.spark, path):
            raise files.MissingInputError(
                f"The stored visits are missing or unfinished: expected {path}"
            )
        return json.loads(files.read_text(self.spark, path))

    def _registered(self, name: str, sort_columns: Sequence[str]) -> DataFrame:
        """Re-register and return a table, as another session may have rewritten it. Data files are untouched."""
        side = self._layout["side"]
        schema = self._layout["schemas"][name]
        num_buckets = self._layout["buckets"]
        table = self._table_name(side, name)
        location = json.dumps(self._location(side, name), ensure_ascii=False)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY (trip_id) "
            f"SORTED BY ({', '.join(sort_columns)}) INTO {num_buckets} BUCKETS LOCATION {location}"
        )
        return self.spark.table(table)

    @cached_property
    def visits(self) -> DataFrame:
        """The visits of all non-skewed trips, bucketed by ``trip_id``."""
        return self._registered("visits", _SORT_COLUMNS["visits"])

    @cached_property
    def trips(self) -> DataFrame:
        """All trips, with the same bucketing as ``visits``."""
        return self._registered("trips", _SORT_COLUMNS["trips"])

    @cached_property
    def heavy_visits(self) -> DataFrame:
        """The visits of skewed trips that exceed the bucket row limit. Usually empty."""
        reader = self.spark.read.schema(self._layout["schemas"]["visits"])
        return reader.parquet(
            self._location(self._layout["side"], _SKEWED_VISITS_TABLE)
        )
