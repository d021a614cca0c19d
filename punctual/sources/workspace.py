"""The output directory for a job's tables, models, map files and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from punctual.sources import files

log = logging.getLogger(__name__)


class Workspace:
    """Named outputs under ``out_dir``, which defaults to a new path in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(out_dir) if out_dir else files.new_scratch_path(spark, "output")
        )

    def path(self, *names: str) -> str:
        """Return the path of an output."""
        return files.join_path(self.folder, *names)

    def is_finished(self, name: str) -> bool:
        """Return whether a table has a success marker. An interrupted write leaves none."""
        return files.is_finished(self.spark, self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a committed table. Pass ``schema`` if it is partitioned and may be empty, as it then has no files."""
        if not self.is_finished(name):
            raise files.MissingInputError(
                f"Table '{name}' is missing or unfinished: expected {self.path(name)}"
            )
        return self.spark.read.load(self.path(name), "parquet", schema)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        figures: Mapping[str, Column] | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Overwrite a table and read it back.

        The row count and the aggregate metrics in ``figures`` are observed during the write and reported.
        ``compression`` overrides the session's Parquet codec.
        """
        observation = Observation()
        aggregates = {"rows": F.count("*"), **(figures or {})}
        observed_df = rows.observe(
            observation, *[value.alias(key) for key, value in aggregates.items()]
        )
        writer = observed_df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **files.MARK_SUCCESS
        )
        writer.partitionBy(*partition_by).parquet(
            self.path(name), compression=compression
        )
        self.report(name, observation.get)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def report(self, name: str, figures: Mapping[str, object]) -> None:
        """Log a job's metrics and write them to ``reports/<name>.json``."""
        text = json.dumps(figures, default=str, ensure_ascii=False)
        log.info("%s: %s", self.path(name), text)
        files.write_text(self.spark, self.path("reports", f"{name}.json"), text + "\n")

    def read_report(self, name: str) -> dict[str, object]:
        """Read the metrics last reported under ``name``."""
        return json.loads(
            files.read_text(self.spark, self.path("reports", f"{name}.json"))
        )
