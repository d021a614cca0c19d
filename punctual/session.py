"""Spark session helpers and tuned default settings. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A terminal stop or trunk route can hold a third of all visits, so splitting skewed partitions is worth a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Training data checkpoints are no longer needed once the model is fitted.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A pipeline generates more classes than the default 100 cache entries; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Without a class loader per session, generated code is compiled and looked up much faster.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("punctual").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(
    spark: SparkSession, setting: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a session setting for jobs run inside the ``with`` block."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    applied_value = spark.conf.get(setting)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        elif previous_value != applied_value:
            spark.conf.set(setting, previous_value)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame if its partition count would leave most cores idle.

    Intended for inputs that are expensive to parse. Large inputs already have enough splits and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items in a thread pool, overlapping their Spark jobs to reduce idle time."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
