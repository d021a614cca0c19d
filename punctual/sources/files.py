"""Path and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import TYPE_CHECKING

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

if TYPE_CHECKING:
    from py4j.java_gateway import JavaObject

SUCCESS_MARKER = "_SUCCESS"

# Writer options that force the success marker, even if the cluster disables it by default.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Writer options that suppress the marker, for directories that need further writes to be complete.
UNMARKED = dict.fromkeys(MARK_SUCCESS, "false")
# Writer options for large text output. Gzip is not splittable, so cap the number of lines per file.
GZIPPED = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}

_scratch_in_scope: ContextVar[list[str]] = ContextVar("scratch_in_scope")


class MissingInputError(FileNotFoundError):
    """Raised when a required table, feed or model is missing or incomplete."""


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves identically in every process."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has a success marker. An interrupted write leaves none."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def count_matching_paths(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def partition_path(spark: SparkSession, path: str, column: str, value: object) -> str:
    """Return the partition directory for one value of a partition column."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return join_path(
        path,
        catalog_utils.getPartitionPathString(
            column, None if value is None else str(value)
        ),
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    return read_bytes(spark, path).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 text file."""
    write_bytes(spark, path, text.encode("utf-8"))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or directory, possibly across file systems. ``target`` must not exist."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        hadoop_conf,
    )


@contextmanager
def new_entry(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a path that does not exist yet, and delete any partial output there if the block raises."""
    path = join_path(folder, name)
    if exists(spark, path):
        raise FileExistsError(path)
    try:
        yield path
    except BaseException:
        _remove_scratch(spark, [path])
        raise


def write_partitions(
    rows: DataFrame, folder: str, column: str
) -> dict[str, Callable[[], None]]:
    """Write partitioned Parquet without a success marker. Return a delete callback for each partition path."""
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").partitionBy(column)
    writer.options(partitionOverwriteMode="static", **UNMARKED).parquet(folder)
    partition_paths = [
        join_path(folder, name)
        for name in children(spark, folder)
        if name.startswith(f"{column}=")
    ]
    return {path: partial(_remove_scratch, spark, [path]) for path in partition_paths}


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Write the success marker to flag a directory as complete."""
    write_text(spark, join_path(folder, SUCCESS_MARKER), "")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``.

    Only a session in a single process may do without the setting; it gets a temporary folder that goes
    when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="punctual-")
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique scratch path in the shared directory."""
    return join_path(get_shared_folder(spark), f"punctual-{label}-{uuid.uuid4().hex}")


def _write_scratch(
    rows: DataFrame, scope: list[str], compression: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path, compression=compression)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    scope.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def _remove_scratch(spark: SparkSession, made: list[str]) -> None:
    while made:
        fs, hadoop_path = resolve_hadoop_path(spark, made.pop())
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a new scratch table in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table
    supports column pruning and gives Spark accurate size statistics for choosing a join strategy. It
    is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    ``compression`` overrides the session's Parquet codec.
    """
    return _write_scratch(rows, _scratch_in_scope.get([]), compression)


def rolling_scratch() -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` variant for loops that deletes the previous table after writing the next."""
    scope = _scratch_in_scope.get([])
    previous_paths = []

    def materialize_next(rows: DataFrame) -> DataFrame:
        new_paths: list[str] = []
        materialized_df = _write_scratch(rows, new_paths)
        _remove_scratch(rows.sparkSession, previous_paths)
        previous_paths.extend(new_paths)
        scope.extend(new_paths)
        return materialized_df

    return materialize_next


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch tables on exit so they do not accumulate in long-running jobs.

    Yields a ``materialize`` variant bound to the parent scope, for results that must outlive the block.
    """
    parent_scope = _scratch_in_scope.get([])
    scratch_paths = []
    token = _scratch_in_scope.set(scratch_paths)
    try:
        yield lambda rows: _write_scratch(rows, parent_scope)
    finally:
        _scratch_in_scope.reset(token)
        _remove_scratch(spark, scratch_paths)


def _set_checkpoint_folder(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint, preserving partitioning and ordering."""
    _set_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def mark_for_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Mark an RDD to be checkpointed to the shared directory when it is first computed."""
    _set_checkpoint_folder(spark)
    rdd.checkpoint()


def unpersist_rdd(spark: SparkSession, rdd: RDD) -> None:
    """Unpersist an RDD and delete its checkpoint. The RDD must have no remaining dependents."""
    rdd.unpersist()
    if checkpoint_path := rdd.getCheckpointFile():
        _remove_scratch(spark, [checkpoint_path])
