"""Atomic replacement of a single file of any size, so readers never see a partial write.

New content is staged under another name in the same directory, then renamed over the target. The rename is
atomic on HDFS and mounted disks. On object stores that rename by copying, the target is briefly missing.
"""

from __future__ import annotations

import gzip
import os
import shutil
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from itertools import accumulate
from typing import BinaryIO

from pyspark.sql import SparkSession

from punctual.sources import files

# Multi-file output alternates between two directories (blue/green). A pointer file names the active side.
SIDES = ("a", "b")

_BUFFER_BYTES = 1 << 20
_GZIP = ".gz"


class StagedFile:
    """A pending replacement for a file. It can be validated at ``path`` before ``go_live`` publishes it."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark, self.path = spark, f"{target}.staged"
        fs, self._target = files.resolve_hadoop_path(spark, target)
        self._location = files.resolve_hadoop_path(spark, self.path)[1]
        self._mounted = fs.getUri().getScheme() == "file"
        # Hadoop stores local checksums in a sidecar file, and two files cannot be renamed atomically.
        self._system = fs.getRawFileSystem() if self._mounted else fs

    def write(self, content: bytes) -> None:
        """Overwrite the staged file with a small payload."""
        with closing(self._system.create(self._location, True)) as stream:
            stream.write(bytearray(content))

    def lay_out(self, parts: Sequence[str]) -> list[tuple[str, int, str]]:
        """Return ``_copy_part_at_offset`` arguments per part if all paths are mounted; otherwise concatenate now."""
        sources = [files.resolve_hadoop_path(self.spark, part) for part in parts]
        if self._mounted and all(
            fs.getUri().getScheme() == "file" for fs, _ in sources
        ):
            paths = [
                fs.getFileStatus(hadoop_path).getPath().toUri().getPath()
                for fs, hadoop_path in sources
            ]
            offsets = accumulate(_get_uncompressed_sizes(self.spark, paths), initial=0)
            output_path = self._system.makeQualified(self._location).toUri().getPath()
            return [(output_path, offset, path) for path, offset in zip(paths, offsets)]
        jvm = self.spark._jvm
        with closing(self._system.create(self._location, True)) as stream:
            for part, (fs, hadoop_path) in zip(parts, sources):
                with ExitStack() as stack:
                    source = stack.enter_context(closing(fs.open(hadoop_path)))
                    if part.endswith(_GZIP):
                        source = stack.enter_context(
                            closing(
                                jvm.java.util.zip.GZIPInputStream(source, _BUFFER_BYTES)
                            )
                        )
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        source, stream, _BUFFER_BYTES
                    )
        return []

    def go_live(self) -> None:
        """Publish the staged file by renaming it over the target."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        if self._mounted:
            if not self._system.rename(self._location, self._target):
                raise OSError(f"Could not rename {self.path}")
            return
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(self._location, self._target, options)

    def discard(self) -> None:
        """Delete the staged file if it has not been published."""
        self._system.delete(self._location, False)


def _open_decompressed(part: str) -> BinaryIO:
    return gzip.open(part) if part.endswith(_GZIP) else open(part, "rb")


def _get_uncompressed_size(part: str) -> int:
    with _open_decompressed(part) as source:
        return sum(map(len, iter(lambda: source.read(_BUFFER_BYTES), b"")))


def _get_uncompressed_sizes(spark: SparkSession, parts: Sequence[str]) -> list[int]:
    """Return each part's uncompressed byte size. Executors measure gzip parts, whose size field wraps at 4 GB."""
    gzip_parts = [part for part in parts if part.endswith(_GZIP)]
    sc = spark.sparkContext
    measured_sizes = (
        dict(
            zip(
                gzip_parts,
                sc.parallelize(gzip_parts).map(_get_uncompressed_size).collect(),
            )
        )
        if gzip_parts
        else {}
    )
    return [
        measured_sizes[part] if part in measured_sizes else os.path.getsize(part)
        for part in parts
    ]


def _copy_part_at_offset(output_path: str, offset: int, part: str) -> None:
    """Copy a part into the output file at a byte offset. Idempotent, so task retries are safe."""
    with _open_decompressed(part) as source, open(output_path, "r+b") as target:
        target.seek(offset)
        shutil.copyfileobj(source, target, _BUFFER_BYTES)


def concatenate_parts(
    spark: SparkSession, parts_by_file: Mapping[StagedFile, Sequence[str]]
) -> None:
    """Concatenate parts, in order, into empty staged files. Each process holds at most one buffer in memory.

    On a mounted disk, tasks write the parts at their offsets in parallel. Other file systems allow only one
    writer per file, so the parts are streamed through the driver. ``*.gz`` parts are decompressed on the fly.
    """
    if copy_tasks := [
        task for file, parts in parts_by_file.items() for task in file.lay_out(parts)
    ]:
        spark.createDataFrame(
            copy_tasks, "joined string, start bigint, part string"
        ).foreach(lambda row: _copy_part_at_offset(*row))


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[StagedFile]:
    """Yield an empty ``StagedFile`` for ``target``, and delete it on exit unless it was published.

    The staging path is fixed, so leftovers from a killed job are overwritten. Concurrent writers are not supported.
    """
    if files.exists(spark, target) and files.is_folder(spark, target):
        raise IsADirectoryError(f"A file cannot take the place of the folder {target}")
    staged_file = StagedFile(spark, target)
    staged_file.write(b"")
    try:
        yield staged_file
    finally:
        staged_file.discard()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small UTF-8 text file."""
    with staged(spark, path) as staged_file:
        staged_file.write(text.encode("utf-8"))
        staged_file.go_live()
