"""Training data as cached blocks of bin codes, for iterative jobs that make on the order of a thousand passes.

This is the library's only use of RDDs: a pass has no query plan to optimize, and planning would take longer
than running it on a small cluster's share of the data. Each row takes one byte per feature.
"""

from __future__ import annotations

import gc
import math
import pickle
import socket
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from punctual.functions.numbers import SEED, seeded_hash
from punctual.kernels import cache_per_worker
from punctual.learning.bins import Bins, cast_split_inputs
from punctual.learning.matrix import KEY_COLUMN, LABEL_COLUMN, TrainingSet
from punctual.sources import files

# (fold shared by all rows in the block, bin codes, labels, pseudorandom hash per row)
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
Kernel = TypeVar("Kernel")

BLOCK_ROWS = 1 << 15

# Blocks are already raw bytes in the JVM, so serializing them would only add a copy.
STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Keep partitions large enough to justify a task but small enough to cache.
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 2_000_000

# Maximum number of partial sums that any task or the driver receives.
_FAN_IN = 64


def _prepare_for_short_tasks() -> None:
    """Remove two sources of latency in this Python worker, each of which takes longer than a small pass.

    ``TCP_NODELAY`` avoids a 40 ms delay on the last packet of every response, and ``gc.freeze`` stops the
    garbage collector from scanning all imported libraries.
    """
    if gc.get_freeze_count() < len(sys.modules):
        for connection in (
            obj for obj in gc.get_objects() if type(obj) is socket.socket
        ):
            with suppress(OSError):
                connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, True)
        gc.freeze()


@dataclass(frozen=True)
class Blocks:
    """A training set's blocks, the bins used to encode them, and the approximate row count per task."""

    spark: SparkSession
    rdd: RDD
    bins: Bins
    task_rows: int
    _kernels: dict = field(default_factory=dict)

    def kernel(self, kind: Callable[[Bins], Kernel]) -> Callable[[], Kernel]:
        """Return a getter that tasks call for ``kind(bins)``. The kernel is sent once per worker, not on every pass."""
        bins = self.bins

        def build_kernel() -> Kernel:
            _prepare_for_short_tasks()
            return kind(bins)

        return self._kernels.get(kind) or self._kernels.setdefault(
            kind, cache_per_worker(self.spark, build_kernel)
        )


def _tasks_per_fold(rows: int, folds: int, cores: int) -> int:
    """Return the task count per fold, rounded up to full waves so no pass waits on a mostly idle final wave."""
    tasks_per_wave = max(1, min(cores, rows // _MIN_TASK_ROWS) // folds)
    return tasks_per_wave * max(
        1, math.ceil(rows / (folds * tasks_per_wave * _MAX_TASK_ROWS))
    )


@contextmanager
def as_blocks(
    training: TrainingSet, bins: Bins, categories: Sequence[str] = (), folds: int = 1
) -> Iterator[Blocks]:
    """Encode and evenly repartition the rows, keeping them cached and checkpointed until the context exits.

    Only encoded data is shuffled, in small chunks of rows that go to the same partition.
    With multiple ``folds``, each partition holds a single ``fold``, so its task can skip the fits that hold it out.
    """
    df = training.rows
    spark = training.rows.sparkSession
    tasks_per_fold = _tasks_per_fold(
        training.size, folds, spark.sparkContext.defaultParallelism
    )
    row_hash = seeded_hash(
        "ticket",
        SEED,
        *(name for name in (KEY_COLUMN, "sample_no") if name in df.columns),
    )
    fold = F.col("fold") if folds > 1 else F.lit(0)
    input_cols = cast_split_inputs(training.features, categories)
    partition_id = (fold + folds * F.pmod(row_hash, F.lit(tasks_per_fold))).cast("int")
    input_df = df.select(
        *input_cols,
        LABEL_COLUMN,
        partition_id.alias("_task"),
        row_hash.alias("_ticket"),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches):
            labels, row_hashes = batch[LABEL_COLUMN].to_numpy().astype(np.int8), batch[
                "_ticket"
            ].to_numpy().view(np.uint64)
            codes, sort_order = bins.encode(batch), batch["_task"].to_numpy().argsort(
                kind="stable"
            )
            partition_ids, starts = np.unique(
                batch["_task"].to_numpy()[sort_order], return_index=True
            )
            chunks = [
                pickle.dumps(
                    (
                        partition_id % folds,
                        codes.take(row_indices, axis=1),
                        labels[row_indices],
                        row_hashes[row_indices],
                    )
                )
                for partition_id, row_indices in zip(
                    partition_ids.tolist(), np.split(sort_order, starts[1:])
                )
            ]
            yield pa.record_batch({"task": partition_ids, "parcel": chunks})

    partitioned_df = input_df.mapInArrow(
        encode_batches, "task int, parcel binary"
    ).repartitionById(folds * tasks_per_fold, "task")
    rdd = (
        partitioned_df.rdd.map(lambda row: pickle.loads(row.parcel))
        .mapPartitions(_assemble_blocks)
        .persist(STORAGE)
    )
    files.mark_for_checkpoint(spark, rdd)
    try:
        rdd.count()
        yield Blocks(spark, rdd, bins, training.size // (folds * tasks_per_fold))
    finally:
        files.unpersist_rdd(spark, rdd)


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``BLOCK_ROWS`` rows. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows > BLOCK_ROWS:
            yield buffer.slice(0, BLOCK_ROWS)
            buffer = buffer.slice(BLOCK_ROWS)
    if buffer:
        yield buffer


def _assemble_blocks(parcels: Iterable[Block]) -> Iterator[Block]:
    """Combine one partition's chunks into blocks of about ``BLOCK_ROWS`` rows."""
    buffer, row_count = [], 0
    for chunk in parcels:
        buffer.append(chunk)
        row_count += len(chunk[2])
        if row_count >= BLOCK_ROWS:
            yield _concat_chunks(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield _concat_chunks(buffer)


def _concat_chunks(parcels: Sequence[Block]) -> Block:
    folds, *columns = zip(*parcels)
    return folds[0], *(np.concatenate(column, axis=-1) for column in columns)


def sum_over(
    items: RDD,
    add: Callable[[np.ndarray, object], None],
    shape: Sequence[int],
    kind: type,
) -> np.ndarray:
    """Accumulate items into one array per partition with ``add``, in a single pass, and return the arrays' sum."""

    def sum_partition(partition: Iterable) -> list[tuple[np.ndarray, np.ndarray]]:
        sums = np.zeros(shape, kind)
        for item in partition:
            add(sums, item)
        # Most sums are 0 at deep tree levels, so send only a bitmask and the nonzero values.
        nonzero_mask = sums != 0
        return [(np.packbits(nonzero_mask), sums.take(np.flatnonzero(nonzero_mask)))]

    def merge(
        acc: np.ndarray, partial_sum: np.ndarray | tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        if not isinstance(partial_sum, tuple):
            return acc + partial_sum
        acc.ravel()[
            np.flatnonzero(np.unpackbits(partial_sum[0]).view(bool))
        ] += partial_sum[1]
        return acc

    partial_sums = items.mapPartitions(sum_partition)
    num_partitions = items.getNumPartitions()
    if num_partitions <= _FAN_IN:
        return reduce(merge, partial_sums.collect(), np.zeros(shape, kind))
    return partial_sums.treeAggregate(
        np.zeros(shape, kind),
        merge,
        merge,
        math.ceil(math.log(num_partitions, _FAN_IN)),
    )
