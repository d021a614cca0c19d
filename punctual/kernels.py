"""Spark helpers for array kernels: per-worker caching and iteration over groups that span record batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for kernels that calls ``factory`` once per Python worker and caches the result.

    Everything ``factory`` captures is broadcast, so it must be bounded in size (a vocabulary, for example).
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = pickle.loads(state["build"])()
        return state["built"]

    return get_or_create


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by an integer column, yielding each key with a stream of batches of any length."""

    def iter_key_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(iter_key_slices(), lambda batch_slice: batch_slice[key][0].as_py())
