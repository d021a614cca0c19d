"""Apply array kernels to a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * SLICE_BYTES

Kernel = Callable[..., Sequence]


def _sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy()
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    return np.ones(len(column), np.int64)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``slice_size`` bytes or list items, plus one overflow row."""
    for batch in batches:
        row_sizes = sum(_sizes(column).astype(np.int64) for column in batch.columns)
        slice_starts = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // slice_size, return_index=True
        )[1]
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to batches split by ``slice_batches``.

    Spark's Arrow batches are copied several times in both the JVM and Python, so this sets a small batch
    size limit on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    return df.mapInArrow(
        lambda batches: func(slice_batches(batches, slice_size)), schema
    )


def expand_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    kernel: Kernel,
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each row to zero or more rows, replacing ``input_cols`` with the columns in ``schema``.

    ``kernel`` receives one Arrow array per input column. It returns the source row index of each output
    row (or None for a one-to-one mapping), followed by the output columns.
    """
    kernel_schema = StructType.fromDDL(schema)
    replaced_cols = {name.lower() for name in [*input_cols, *kernel_schema.names]}
    passthrough = [
        field for field in df.schema if field.name.lower() not in replaced_cols
    ]
    output_schema = StructType([*passthrough, *kernel_schema])
    arrow_types = to_arrow_schema(kernel_schema).types

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, *values = kernel(*(batch[name] for name in input_cols))
            arrays = [
                batch[f.name] if indices is None else batch[f.name].take(indices)
                for f in passthrough
            ]
            yield pa.record_batch(
                [*arrays, *map(pa.array, values, arrow_types)],
                names=output_schema.names,
            )

    return map_slices(df, apply_kernel, output_schema, slice_size)


def map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    kernel: Kernel,
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``input_cols`` with the columns in ``schema``. ``kernel`` returns one output row per input row."""
    return expand_rows(
        df, input_cols, lambda *columns: (None, *kernel(*columns)), schema, slice_size
    )
