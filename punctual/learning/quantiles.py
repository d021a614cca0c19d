"""Evenly spaced approximate quantiles for many columns in one pass. The rank error is at most half a step."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Spark's sketch sorts boxed values one by one. From this row count up, array sorting outweighs the transfer to Python.
_LARGE_INPUT_ROWS = 500_000

# Approximate number of values a task sorts per chunk, and the number of chunk summaries it merges before emitting.
_SORT_CHUNK_VALUES = 1 << 22
_CHUNKS_PER_MERGE = 32

# Values in ascending order and the number of rows each represents. Nulls are encoded as NaN and sort last.
_Summary = tuple[np.ndarray, np.ndarray]


def column_quantiles(
    rows: DataFrame, columns: Sequence[str], steps: int, n_rows: int
) -> list[tuple[list[float], bool]]:
    """Return, for each column, ``steps`` + 1 of its values from minimum to maximum and whether it has nulls or NaN.

    A column without values has no quantiles. ``n_rows`` is only used to choose the algorithm.
    """
    values = [f"nanvl(double(`{name}`), NULL)" for name in columns]
    return (
        _quantiles_by_sketch if n_rows < _LARGE_INPUT_ROWS else _quantiles_by_sorting
    )(rows, values, steps)


def _quantiles_by_sketch(
    rows: DataFrame, values: Sequence[str], steps: int
) -> list[tuple[list[float], bool]]:
    # Parse the percentiles from a string: a thousand literals per feature would take longer to plan than to run.
    percentiles = f"cast(split('{' '.join(str(step / steps) for step in range(steps + 1))}', ' ') AS array<double>)"
    agg_exprs = [
        f"struct(percentile_approx({v}, {percentiles}, {2 * steps}), any({v} IS NULL)) AS summary"
        for v in values
    ]
    return [
        (quantiles or [], bool(has_nulls))
        for quantiles, has_nulls in rows.selectExpr(*agg_exprs).first()
    ]


def _quantiles_by_sorting(
    rows: DataFrame, values: Sequence[str], steps: int
) -> list[tuple[list[float], bool]]:
    # Summaries are compressed twice, and each compression adds at most a quarter step of rank error.
    n_points = 4 * steps

    def summarize_chunk(chunk: pa.Table) -> list[_Summary]:
        ones = np.ones(len(chunk), np.int64)
        return [
            _compress_summary(np.sort(column.to_numpy()), ones, n_points)
            for column in chunk.columns
        ]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_summaries = map(summarize_chunk, _iter_chunks(batches))
        while buffer := list(islice(chunk_summaries, _CHUNKS_PER_MERGE)):
            for column_index, summaries in enumerate(zip(*buffer)):
                samples, counts = _compress_summary(
                    *_merge_summaries(summaries), n_points
                )
                yield pa.record_batch(
                    {
                        "number": np.full(len(samples), column_index),
                        "value": samples,
                        "count": counts,
                    }
                )

    def compute_quantiles(summaries: pa.Table) -> pa.Table:
        samples, counts = _merge_summaries(
            [(summaries["value"].to_numpy(), summaries["count"].to_numpy())]
        )
        cum_counts = counts[~np.isnan(samples)].cumsum()
        quantiles = pa.array(
            [samples[_quantile_indices(cum_counts, steps)]], pa.list_(pa.float64())
        )
        return pa.table(
            {
                "number": summaries["number"][:1],
                "quantiles": quantiles,
                "nulls": [len(cum_counts) < len(samples)],
            }
        )

    values_df = rows.selectExpr(
        *[
            f"{value} AS value{column_index}"
            for column_index, value in enumerate(values)
        ]
    )
    by_column = values_df.mapInArrow(
        summarize_partition, "number bigint, value double, count bigint"
    ).groupBy("number")
    quantiles_df = by_column.applyInArrow(
        compute_quantiles, "number bigint, quantiles array<double>, nulls boolean"
    )
    results = {row.number: (row.quantiles, row.nulls) for row in quantiles_df.collect()}
    return [
        results.get(column_index, ([], False)) for column_index in range(len(values))
    ]


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_values = [], 0
    for batch in batches:
        buffer.append(batch)
        n_values += batch.num_rows * batch.num_columns
        if n_values >= _SORT_CHUNK_VALUES:
            yield pa.Table.from_batches(buffer)
            buffer, n_values = [], 0
    if n_values:
        yield pa.Table.from_batches(buffer)


def _quantile_indices(cum_counts: np.ndarray, steps: int) -> np.ndarray:
    """Return the indices at which cumulative counts reach ``steps`` + 1 evenly spaced fractions of their total."""
    return (
        np.searchsorted(cum_counts, -(-cum_counts[-1] * np.arange(steps + 1) // steps))
        if len(cum_counts)
        else cum_counts
    )


def _compress_summary(
    values: np.ndarray, counts: np.ndarray, n_points: int
) -> _Summary:
    """Downsample to about ``n_points`` values, keeping the min and max. Dropped counts go to the next kept value."""
    n_non_null = np.searchsorted(values, np.nan)
    cum_counts = counts.cumsum()
    indices = np.union1d(
        _quantile_indices(cum_counts[:n_non_null], n_points), [len(values) - 1]
    )
    return values[indices], np.diff(cum_counts[indices], prepend=0)


def _merge_summaries(summaries: Iterable[_Summary]) -> _Summary:
    values, counts = map(np.concatenate, zip(*summaries))
    order = values.argsort(kind="stable")
    return values[order], counts[order]
