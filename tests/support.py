"""Shared test helpers for running SQL over a data directory and comparing tables."""

from __future__ import annotations

import gzip
import importlib
import importlib.util
import json
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from punctual.plans.catalog import JOBS
from punctual.sources.tables import COLUMNS

# Relative tolerance needed for the two distance methods to agree; all other values match far more closely.
TOLERANCE = 1e-7


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job's expected result, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by non-float columns first so that small floating-point differences do not affect the order."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list<{f.type.value_type}>" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert _get_column_types(tables[0]) == _get_column_types(
        tables[1]
    ), f"{_get_column_types(tables[0])} != {_get_column_types(tables[1])}"
    actual_sorted, expected_sorted = map(_sort_rows, tables)
    assert (
        actual_sorted.num_rows == expected_sorted.num_rows
    ), f"{actual_sorted.num_rows} rows instead of {expected_sorted.num_rows}"
    for name, actual_col, expected_col in zip(
        actual_sorted.column_names, actual_sorted.columns, expected_sorted.columns
    ):
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls in {name}"
        )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=TOLERANCE, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a small DataFrame into a dict mapping each key to a column value, or to a tuple for multiple columns."""
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:])
        for row in df.select(key, *columns).collect()
    }


def compute_rank_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from the rank sum of the positive examples."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_positives = is_positive.sum()
    return float(
        (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2)
        / (num_positives * (~is_positive).sum())
    )


def read_geojson_collection(collection_dir: Path) -> dict:
    """Concatenate and parse the GeoJSON part files listed in a collection's manifest.

    The manifest must list exactly the non-hidden files under the parts' directory, in sorted order.
    """
    parts = [
        collection_dir / part
        for part in json.loads((collection_dir / "_parts.json").read_text())
    ]
    assert parts == sorted(
        (path for path in parts[0].parent.rglob("[!._]*") if path.is_file()), key=str
    )
    chunks = [
        (
            gzip.decompress(part.read_bytes())
            if part.suffix == ".gz"
            else part.read_bytes()
        )
        for part in parts
    ]
    return json.loads("".join(chunk.decode("utf-8") for chunk in chunks))


def read_all_files(directory: Path) -> dict[Path, bytes]:
    """Recursively read every file in a directory, including hidden files."""
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def make_split_size_config(split_bytes: int) -> dict[str, int]:
    """Return Spark config that reads files in splits of ``split_bytes``, with multiple splits per task."""
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 8,
    }


@contextmanager
def in_parallel(
    spark: SparkSession, jobs: dict[object, Callable[[], DataFrame]]
) -> Iterator[dict[object, Future]]:
    """Submit jobs to a thread pool and yield futures for their results as Arrow tables.

    Jobs on small inputs spend most of their time waiting, so several run concurrently.
    """
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(lambda job: job().toArrow(), job)
            for name, job in jobs.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(df: DataFrame) -> list[int]:
    """Run a query and return the uncompressed size of each shuffle in bytes."""
    df.collect()
    shuffle_sizes = {}
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffle_sizes[node.id()] = node.metrics().apply("dataSize").value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return list(shuffle_sizes.values())
