"""Tests that chunked scans exactly match a sequential loop over each group."""

import random

import pytest
from pyspark.sql import functions as F

from punctual.operators import ordered
from tests.support import index_by_key, settings


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    group_sizes = {
        "hot": 900,
        "warm": 70,
        "lone": 1,
        **{f"short{n}": 9 for n in range(20)},
    }
    keys = [key for key, size in group_sizes.items() for _ in range(size)]
    records = [
        (key, rng.randrange(4), rng.choice([None, None, rng.randrange(-50, 50)]))
        for key in keys
    ]
    return [
        (row_id, *row) for row_id, row in enumerate(rng.sample(records, len(records)))
    ]


def compute_expected_with_loop(rows):
    expected = {}
    for key in {row[1] for row in rows}:
        group = sorted(
            (sort_key, row_id, value)
            for row_id, row_key, sort_key, value in rows
            if row_key == key
        )
        non_null_values = [value for *_, value in group if value is not None]
        prior_values, prefix_sums = [], []
        for position, (_, row_id, value) in enumerate(group):
            previous_row = (group[position - 1][2],) if position else None
            last_non_null = prior_values[-1] if prior_values else None
            extrema = (
                min(prior_values, default=None),
                max(non_null_values, default=None),
                max(prefix_sums, default=None),
            )
            expected[row_id] = (
                position,
                sum(prior_values),
                previous_row,
                last_non_null,
                *extrema,
            )
            prefix_sums.append(sum(prior_values))
            prior_values += [] if value is None else [value]
    return expected


@pytest.mark.parametrize(
    ("limit", "long_keys"), [(50_000, None), (50, {"hot", "warm"})]
)
def test_scan_matches_sequential_loop(spark, rows, limit, long_keys):
    df = spark.createDataFrame(rows, "id int, key string, place int, value int")
    value_col = F.col("value")
    first_pass = {
        "position": ordered.count_before(),
        "sum": ordered.sum_before(value_col),
        "before": ordered.previous_row("value"),
        "last": ordered.last_before(value_col),
        "least": ordered.min_before(value_col),
        "greatest": ordered.group_max(value_col),
    }
    second_pass = {"peak": ordered.max_before(F.col("sum"))}
    with settings(spark, {ordered.LONG_GROUP_SETTING: limit}):
        groups = ordered.SkewAwareGroups.of(df, ["key"])
    scanned_df = groups.scan(df, ["place", "id"], first_pass, second_pass)

    assert (
        groups.long_keys and {row.key for row in groups.long_keys.collect()}
    ) == long_keys
    assert set(scanned_df.columns) == {*df.columns, *first_pass, *second_pass}
    assert index_by_key(
        scanned_df, "id", *first_pass, *second_pass
    ) == compute_expected_with_loop(rows)


def test_row_index_is_contiguous_across_partitions(spark, rows):
    df = spark.createDataFrame(rows, "id int, key string, place int, value int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        indexed_df = ordered.with_row_index(df, ["value", "id"], "position")
    sorted_rows = sorted(rows, key=lambda row: (row[3] is not None, row[3], row[0]))
    assert len(indexed_df.inputFiles()) > 1
    assert index_by_key(indexed_df, "id", "position") == {
        row[0]: position for position, row in enumerate(sorted_rows)
    }


def test_selects_rows_at_positions_across_chunks(spark):
    df = spark.range(1000).select(
        (F.col("id") < 997).alias("large"), (F.col("id") * 3).alias("value")
    )

    def get_positions(group_size):
        return F.array(F.lit(0), group_size - 1, F.lit(500), F.lit(500))

    selected_df = ordered.select_rows_at_positions(
        df, ["large"], ["value"], F.floor(F.col("value") / 100), get_positions
    )
    assert sorted(selected_df.collect()) == [
        (False, 2991, 0),
        (False, 2997, 1),
        (True, 0, 0),
        (True, 1500, 2),
        (True, 1500, 3),
        (True, 2988, 1),
    ]
