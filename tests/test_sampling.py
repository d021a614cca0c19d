"""Tests that samples, splits and sketches meet their size and accuracy guarantees regardless of row order."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from punctual.operators.sampling import sample_exact_size
from punctual.plans import network, reports
from punctual.plans.shared_sql import LABELLED_VISITS
from tests.odd_tables import DATES, make_rows, write_tables
from tests.support import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize(
    ("available", "size"), [(0, 5), (3, 5), (5000, 1), (5000, 700)]
)
def test_sample_has_exact_size_and_is_order_independent(spark, available, size):
    df = spark.range(available)
    sample = sample_exact_size(df, "id", size).toArrow()
    assert len(set(sample["id"].to_pylist())) == min(available, size)
    assert_same_rows(
        sample_exact_size(df.repartition(5, -F.col("id")), "id", size), sample
    )


def test_trip_sample_includes_all_rows_of_sampled_trips(spark, small_dir):
    sample = network.sample_whole_trips(spark, small_dir).toArrow()
    sampled_trip_ids = set(sample["trip_id"].to_pylist())
    trip_count = run_duckdb_query(
        "SELECT DISTINCT trip_id FROM stop_times", small_dir
    ).num_rows
    assert abs(len(sampled_trip_ids) - trip_count / 10) <= 1 + 1.2 * math.sqrt(
        trip_count
    )
    assert_same_rows(
        sample,
        run_duckdb_query(
            f"FROM stop_times WHERE trip_id IN {tuple(sampled_trip_ids)}", small_dir
        ),
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write two route-hour groups: one whose cardinality far exceeds the sketch capacity, and a very small one."""
    delays = np.random.default_rng(0).exponential(2000, 60_000).astype(int) - 5
    visits = [
        {
            "visit_id": n,
            "trip_id": n // 2,
            "service_date": DATES[4 + n % 2],
            "stop_id": 7 * n % 50_000,
            "arrival_time": "32:00:00",
            "delay_minutes": int(delay),
        }
        for n, delay in enumerate(delays)
    ]
    trips = make_rows(
        "trips",
        *[
            (trip_id, "trunk" if trip_id > 1 else "shuttle")
            for trip_id in range(29_000)
        ],
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"), stop_visits=visits, trips=trips
    )


@pytest.mark.parametrize("folder", ["odd_dir", "crowded_dir"])
def test_approx_coverage_is_within_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts_sql = """
        SELECT route_id, date_trunc('month', service_date)::DATE AS month_start, count(*) AS visits,
               count(DISTINCT stop_id) AS stops, count(DISTINCT trip_id) AS trips,
               count(DISTINCT (trip_id, service_date)) AS runs
        FROM stop_visits JOIN trips USING (trip_id) GROUP BY ALL
    """
    estimates = reports.approx_route_coverage(spark, data_dir).toPandas()
    joined = estimates.merge(
        run_duckdb_query(exact_counts_sql, data_dir).to_pandas(), how="outer"
    )
    for metric in ("stops", "trips", "runs"):
        np.testing.assert_allclose(
            joined[f"approx_{metric}"], joined[metric], rtol=0.03, equal_nan=False
        )


@pytest.mark.parametrize("folder", ["odd_dir", "crowded_dir"])
def test_approx_percentiles_are_within_rank_error(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    visits = run_duckdb_query(
        f"FROM ({LABELLED_VISITS}) JOIN trips USING (trip_id)", data_dir
    ).to_pandas()
    groups = visits.groupby(["route_id", "hour"])
    percentile_rows = reports.approx_delay_percentiles(spark, data_dir).collect()
    assert len(percentile_rows) == groups.ngroups
    for row in percentile_rows:
        delays = groups.get_group((row.route_id, row.hour)).delay_minutes.to_numpy()
        assert (row.visits, row.max_delay) == (len(delays), delays.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in delays
            assert (delays < estimate).sum() <= (quantile + 0.005) * len(delays) + 1
            assert (delays <= estimate).sum() >= (quantile - 0.005) * len(delays) - 1
