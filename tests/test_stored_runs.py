"""Tests that visits bucketed by trip are summarised without being shuffled."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from punctual.operators.ordered import LONG_GROUP_SETTING
from punctual.plans.stored_runs import (
    ALL_JOIN_KEYS,
    STORE,
    run_summaries,
    summarise_stored_runs,
)
from punctual.plans.stored_runs_sql import SUMMARISE_STORED_RUNS
from punctual.sources.files import MissingInputError
from punctual.sources.tables import InputTables
from punctual.sources.trip_store import TripStore
from tests.support import assert_same_rows, get_final_plan, settings, run_duckdb_query


@pytest.fixture(scope="module")
def out(spark, odd_dir, tiny_dir, tmp_path_factory):
    """Return an output directory whose existing store was overwritten with the edge-case tables."""
    output_dir = tmp_path_factory.mktemp("stored") / "Sam's runs"
    for inputs in (InputTables(spark, tiny_dir), InputTables(spark, odd_dir)):
        TripStore.replace(str(output_dir / STORE), inputs.visit_log, inputs.trips)
    return output_dir


def test_replace_overwrites_both_tables_and_sorts_visits_by_run(spark, odd_dir, out):
    store = TripStore(spark, str(out / STORE))
    inputs = InputTables(spark, odd_dir)
    assert_same_rows(store.visits, inputs.visit_log)
    assert_same_rows(store.trips, inputs.trips)
    sort_cols = ["trip_id", "service_date", "stop_sequence", "visit_id"]
    visits = store.visits.select(
        "_metadata.file_name", "_metadata.row_index", *sort_cols
    ).toPandas()
    assert visits.groupby("trip_id").file_name.nunique().max() == 1
    assert visits.sort_values(["file_name", "row_index"]).equals(
        visits.sort_values(["file_name", *sort_cols])
    )


@pytest.mark.parametrize(
    "threshold", ["10m", -1], ids=["small stops", "nothing is small"]
)
def test_summaries_do_not_shuffle_visits_runs_or_trips(spark, odd_dir, out, threshold):
    with settings(
        spark, {ALL_JOIN_KEYS: False, "spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        summaries_df = run_summaries(
            TripStore(spark, str(out / STORE)), InputTables(spark, odd_dir).stops
        )
        plan = get_final_plan(summaries_df)
    plan_above_scan, visit_scan = re.match(r"(?s)(.*?)(FileScan[^\n]*)", plan).groups()
    assert "delay_minutes" in visit_scan and "Bucketed: true" in visit_scan
    assert "Window [" in plan_above_scan and "Exchange" not in plan_above_scan
    # Without broadcast, both sides of the stops join are shuffled by stop_id, then the result by trip_id.
    shuffle_keys = sorted(
        re.findall(r"Exchange hashpartitioning\((\w+)#\d+L, 8\)", plan)
    )
    assert shuffle_keys == (
        ["stop_id", "stop_id", "trip_id"] if threshold == -1 else []
    )
    assert plan.count("Exchange hashpartitioning") == len(shuffle_keys)


def test_summaries_need_only_store_and_stops_without_catalog_tables(
    spark, odd_dir, out, tmp_path
):
    for table in spark.catalog.listTables(pattern="punctual_*"):
        spark.sql(f"DROP TABLE {table.name}")
    shutil.copy(f"{odd_dir}/stops.parquet", tmp_path)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        summaries_df = summarise_stored_runs(
            spark, str(tmp_path), str(out), from_store=True
        )
    assert_same_rows(summaries_df, run_duckdb_query(SUMMARISE_STORED_RUNS, odd_dir))


def test_skewed_trips_are_excluded_from_buckets_without_changing_results(
    spark, odd_dir, tmp_path
):
    inputs = InputTables(spark, odd_dir)
    store = TripStore.replace(
        str(tmp_path), inputs.visit_log, inputs.trips, bucket_rows=90
    )
    assert (
        store.visits.groupBy("trip_id").count().agg(F.max("count")).first()[0]
        <= 90
        < store.heavy_visits.count()
    )
    with settings(spark, {LONG_GROUP_SETTING: 25}):
        assert_same_rows(
            run_summaries(store, inputs.stops),
            run_duckdb_query(SUMMARISE_STORED_RUNS, odd_dir),
        )


def test_failed_write_preserves_previous_store(spark, odd_dir, tmp_path):
    inputs = InputTables(spark, odd_dir)
    store_dir = str(tmp_path)

    def simulate_failed_write():
        failing_trips_df = inputs.trips.withColumn(
            "route_id", F.raise_error("made-up failure").cast("string")
        )
        with pytest.raises(Exception, match="made-up failure"):
            TripStore.replace(store_dir, inputs.visit_log.limit(5), failing_trips_df)

    simulate_failed_write()
    with pytest.raises(MissingInputError, match="unfinished"):
        run_summaries(TripStore(spark, store_dir), inputs.stops)
    TripStore.replace(store_dir, inputs.visit_log, inputs.trips)
    simulate_failed_write()
    assert_same_rows(
        run_summaries(TripStore(spark, store_dir), inputs.stops),
        run_duckdb_query(SUMMARISE_STORED_RUNS, odd_dir),
    )


def test_rewriting_store_from_itself_keeps_previous_version_readable(
    spark, odd_dir, tmp_path
):
    inputs = InputTables(spark, odd_dir)
    store_dir = str(tmp_path)
    batch_col = F.pmod("visit_id", F.lit(3))
    store = TripStore.replace(
        store_dir, inputs.visit_log.where(batch_col == 0), inputs.trips
    )
    for batch_id in (1, 2):
        previous_df = store.visits
        store = TripStore.replace(
            store_dir,
            previous_df.unionByName(inputs.visit_log.where(batch_col == batch_id)),
            store.trips,
        )
        assert_same_rows(previous_df, inputs.visit_log.where(batch_col < batch_id))
    assert_same_rows(store.visits, inputs.visit_log)
    assert_same_rows(store.trips, inputs.trips)
