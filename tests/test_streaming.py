"""Streaming and incremental tables produce the same results regardless of batching, restarts and replays."""

import datetime as dt
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from punctual.learning.models import DelayModel
from punctual.plans import refresh, refresh_sql, streams, streams_sql
from punctual.plans.catalog import JOBS
from punctual.plans.features import build_basic_features
from punctual.sources.batches import FOLDERS_PER_DATE, AppendTable, UpsertTable
from punctual.sources.files import MissingInputError
from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace
from punctual.streaming.deliveries import Deliveries, read_visit_stream
from punctual.streaming.increments import RunFeatures
from punctual.streaming.live_tables import (
    EnrichedVisits,
    LatestVisits,
    RouteHourDelays,
    RunStates,
)
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    in_parallel,
    run_duckdb_query,
    get_reference_sql,
)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (EnrichedVisits, streams_sql.STREAM_ENRICH_VISITS),
        (RouteHourDelays, streams_sql.STREAM_ROUTE_HOUR_DELAYS),
        (LatestVisits, streams_sql.STREAM_UPSERT_LATEST_VISITS),
        (RunStates, streams_sql.STREAM_RUN_STATE),
    ],
    ids=["enriched", "route hours", "latest", "run states"],
)
def test_recovers_from_crash_between_write_and_checkpoint_commit(
    spark, odd_dir, tmp_path, kind, sql
):
    data = InputTables(spark, odd_dir)
    workspace = Workspace(spark, tmp_path / "out")
    landing = tmp_path / "landing"
    visits = pq.read_table(data.path("stop_visits"))
    landing.mkdir()
    pq.write_table(visits[:400], landing / "a.parquet")
    pq.write_table(visits[400:800], landing / "b.parquet")
    stream_df = read_visit_stream(spark, str(landing), files_per_batch=1)
    kind(data, workspace).catch_up(stream_df)

    # Simulate the crash: the second batch is written, but its commit is missing from the checkpoint.
    for name in ("1", ".1.crc"):
        (tmp_path / "out" / "checkpoints" / kind.name / "commits" / name).unlink()
    pq.write_table(visits[800:], landing / "c.parquet")
    restarted_table = kind(data, workspace)
    query = restarted_table.start(stream_df)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    assert_same_rows(restarted_table.read(), run_duckdb_query(sql, odd_dir))


def test_existing_table_fails_to_start_without_checkpoint(spark, odd_dir, tmp_path):
    live_table = LatestVisits(InputTables(spark, odd_dir), Workspace(spark, tmp_path))
    live_table.table.put(0, live_table.data.visits)
    with pytest.raises(MissingInputError, match="without its checkpoint"):
        live_table.start(read_visit_stream(spark, odd_dir))


def test_partitioned_log_is_replayed_in_multiple_batches(spark, odd_dir, tmp_path):
    InputTables(spark, odd_dir).visits.write.partitionBy("service_date").parquet(
        str(tmp_path / "stop_visits.parquet")
    )
    latest_df = streams.stream_upsert_latest_visits(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_same_rows(
        latest_df, run_duckdb_query(streams_sql.STREAM_UPSERT_LATEST_VISITS, odd_dir)
    )
    assert len(list((tmp_path / "out" / LatestVisits.name).glob("batch-*"))) >= 3


INCREMENTAL_JOBS = [name for name in JOBS if name.startswith("stream_")] + [
    "refresh_stop_hour_history"
]
INCREMENTAL_CASES = [(name, files) for name in INCREMENTAL_JOBS for files in (1, 2, 3)]


@pytest.fixture(scope="module")
def regrown(spark, odd_dir, tmp_path_factory):
    """Run each job, add a file to its input log and rerun it. Yield a lookup for the result and output directory."""
    root = tmp_path_factory.mktemp("growing")
    visits = pq.read_table(f"{odd_dir}/stop_visits.parquet")
    other_tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name != "stop_visits"
    }

    def run_twice(name, files):
        case_dir = root / f"{name}-{files}"
        run_job = partial(
            JOBS[name],
            spark,
            write_tables(case_dir, **other_tables),
            str(case_dir / "out"),
        )
        (case_dir / "stop_visits.parquet").mkdir()
        for index in range(files):
            pq.write_table(
                visits[200 * index :][:200],
                case_dir / "stop_visits.parquet" / f"{index}.parquet",
            )
        run_job()
        pq.write_table(
            visits[200 * files :], case_dir / "stop_visits.parquet" / "new.parquet"
        )
        return run_job()

    with in_parallel(
        spark, {case: partial(run_twice, *case) for case in INCREMENTAL_CASES}
    ) as futures:
        yield lambda name, files: (
            futures[name, files].result(),
            root / f"{name}-{files}" / "out",
        )


@pytest.mark.parametrize(("name", "files"), INCREMENTAL_CASES)
def test_rerun_ingests_new_log_files(spark, odd_dir, regrown, name, files):
    actual, output_dir = regrown(name, files)
    compared_columns = [
        column for column in actual.column_names if column != "new_visits"
    ]
    if sql := get_reference_sql(name):
        expected = run_duckdb_query(sql, odd_dir)
    else:
        model = DelayModel.load(spark, str(output_dir / streams.STREAM_MODEL))
        expected = model.score(build_basic_features(InputTables(spark, odd_dir)))
    assert_same_rows(actual.select(compared_columns), expected.select(compared_columns))


def test_rewritten_log_delivers_each_visit_exactly_once(spark, odd_dir, tmp_path):
    visits = pq.read_table(f"{odd_dir}/stop_visits.parquet")
    deliveries = Deliveries(
        InputTables(spark, str(tmp_path)), Workspace(spark, tmp_path / "out")
    )
    for delivery_count, rows in enumerate((visits[:300], visits), start=1):
        pq.write_table(rows, tmp_path / "stop_visits.parquet")
        assert deliveries.take_new() == deliveries.take_new() == delivery_count
    assert_same_rows(
        deliveries.read(1).select("visit_id"), visits[300:].select(["visit_id"])
    )


def test_rows_scanned_for_late_data_stay_bounded_as_batches_accumulate(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "day")
    input_files = []
    for batch_id in range(31):
        day = F.date_add(
            F.lit(dt.date(2025, 1, 1)), F.when(F.col("id") == 0, 0).otherwise(batch_id)
        )
        df = table.put(
            batch_id, spark.range(0, 1000, numPartitions=1).withColumn("day", day)
        )
        if batch_id in (3, 30):
            input_files.append(
                [
                    path.removeprefix("file:")
                    for path in table.touched_by(df, ["day"]).inputFiles()
                ]
            )
    early_count, final_count = (
        sum(pq.read_metadata(path).num_rows for path in paths) for paths in input_files
    )
    assert (
        len({path.split("/")[-3] for path in input_files[1]}) <= FOLDERS_PER_DATE
        and final_count < 1.1 * early_count
    )
    assert sorted(
        index_by_key(table.read().groupBy("day").count(), "day", "count").values()
    ) == [999] * 30 + [1030]


def test_upserts_ignore_incomplete_and_duplicate_batches_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("punctual.sources.batches.FOLDERS_PER_DATE", 2)
    table = UpsertTable(spark, str(tmp_path), ["key"])

    def merge_batch(batch_id, *rows):
        batch_df = spark.createDataFrame(rows, "key string, total long")
        table.merge(
            batch_id,
            batch_df,
            lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
        )

    merge_batch(0, ("a", 1), ("b", 1))
    (tmp_path / "batch-00000002").mkdir()
    (tmp_path / "batch-00000002" / "part-0.parquet").write_text(
        "made-up remains of a broken write"
    )
    assert index_by_key(table.read(), "key", "total") == {"a": 1, "b": 1}

    merge_batch(2, ("a", 10), ("c", 10))
    merge_batch(2, ("a", 10), ("c", 10))
    with pytest.raises(ValueError, match="cannot follow"):
        merge_batch(1, ("a", 5))
    merge_batch(3, ("b", 100))
    assert index_by_key(table.read(), "key", "total") == {"a": 11, "b": 101, "c": 10}
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch-00000003"
    }


def test_writer_deletes_only_its_own_superseded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("punctual.sources.batches.FOLDERS_PER_DATE", 2)
    monkeypatch.setattr("punctual.sources.batches.GRACE_BATCHES", 2)
    hot_date = dt.date(2025, 3, 3)
    cold_date = dt.date(2025, 1, 6)
    previous_writer, current_writer = (
        UpsertTable(spark, str(tmp_path), ["day"], "day") for _ in range(2)
    )

    def write_batch(writer, batch_id, *days):
        writer.put(
            batch_id,
            spark.createDataFrame(
                [(day, batch_id) for day in days], "day date, version int"
            ),
        )

    write_batch(previous_writer, 0, hot_date)
    write_batch(current_writer, 1, hot_date, cold_date)
    snapshot_df = current_writer.read()
    for batch_id in range(2, 7):
        write_batch(current_writer, batch_id, hot_date)
        if batch_id == 3:
            assert index_by_key(snapshot_df, "day", "version") == {
                hot_date: 1,
                cold_date: 1,
            }
    assert index_by_key(current_writer.read(), "day", "version") == {
        hot_date: 6,
        cold_date: 1,
    }
    assert sorted(
        int(week.parent.name[-1]) for week in tmp_path.glob("batch-*/stored_week=*")
    ) == [0, 1, 4, 5, 6]


@pytest.mark.parametrize(
    "name", ["backfill_weather_archive", "refresh_stop_hour_history"]
)
def test_merge_is_idempotent(spark, odd_dir, tmp_path, name):
    for _ in range(2):
        merged_df = getattr(refresh, name)(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        merged_df, run_duckdb_query(getattr(refresh_sql, name.upper()), odd_dir)
    )


def test_late_arriving_visits_rewrite_only_affected_partitions(
    spark, odd_dir, tmp_path
):
    visits_df = InputTables(spark, odd_dir).visits
    table = RunFeatures(Workspace(spark, tmp_path))
    date = F.col("service_date")
    is_late = (date == dt.date(2025, 7, 4)) | (
        (date == dt.date(2025, 1, 13)) & (F.col("stop_sequence") % 2 == 0)
    )

    table.create(visits_df.filter(~is_late))
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.repair(visits_df.filter(is_late))

    changed_partitions = {
        path.split("/")[-2] for path in files_before ^ set(table.read().inputFiles())
    }
    assert changed_partitions == {"service_date=2025-01-13", "service_date=2025-07-04"}
    expected = run_duckdb_query(refresh_sql.REFRESH_LATE_SERVICE_DATES, odd_dir).drop(
        "rewritten"
    )
    assert_same_rows(table.read().select(*expected.column_names), expected)
