"""Tests for scoring scheduled stop times: raw feeds with string IDs and next-day forecasts."""

import datetime as dt
from functools import partial

import pytest

from punctual.plans import forecasts, models
from punctual.plans.shared_sql import LABELLED_VISITS
from punctual.sources.files import MissingInputError
from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace
from tests.odd_tables import generate_edge_case_tables, make_rows, write_tables
from tests.support import (
    assert_same_rows,
    read_geojson_collection,
    in_parallel,
    compute_rank_auc,
    run_duckdb_query,
)

# Synthetic test data. Both feeds use the same IDs for different entities.
FEEDS = {
    (1, "stops.txt"): [
        "stop_id,stop_name,stop_lat,stop_lon",
        "007,Bond,41.8781,-87.6298",
        "7,,41.9781,-87.6298",
        "A,Annex,,",
        "007,Second,0,0",
    ],
    (1, "routes.txt"): ["route_id,route_short_name,route_type", "r,Red,1"],
    (1, "trips.txt"): ["trip_id,route_id,direction_id", "b,r,1"],
    (1, "transfers.txt"): ["from_stop_id,to_stop_id", "7,"],
    (1, "stop_times.txt"): [
        "trip_id,stop_id,stop_sequence,arrival_time",
        "b,A,4,25:00:00",
        "b,007,1,08:00:00",
        "b,A,2,8:05",
        "b,7,2,08:10:00",
        "B,007,5,08:59:00",
    ],
    (2, "stop_times.txt"): [
        "trip_id,stop_id,stop_sequence,arrival_time",
        "b,7,1,12:00:00",
    ],
}


@pytest.fixture(scope="module")
def finished(spark, small_dir, empty_dir, tmp_path_factory):
    """Yield a function that returns a job's result and output directory by name."""
    output_dir = tmp_path_factory.mktemp("forecasts")
    feed_lines = [
        (*key, line_no, line)
        for key, lines in FEEDS.items()
        for line_no, line in enumerate(lines, 1)
    ]
    feeds_dir = write_tables(
        output_dir / "in",
        **{
            **generate_edge_case_tables(),
            "feed_lines": make_rows("feed_lines", *feed_lines),
        },
    )
    job_specs = {
        "feeds": (forecasts.run_feed_end_to_end, feeds_dir),
        "forecast": (forecasts.forecast_next_day_delays, small_dir),
        "no feeds": (forecasts.run_feed_end_to_end, empty_dir),
        "no forecast": (forecasts.forecast_next_day_delays, empty_dir),
    }
    jobs = {
        name: partial(job, spark, data_dir, str(output_dir / name))
        for name, (job, data_dir) in job_specs.items()
    }
    with in_parallel(spark, jobs) as futures:
        yield lambda name: (futures[name].result(), output_dir / name)


def test_ids_join_as_strings_within_each_feed(spark, finished):
    workspace = Workspace(spark, finished("feeds")[1])
    calls_df = workspace.read(forecasts.FEED_CALLS).selectExpr(
        "feed_id",
        "row_pos",
        "trip_id",
        "stop_id",
        "hour",
        "string(date)",
        "stop_name",
        "route_name",
        "is_transfer_hub",
        "round(segment_length, 1)",
        "stop_sequence_norm",
        "is_last_stop",
    )
    assert sorted(calls_df.collect()) == [
        (1, 0, "B", "007", 8, "2025-01-01", "Bond", None, 0, 0.0, 0.0, 1),
        (1, 1, "b", "007", 8, "2025-01-13", "Bond", "Red", 0, 0.0, 0.0, 0),
        (1, 3, "b", "7", 8, "2025-02-06", None, "Red", 1, 11.1, 0.25, 0),
        (1, 4, "b", "A", 1, "2025-02-18", "Annex", "Red", 0, 0.0, 0.75, 1),
        (2, 0, "b", "7", 12, "2025-01-01", None, None, 0, 0.0, 0.0, 1),
    ]
    assert workspace.read(forecasts.REPEATED_IDS).collect() == [(1, "stops", "007", 2)]


def test_publishes_one_geojson_collection_per_feed(finished):
    points, output_dir = finished("feeds")
    assert sorted(
        zip(*points.select(["stop_id", "stop_name", "calls"]).to_pydict().values())
    ) == [
        ("007", "Bond", 2),
        ("7", "Unknown", 1),
    ]
    first_feed, second_feed = (
        read_geojson_collection(
            output_dir / models.PUBLISHED / "feeds" / f"feed_id={feed}"
        )
        for feed in (1, 2)
    )
    published = {
        feature["properties"]["stop_id"]: feature["properties"]["delay_probability"]
        for feature in first_feed["features"]
    }
    assert published == {
        row["stop_id"]: round(row["delay_probability"], 3) for row in points.to_pylist()
    }
    assert second_feed == {"type": "FeatureCollection", "features": []}


def test_publish_step_raises_when_model_is_missing(spark, finished, tmp_path):
    flow = forecasts.build_feed_flow(
        InputTables(spark, str(tmp_path)),
        Workspace(spark, finished("feeds")[1]),
        str(tmp_path),
    )
    with pytest.raises(MissingInputError, match="model is missing"):
        flow.run(first="publish")


def test_forecast_covers_timetable_and_meets_auc_on_past_visits(finished, small_dir):
    forecast, output_dir = finished("forecast")
    calls_sql = f"""
        SELECT DISTINCT trip_id, stop_sequence, arrival_time, stop_id, stop_hour_avg_delay
        FROM (SELECT *, try_cast(arrival_time[:2] AS int) % 24 AS hour FROM stop_times)
        LEFT JOIN (SELECT stop_id, hour, avg(delayed) AS stop_hour_avg_delay FROM ({LABELLED_VISITS}) GROUP BY ALL)
        USING (stop_id, hour)
        WHERE regexp_full_match(arrival_time, '[0-9][0-9]:[0-9][0-9]:[0-9][0-9]')
    """
    expected = run_duckdb_query(calls_sql, small_dir)
    visits = run_duckdb_query("FROM stop_visits", small_dir).to_pandas()
    assert_same_rows(forecast.select(expected.column_names), expected)
    assert (
        output_dir
        / forecasts.FORECAST
        / f"service_date={visits.service_date.max() + dt.timedelta(1)}"
    ).is_dir()
    scored_visits = visits.dropna(subset="delay_minutes").merge(
        forecast.to_pandas(), on=expected.column_names[:4]
    )
    assert (
        compute_rank_auc(
            scored_visits.delay_minutes > 5, scored_visits.delay_probability
        )
        > 0.62
    )


@pytest.mark.parametrize("name", ["feeds", "forecast"])
def test_empty_input_returns_empty_result_with_same_columns(finished, name):
    result = finished(f"no {name}")[0]
    assert (
        result.num_rows == 0 and result.column_names == finished(name)[0].column_names
    )
