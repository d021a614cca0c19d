"""Test features that are fitted on one set of visits and applied to another."""

import datetime as dt

import pytest

from punctual.operators.encoding import fit_one_hot_vocabulary, with_one_hot_encoding
from punctual.operators.history import with_delay_history, with_prior_delay_history
from punctual.operators.network import with_trip
from tests.support import index_by_key


@pytest.fixture
def trips(spark):
    return spark.createDataFrame(
        [(1, "R", 0)], "trip_id long, route_id string, direction_id int"
    )


@pytest.fixture
def visits(spark):
    observations = [(1, 1, 1), (1, 1, 0), (1, 2, 1), (9, 3, None), (1, 3, 1)]
    rows = [
        (visit_id, trip_id, dt.date(2025, 1, day), 5, 8, delayed)
        for visit_id, (trip_id, day, delayed) in enumerate(observations)
    ]
    schema = "visit_id long, trip_id long, service_date date, stop_id long, hour int, delayed int"
    return spark.createDataFrame(rows, schema)


def test_delay_history_can_use_training_rows_only(visits, trips):
    rates_df = with_delay_history(
        with_trip(visits, trips), visits.filter("visit_id < 2"), trips
    )
    rates_by_visit = index_by_key(
        rates_df, "visit_id", "stop_hour_avg_delay", "route_avg_delay"
    )
    assert (rates_by_visit[3], rates_by_visit[4]) == ((0.5, None), (0.5, 0.5))


def test_prior_delay_history_excludes_current_service_date(visits, trips):
    rates_df = with_prior_delay_history(with_trip(visits, trips), visits, trips)
    assert index_by_key(
        rates_df,
        "visit_id",
        "stop_hour_visits",
        "stop_hour_avg_delay",
        "route_visits",
        "route_avg_delay",
    ) == {
        0: (0, None, 0, None),
        1: (0, None, 0, None),
        2: (2, 1 / 2, 2, 1 / 2),
        3: (3, 2 / 3, 0, None),
        4: (3, 2 / 3, 3, 2 / 3),
    }


def test_one_hot_vocabulary_encodes_new_rows_consistently(spark):
    schema = "id int, sky string, blank string, lane int"
    columns = ["sky", "blank", "lane"]
    training_rows = [
        (0, "rain", None, 10),
        (1, "Rain", None, 9),
        (2, "", None, -1),
        (3, None, None, None),
    ]
    vocabulary_df = fit_one_hot_vocabulary(
        spark.createDataFrame(training_rows, schema), columns
    )
    assert index_by_key(vocabulary_df, "position", "name") == {
        0: "sky_Rain",
        1: "sky_rain",
        2: "lane_9",
        3: "lane_10",
    }

    new_df = spark.createDataFrame(
        [(0, "rain", "new", 10), (1, "hail", None, -1)], schema
    )
    encoded = index_by_key(
        with_one_hot_encoding(new_df, vocabulary_df, columns),
        "id",
        "width",
        "positions",
    )
    assert encoded == {0: (4, [1, 3]), 1: (4, [])}
