"""Tests for per-run labels and features against hand-computed values and a sequential loop."""

import datetime as dt
import random

import pytest

from punctual.operators.features import with_rule_risk, with_spatial_features
from punctual.operators.runs import with_labels
from punctual.operators.visits import filter_before_midnight, filter_valid_time_visits
from tests.support import index_by_key

VISITS_SCHEMA = """
    visit_id bigint, trip_id bigint, service_date date, stop_id string, stop_sequence int, arrival_time string,
    delay_minutes int
"""
DAY = dt.date(2025, 5, 5)


@pytest.fixture(scope="module")
def run(spark):
    arrivals = [
        ("A", "08:00:00", 7),
        ("B", "08:05:00", 6),
        ("C", "08:11:00", 0),
        ("D", "24:02:00", 8),
        ("E", "8:20", 9),
    ]
    rows = [
        (n, 1, DAY, stop, n, arrival_time, delay)
        for n, (stop, arrival_time, delay) in enumerate(arrivals, start=1)
    ]
    return spark.createDataFrame(
        [*rows, (6, 1, DAY + dt.timedelta(1), "unlisted", 4, "09:00:00", None)],
        VISITS_SCHEMA,
    )


def test_computes_labels_and_upstream_factor(run):
    columns = (
        "scheduled_minute",
        "hour",
        "delay_minutes",
        "delayed",
        "upstream_factor",
    )
    assert index_by_key(with_labels(run), "visit_id", *columns) == {
        1: (480, 8, 7, 1, 0.0),
        2: (485, 8, 6, 1, 0.3),
        3: (491, 8, 0, 0, 0.6),
        4: (1442, 0, 8, 1, 0.5),
        5: (None, None, 0, None, 0.8),
        6: (540, 9, None, None, 0.0),
    }


def test_rule_risk_handles_missing_weather_columns(run):
    risks = index_by_key(with_rule_risk(with_labels(run)), "visit_id", "risk", "band")
    assert [risks[visit_id] for visit_id in (1, 3, 4)] == [
        (0.2, "Medium"),
        (0.38, "Medium"),
        (0.25, "Medium"),
    ]


def test_state_matches_sequential_loop_on_long_random_runs(spark):
    rng, rows, expected = random.Random(5), [], {}
    for trip_id, delay_probability in enumerate([0.05, 0.2, 0.25, 0.25, 0.3, 0.6]):
        state = 0
        for sequence in range(1500):
            delay = (
                None if rng.random() < 0.1 else 9 * (rng.random() < delay_probability)
            )
            expected[len(rows)] = state
            rows.append((len(rows), trip_id, DAY, "A", sequence, "08:00:00", delay))
            state = min(10, max(0, state + {None: 0, 0: -1, 9: 3}[delay]))
    assert (
        index_by_key(
            with_labels(spark.createDataFrame(rows, VISITS_SCHEMA)),
            "visit_id",
            "state_tenths",
        )
        == expected
    )


def test_spatial_features_with_string_ids(spark, run):
    stops_df = spark.createDataFrame(
        [
            ("A", "a", 41.8781, -87.6298),
            ("B", "b", 41.9, -87.63),
            ("C", "c", 41.95, -87.65),
            ("D", "d", None, None),
            ("E", "e", 42.0, -87.7),
        ],
        "stop_id string, stop_name string, stop_lat double, stop_lon double",
    )
    transfers_df = spark.createDataFrame(
        [("B", "C"), ("unlisted", None)], "from_stop_id string, to_stop_id string"
    )
    columns = (
        "distance_from_loop",
        "is_transfer_hub",
        "upstream_delay",
        "segment_length",
        "stop_sequence_norm",
        "is_first_stop",
        "is_last_stop",
    )
    expected = {
        1: (0.0, 0, 0, 0.0, 0.0, 1, 0),
        2: (2.432511, 1, 7, 2.432511, 0.2, 0, 0),
        3: (8.159977, 1, 13, 5.796070, 0.4, 0, 0),
        4: (None, 0, 13, 0.0, 0.6, 0, 0),
        5: (14.738194, 0, 21, 0.0, 0.8, 0, 1),
        6: (None, 1, 0, 0.0, 0.0, 1, 1),
    }
    actual = index_by_key(
        with_spatial_features(run, stops_df, transfers_df), "visit_id", *columns
    )
    assert actual.keys() == expected.keys()
    for visit_id, values in expected.items():
        assert list(actual[visit_id]) == [
            value and pytest.approx(value, rel=1e-5) for value in values
        ]

    before_midnight_df = with_spatial_features(
        filter_before_midnight(filter_valid_time_visits(run)), stops_df, transfers_df
    )
    assert index_by_key(before_midnight_df, "visit_id", "is_last_stop") == {
        1: 0,
        2: 0,
        3: 1,
        6: 1,
    }
