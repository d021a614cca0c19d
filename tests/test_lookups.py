"""Tests that lookup tables moderately above Spark's broadcast threshold are broadcast, but much larger ones are not."""

import re

import pytest

from punctual.operators.network import with_stop_attributes, with_trip
from tests.support import get_final_plan, settings

LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": 4000}


def create_visits_df(spark):
    return spark.range(50_000).selectExpr("id % 600 AS stop_id", "id % 500 AS trip_id")


@pytest.mark.parametrize(("name_length", "shuffled"), [(5, False), (500, True)])
def test_stop_join_shuffles_only_for_large_stops_table(spark, name_length, shuffled):
    coordinate_exprs = "41D + id / 1000 AS stop_lat", "-87D AS stop_lon"
    stops_df = spark.range(500).selectExpr(
        "id AS stop_id", f"repeat('x', {name_length}) AS stop_name", *coordinate_exprs
    )
    transfers_df = spark.range(5).selectExpr(
        "id AS from_stop_id", "id + 550 AS to_stop_id"
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        plan = get_final_plan(
            with_stop_attributes(create_visits_df(spark), stops_df, transfers_df).drop(
                "stop_name"
            )
        )
    assert bool(re.search("SortMergeJoin|ShuffledHashJoin", plan)) == shuffled


def test_trip_join_does_not_shuffle_visits(spark):
    trips_df = spark.range(500).selectExpr(
        "id AS trip_id", "string(id % 9) AS route_id", "int(id % 2) AS direction_id"
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        assert "hashpartitioning" not in get_final_plan(
            with_trip(create_visits_df(spark), trips_df)
        )
