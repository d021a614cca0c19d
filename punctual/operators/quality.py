"""Data quality checks that return violations as DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_key_violations(parsed_lines: DataFrame) -> DataFrame:
    """Find duplicate keys and foreign key violations in the accepted lines of stops, routes, trips and stop_times.

    Columns: ``feed_id``, ``rule``, ``key_value`` and ``line_count``. Each id on a line either defines a
    stop, trip or route (in its own file) or references one. Counting both per id checks all rules in a
    single pass, without a join.
    """

    def key_struct(kind: str, sequence: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("key_value"),
            sequence.alias("sequence"),
        )

    null_sequence = F.lit(None).cast("int")
    line_keys = F.array(
        key_struct("stop", null_sequence),
        key_struct("route", null_sequence),
        key_struct("trip", F.col("stop_sequence")),
    )
    is_definition = F.col("file_name") == F.concat("kind", F.lit("s.txt"))
    definition_count = F.col("listed")
    reference_count = F.col("used")
    duplicate_count = F.col("repeated")
    key_counts = (
        parsed_lines.select(
            "feed_id", "file_name", F.inline(F.when(F.isnull("rejection"), line_keys))
        )
        .dropna(subset="key_value")
        .groupBy("feed_id", "kind", "key_value", "sequence")
        .agg(
            F.count_if(is_definition).alias("listed"),
            F.count_if(~is_definition).alias("used"),
        )
        .groupBy("feed_id", "kind", "key_value")
        .agg(
            F.sum(definition_count).alias("listed"),
            F.sum(reference_count).alias("used"),
            F.sum(
                F.when(F.isnotnull("sequence") & (reference_count > 1), reference_count)
            ).alias("repeated"),
        )
    )

    def violation_struct(rule: Column, line_count: Column) -> Column:
        return F.struct(rule.alias("rule"), "key_value", line_count.alias("line_count"))

    violations = F.array(
        violation_struct(
            F.concat(F.lit("duplicate_"), "kind"),
            F.when(definition_count > 1, definition_count),
        ),
        violation_struct(
            F.concat(F.lit("unknown_"), "kind"),
            F.when(definition_count == 0, reference_count),
        ),
        violation_struct(F.lit("duplicate_sequence"), duplicate_count),
    )
    return key_counts.select("feed_id", F.inline(violations)).dropna(
        subset="line_count"
    )


def find_missing_references(
    visits: DataFrame, stops: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Find visit references to unknown stops, trips and routes, or to stops without coordinates.

    Columns: ``problem``, ``key_value``, ``visits``, ``first_date`` and ``last_date``. Visits are aggregated
    per id before any join.
    """

    def aggregate_visits(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("visits").alias("visits"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )

    def with_match_flag(df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, F.lit(True))

    date = F.col("service_date")
    per_visit = visits.withColumns(
        {"visits": F.lit(1), "first_date": date, "last_date": date}
    )

    by_stop = aggregate_visits(per_visit, "stop_id").join(
        with_match_flag(stops, "stop_known"), "stop_id", "left"
    )
    missing_coordinates = F.isnull("stop_lat") | F.isnull("stop_lon")
    stop_problem = F.when(F.isnull("stop_known"), "unknown_stop").when(
        missing_coordinates, "stop_without_position"
    )
    stop_checks = by_stop.withColumns(
        {"problem": stop_problem, "key_value": F.col("stop_id").cast("string")}
    )

    with_route_id = aggregate_visits(per_visit, "trip_id").join(
        trips, "trip_id", "left"
    )
    by_trip = with_route_id.join(
        with_match_flag(routes, "route_known"), "route_id", "left"
    )
    trip_problem = F.when(F.isnull("route_id"), "unknown_trip").when(
        F.isnull("route_known"), "unknown_route"
    )
    trip_key = F.coalesce("route_id", F.col("trip_id").cast("string"))
    trip_checks = aggregate_visits(
        by_trip, trip_problem.alias("problem"), trip_key.alias("key_value")
    )

    return trip_checks.unionByName(stop_checks.select(*trip_checks.columns)).filter(
        F.isnotnull("problem")
    )
