"""Audit the visit log for rows dropped by filters and for missing reference data in the network tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.clock import HOURS_PER_DAY, is_strict_clock, service_hour
from punctual.operators.quality import find_missing_references
from punctual.sources.tables import InputTables


def visit_reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stops, trips and routes whose missing data leaves visits with null features."""
    tables = InputTables(spark, data_dir)
    return find_missing_references(
        tables.visits, tables.stops, tables.trips, tables.routes
    )


def visit_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the visits that the arrival time and label filters remove before training.

    ``past_midnight`` counts the visits with a valid arrival time that the basic flow also drops.
    """
    arrival = F.col("arrival_time")
    has_label = F.isnotnull("delay_minutes")
    has_valid_time = is_strict_clock(arrival)
    counts = (
        InputTables(spark, data_dir)
        .visits.groupBy("service_date")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(arrival.isNull()).alias("null_clock"),
            F.count_if(~has_valid_time).alias("malformed_clock"),
            F.count_if(has_valid_time & ~has_label).alias("unlabelled"),
            F.count_if(has_valid_time & has_label).alias("trainable"),
            F.count_if(has_valid_time & (service_hour(arrival) >= HOURS_PER_DAY)).alias(
                "past_midnight"
            ),
        )
    )
    return counts.withColumn("trainable_share", F.col("trainable") / F.col("visits"))
