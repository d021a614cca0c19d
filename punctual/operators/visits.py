"""Visit log filters and aggregations shared by other operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.clock import (
    HOURS_PER_DAY,
    hour_of_day,
    is_strict_clock,
    service_hour,
)
from punctual.functions.delay import delayed_label


def with_hour(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``arrival_time`` passes strict validation and add its ``hour``, 0 to 23."""
    arrival = F.col("arrival_time")
    return df.filter(is_strict_clock(arrival)).withColumn("hour", hour_of_day(arrival))


def filter_before_midnight(df: DataFrame) -> DataFrame:
    """Drop service after midnight. Expects ``arrival_time`` to have passed strict validation."""
    return df.filter(service_hour(F.col("arrival_time")) < HOURS_PER_DAY)


def filter_valid_time_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with a strictly valid arrival time and add ``hour`` and the nullable label ``delayed``."""
    return with_hour(visits).withColumn(
        "delayed", delayed_label(F.col("delay_minutes"))
    )


def filter_labelled_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with a strictly valid arrival time and a non-null delay, the input to rates and models."""
    return filter_valid_time_visits(visits.filter(F.col("delay_minutes").isNotNull()))


def count_delays(visits: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the labelled ``visits`` and the ``delayed_visits`` among them per key."""
    return visits.groupBy(*keys).agg(
        F.count("delayed").alias("visits"),
        F.count_if(F.col("delayed") == 1).alias("delayed_visits"),
    )


def delay_rate() -> Column:
    """Return the fraction of delayed visits for a ``count_delays`` row; null if it has no labelled visits."""
    return F.try_divide("delayed_visits", "visits")


def get_busiest_stop_ids(visits: DataFrame, top_n: int) -> list:
    """Return the sorted ids of the ``top_n`` stops by row count. Ties are broken by lowest id."""
    busiest = (
        visits.groupBy("stop_id")
        .count()
        .orderBy(F.desc("count"), "stop_id")
        .limit(top_n)
    )
    return sorted(row.stop_id for row in busiest.collect())
