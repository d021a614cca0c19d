"""Rule-based delay risk scoring and evaluation, used as the baseline for trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.learning.evaluation import (
    CONFUSION_COLUMNS,
    class_report,
    confusion_counts,
    histogram_auc,
    score_histogram,
    sweep_thresholds,
)
from punctual.operators.features import with_rule_risk
from punctual.operators.network import with_trip
from punctual.operators.runs import with_labels
from punctual.operators.visits import with_hour
from punctual.operators.weather import with_city_weather
from punctual.sources.files import materialize
from punctual.sources.tables import InputTables


def score_visit_risk(data: InputTables) -> DataFrame:
    """Compute the delay risk for visits with a valid arrival time.

    The delay state is computed over whole runs, including visits with invalid arrival times.
    """
    return with_rule_risk(
        with_city_weather(with_hour(with_labels(data.visits)), data.weather)
    )


def rule_delay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visit using fixed rules on rush hour, precipitation, wind and the run's delay state."""
    scored = score_visit_risk(InputTables(spark, data_dir))
    return scored.select(
        "visit_id", "stop_id", "hour", "delayed", "upstream_factor", "risk", "band"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1, predicting a delay when risk exceeds 0.5."""
    return class_report(
        confusion_counts(score_visit_risk(InputTables(spark, data_dir)), F.col("risk"))
    )


def roc_auc_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the risk score per route and overall (scope ``all``)."""
    data = InputTables(spark, data_dir)
    scored = with_trip(score_visit_risk(data), data.trips)
    by_route = materialize(score_histogram(scored, F.col("risk_percent"), "route_id"))
    overall = by_route.groupBy("percent").agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives")]
    )
    by_scope = by_route.filter(F.isnotnull("route_id")).withColumn(
        "scope", F.concat(F.lit("route:"), "route_id")
    )
    return histogram_auc(by_scope, ["scope"]).unionByName(
        histogram_auc(overall, []).withColumn("scope", F.lit("all"))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every risk threshold, for tuning delay alerts."""
    histogram = score_histogram(
        score_visit_risk(InputTables(spark, data_dir)), F.col("risk_percent")
    )
    return sweep_thresholds(histogram).select(
        F.col("percent").alias("threshold_percent"),
        *CONFUSION_COLUMNS,
        "precision",
        "recall",
        "false_positive_rate",
        "f1",
        "is_best",
    )


def risk_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with the observed delay rate per month for each risk band shown on the map."""
    labelled = score_visit_risk(InputTables(spark, data_dir)).filter(
        F.isnotnull("delayed")
    )
    error_percent = F.col("risk_percent") - 100 * F.col("delayed")
    band_metrics = labelled.groupBy(
        F.trunc("service_date", "month").alias("month_start"), "band"
    ).agg(
        F.count("*").alias("visits"),
        (F.avg("risk_percent") / 100).alias("mean_risk"),
        F.avg("delayed").alias("delay_rate"),
        (F.avg(error_percent * error_percent) / 100**2).alias("brier"),
    )
    share = F.col("visits") / F.sum("visits").over(Window.partitionBy("month_start"))
    return band_metrics.select(
        "month_start",
        "band",
        "visits",
        share.alias("visit_share"),
        "mean_risk",
        "delay_rate",
        "brier",
    )
