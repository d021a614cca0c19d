"""The feature importance document: a model's ranked features, holdout ROC AUC and hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = """
    features array<struct<feature: string, importance: double>>,
    auc_score double,
    best_params struct<
        learning_rate: double, max_depth: int, min_child_weight: int, n_estimators: int, subsample: double
    >
"""


def build_importance_document(
    importances: Mapping[str, float],
    auc: float | None,
    best_params: Mapping[str, float],
) -> dict:
    """Build the document, with features sorted by descending importance, then by name."""
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    return {
        "features": [
            {"feature": name, "importance": importance} for name, importance in ranked
        ],
        "auc_score": auc,
        "best_params": dict(best_params),
    }


def read_importance(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per feature: ``feature``, ``importance``, 1-based ``rank``, ``auc_score`` and ``best_params``."""
    document = spark.read.schema(SCHEMA).json(path, multiLine=True, mode="FAILFAST")
    entries = document.select(
        F.posexplode("features").alias("index", "entry"), "auc_score", "best_params"
    )
    return entries.select(
        "entry.*", (F.col("index") + 1).alias("rank"), "auc_score", "best_params"
    )
