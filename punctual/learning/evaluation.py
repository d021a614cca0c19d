"""Binary classification metrics for delay predictions. A ratio with a zero denominator evaluates to 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.numbers import ratio_or_zero, total
from punctual.learning.matrix import LABEL_COLUMN
from punctual.learning.models import PROBABILITY_COLUMN
from punctual.operators.ordered import scan_in_chunks, sum_before

DECISION_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def predicted_label(probability: Column) -> Column:
    """Return 1 if the probability exceeds ``DECISION_THRESHOLD``, else 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def confusion_counts(scored_df: DataFrame, probability: Column) -> DataFrame:
    """Return one row with ``tp``, ``fp``, ``fn`` and ``tn``. Unlabelled rows are ignored."""
    cases = zip(CONFUSION_COLUMNS, [(1, 1), (1, 0), (0, 1), (0, 0)])
    predicted = predicted_label(probability)
    actual = F.col(LABEL_COLUMN)
    return scored_df.agg(
        *[
            F.count_if((predicted == y_pred) & (actual == y_true)).alias(name)
            for name, (y_pred, y_true) in cases
        ]
    )


def classification_metrics() -> dict[str, Column]:
    """Return named metric expressions for the delayed class, computed from a row of confusion counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "false_positive_rate": ratio_or_zero(fp, fp + tn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
    }


def class_report(counts_df: DataFrame) -> DataFrame:
    """Build a classification report from confusion counts: one row per class, plus macro and weighted averages.

    Every row is computed as a weighted mean over classes; a per-class row includes only that class.
    """
    classes_df = counts_df.select(
        F.expr(
            "stack(2, '0', tn + fp, tn + fn, tn, '1', tp + fn, tp + fp, tp) AS (name, support, predicted, correct)"
        ),
        classification_metrics()["accuracy"].alias("accuracy"),
    )
    weighted_df = classes_df.selectExpr(
        "*",
        "stack(3, name, 1L, 'macro avg', 1L, 'weighted avg', support) AS (label, weight)",
    )
    support, predicted, correct, weight = map(
        F.col, ("support", "predicted", "correct", "weight")
    )
    metrics = {
        "precision": ratio_or_zero(correct, predicted),
        "recall": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, predicted + support),
    }
    return weighted_df.groupBy("label").agg(
        *[F.sum(name).alias(name) for name in ("support", "predicted", "correct")],
        *[
            ratio_or_zero(F.sum(metric * weight), F.sum(weight)).alias(name)
            for name, metric in metrics.items()
        ],
        F.max("accuracy").alias("accuracy"),
    )


def model_auc(scored_df: DataFrame) -> float:
    """Compute the exact ROC AUC of ``delay_probability`` using a distributed sort of the scores."""
    return BinaryClassificationEvaluator(
        labelCol=LABEL_COLUMN, rawPredictionCol=PROBABILITY_COLUMN, numBins=0
    ).evaluate(scored_df)


def exact_aucs(scored_df: DataFrame, score_columns: Sequence[str]) -> dict[str, float]:
    """Compute each score column's ROC AUC, counting ties as half. The result is empty unless both classes are present.

    Pairs are counted with integer arithmetic, so columns with the same ranking get identical values regardless of
    partitioning.
    """
    label = F.col(LABEL_COLUMN)
    negatives = F.col("negatives")
    counts_df = (
        scored_df.unpivot(LABEL_COLUMN, list(score_columns), "name", "score")
        .groupBy("name", "score")
        .agg(
            F.count_if(label == 1).alias("positives"),
            F.count_if(label == 0).alias("negatives"),
        )
    )
    ranked_df = scan_in_chunks(
        counts_df, ["name"], ["score"], {"beaten": sum_before(negatives)}
    )
    doubled_pair_score = F.col("positives").cast("decimal(18)") * (
        2 * F.col("beaten") + negatives
    ).cast("decimal(19)")
    totals = (
        ranked_df.groupBy("name")
        .agg(F.sum(doubled_pair_score), F.sum("positives"), F.sum(negatives))
        .collect()
    )
    return {
        name: int(score_sum) / (2 * n_pos * n_neg)
        for name, score_sum, n_pos, n_neg in totals
        if n_pos and n_neg
    }


def score_histogram(
    scored_df: DataFrame, percent: Column, *keys: Column | str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` by key and ``percent``, the score as an integer percentage.

    The result has at most 101 rows per key, which bounds the sorts in the window functions below.
    """
    label = F.col(LABEL_COLUMN)
    return (
        scored_df.filter(label.isNotNull())
        .groupBy(*keys, percent.alias("percent"))
        .agg(
            F.count_if(label == 1).alias("positives"),
            F.count_if(label == 0).alias("negatives"),
        )
    )


def histogram_auc(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts and ``auc`` per key. AUC is the fraction of concordant pairs, counting ties as half."""
    cumulative_window = Window.partitionBy(*keys).orderBy("percent")
    negatives_below = (
        F.sum("negatives").over(cumulative_window) - F.col("negatives") / 2
    )
    positives = total("positives")
    negatives = total("negatives")
    return (
        histogram_df.withColumn("wins", F.col("positives") * negatives_below)
        .groupBy(*keys)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            F.try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
                "auc"
            ),
        )
    )


def sweep_thresholds(histogram_df: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics using each ``percent`` of a histogram as an inclusive threshold.

    ``is_best`` marks the threshold with the highest F1; ties go to the lowest threshold.
    """
    score_window = Window.orderBy("percent")
    at_or_above = score_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below = score_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = zip(
        CONFUSION_COLUMNS,
        ["positives", "negatives"] * 2,
        [at_or_above, at_or_above, below, below],
    )
    counts = {
        name: F.coalesce(F.sum(column).over(window), F.lit(0))
        for name, column, window in cases
    }
    is_best = F.row_number().over(Window.orderBy(F.desc("f1"), "percent")) == 1
    return (
        histogram_df.withColumns(counts)
        .withColumns(classification_metrics())
        .withColumn("is_best", is_best)
    )
