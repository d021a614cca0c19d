"""Retrain the live delay model, and promote the candidate only if it outperforms the incumbent."""

from __future__ import annotations

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.learning.boosting import QUICK_BOOSTING, BoostingParams
from punctual.learning.evaluation import exact_aucs
from punctual.learning.matrix import (
    BASIC_FEATURES,
    LABEL_COLUMN,
    TrainingSet,
    to_matrix,
)
from punctual.learning.models import DelayModel, require_model
from punctual.plans.features import build_basic_features
from punctual.plans.models import (
    BACKTEST_DAYS,
    IMPORTANCE,
    MODEL,
    fit_and_save,
    with_saved_rates,
)
from punctual.sources import files
from punctual.sources.tables import InputTables
from punctual.sources.versions import get_current_version_path, new_version
from punctual.sources.workspace import Workspace

log = logging.getLogger(__name__)

CANDIDATE = "candidate_model"
PROMOTION = "promotion"


class PromotionResult(NamedTuple):
    """Promotion decision and AUCs on the same visits. An AUC is None if its model or either class is missing."""

    incumbent_auc: float | None
    candidate_auc: float | None
    promoted: bool


def deploy_model(spark: SparkSession, model_dir: str, live_dir: str) -> None:
    """Deploy a copy of a saved model and all its artifacts as the new live version.

    The previous version stays live until the copy has been read back and validated. To roll back,
    deploy the directory of an earlier version.
    """
    source_dir = require_model(spark, model_dir)
    with new_version(spark, live_dir) as version_dir:
        for name in sorted(
            set(files.children(spark, source_dir)) - {files.SUCCESS_MARKER}
        ):
            source_path, target_path = files.join_path(
                source_dir, name
            ), files.join_path(version_dir, name)
            if files.is_folder(spark, source_path):
                spark.read.parquet(source_path).write.parquet(target_path)
            else:
                files.copy(spark, source_path, target_path)
        importances = json.loads(
            files.read_text(spark, files.join_path(version_dir, IMPORTANCE))
        )["features"]
        if not set(DelayModel.read(spark, version_dir).features) <= {
            entry["feature"] for entry in importances
        }:
            raise ValueError(
                f"The importance document in {source_dir} is not that of its model."
            )


def promote_model(
    features: DataFrame, candidate_dir: str, live_dir: str
) -> PromotionResult:
    """Deploy the candidate if its ROC AUC on a feature table's labelled rows exceeds that of the live model.

    Neither model should have been trained on these rows. If they lack either class, the live model is
    kept. If there is no live model yet, the candidate is always deployed.
    """
    spark = features.sparkSession
    eval_df = features.filter(F.isnotnull(LABEL_COLUMN))
    model_dirs = {
        "incumbent": get_current_version_path(spark, live_dir),
        "candidate": require_model(spark, candidate_dir),
    }
    models = {
        name: DelayModel.read(spark, model_dir)
        for name, model_dir in model_dirs.items()
        if model_dir
    }
    for name, model in models.items():
        input_df = with_saved_rates(eval_df.withColumn("_row", F.struct("*")), model)
        eval_df = model.score(input_df, name).select("_row.*", name)
    with files.scratch_scope(spark):
        aucs = exact_aucs(eval_df, list(models))
    should_promote = "incumbent" not in models or (
        bool(aucs) and aucs["candidate"] > aucs["incumbent"]
    )
    result = PromotionResult(
        aucs.get("incumbent"), aucs.get("candidate"), should_promote
    )
    if result.promoted:
        deploy_model(spark, model_dirs["candidate"], live_dir)
    log.info("%s against %s: %s", candidate_dir, live_dir, result)
    return result


def build_matrix_with_age(data: InputTables) -> DataFrame:
    """Materialize the labelled visits' basic features, and add ``age`` in days before the latest ``service_date``."""
    matrix = files.materialize(
        to_matrix(build_basic_features(data), BASIC_FEATURES, ["service_date"])
    )
    last_date = matrix.agg(F.max("service_date")).first()[0]
    return matrix.withColumn(
        "age", F.datediff(F.lit(last_date).cast("date"), "service_date")
    )


def train_on_older_rows(
    matrix: DataFrame, days: int, boosting: BoostingParams, model_dir: str
) -> bool:
    """Train and save a model on rows at least ``days`` days old, and return whether they contain both classes."""
    training = TrainingSet.of(matrix.filter(F.col("age") >= days), BASIC_FEATURES)
    fit_and_save(training, boosting, model_dir)
    return training.has_both_classes


def retrain_live_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    days: int = BACKTEST_DAYS,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Retrain the basic model, holding out the last ``days`` days, and promote it if it improves AUC on them.

    The live model is the one in ``model_dir``, or else the workspace model. Returns the ``PromotionResult`` as
    one row. A candidate whose training set lacks either class is not considered for promotion.
    """
    workspace = Workspace(spark, out_dir)
    matrix = build_matrix_with_age(InputTables(spark, data_dir))
    candidate_dir = workspace.path(CANDIDATE)
    result = PromotionResult(None, None, False)
    if train_on_older_rows(matrix, days, boosting, candidate_dir):
        result = promote_model(
            matrix.filter(F.col("age") < days),
            candidate_dir,
            model_dir or workspace.path(MODEL),
        )
    workspace.report(PROMOTION, result._asdict())
    return spark.createDataFrame(
        [result], "incumbent_auc double, candidate_auc double, promoted boolean"
    )
