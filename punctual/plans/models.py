"""Training, tuning, comparing and applying delay models."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.display import feature_label
from punctual.learning.baselines import (
    Baseline,
    BaselineTrainer,
    logistic_regression,
    random_forest,
)
from punctual.learning.boosting import BEST_BOOSTING, QUICK_BOOSTING, BoostingParams
from punctual.learning.evaluation import (
    CONFUSION_COLUMNS,
    class_report,
    confusion_counts,
    classification_metrics,
    model_auc,
    predicted_label,
)
from punctual.learning.forest import ForestModel, RandomForest
from punctual.learning.matrix import (
    BASIC_FEATURES,
    FULL_FEATURES,
    KEY_COLUMN,
    LABEL_COLUMN,
    SCHEDULE_WEATHER_FEATURES,
    TrainingSet,
    feature_columns,
    to_matrix,
)
from punctual.learning.models import (
    PROBABILITY_COLUMN,
    TREES_FILE,
    DelayModel,
    require_model,
)
from punctual.learning.oversampling import balance
from punctual.learning.split import FOLDS, hold_out, with_split
from punctual.learning.tuning import FULL_GRID, search
from punctual.operators.encoding import (
    fit_one_hot_vocabulary,
    with_saved_one_hot_encoding,
)
from punctual.operators.history import RATE_KEYS, FittedRates
from punctual.operators.network import with_route, with_trip
from punctual.operators.visits import filter_valid_time_visits
from punctual.plans.datasets import CATEGORIES, MAX_DENSE_CONDITIONS, top_stop_matrix
from punctual.plans.features import (
    build_basic_features,
    build_features_without_rates,
    build_full_features,
    add_remaining_features,
)
from punctual.session import run_concurrently
from punctual.sources import files
from punctual.sources.importance import build_importance_document, read_importance
from punctual.sources.staging import write_text_atomically
from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace

MODEL = "model"
CATEGORICAL_MODEL = "categorical_model"
IMPORTANCE = "feature_importance.json"
TRAINING = "training.json"
INDICATORS = "indicators"
SEARCH = "search"
PUBLISHED = "predictions"

REPORTED_FEATURES = 20
CHARTED_FEATURES = 10
BACKTEST_DAYS = 90

# Split thresholds are merged from per-task summaries. Below this row count, use one task regardless of file layout.
_SUMMARISED_ROWS = 50_000

_COUNTS_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"
_SETTING_SCHEMA = "trees int, max_depth int, learning_rate double, min_child_weight int, subsample double"


def fit_and_save(
    training: TrainingSet,
    boosting: BoostingParams,
    model_dir: str,
    categories: Sequence[str] = (),
) -> str:
    """Fit boosted trees on all rows, save them with their feature importances, and return ``model_dir``.

    The one-hot vocabulary for any ``categories`` is saved as a table, so its size is not limited.
    """
    model = DelayModel.fit(training, boosting, categories)
    importance_doc = build_importance_document(
        model.importances, None, boosting.as_published()
    )
    tables = (
        {INDICATORS: fit_one_hot_vocabulary(training.rows, categories)}
        if categories
        else {}
    )
    model.save(
        training.rows.sparkSession, model_dir, {IMPORTANCE: importance_doc}, tables
    )
    return model_dir


def resolve_model_dir(
    workspace: Workspace, model_dir: str | None, features: Sequence[str]
) -> str | None:
    """Return the path of the model in ``model_dir``, else the workspace model if its features match, else None."""
    if model_dir:
        return require_model(workspace.spark, model_dir)
    if not workspace.is_finished(MODEL):
        return None
    workspace_model = DelayModel.load(workspace.spark, workspace.path(MODEL))
    return (
        workspace_model.folder if workspace_model.features == list(features) else None
    )


def load_saved_rates(spark: SparkSession, model: DelayModel) -> FittedRates | None:
    """Load the delay rates saved with a model, or return None if any rate table is missing."""
    if not all(files.exists(spark, model.path(name)) for name in RATE_KEYS):
        return None
    return FittedRates(
        {name: spark.read.parquet(model.path(name)) for name in RATE_KEYS}
    )


def with_saved_rates(features: DataFrame, model: DelayModel) -> DataFrame:
    """Attach the model's saved delay rates, if any, to a feature table before scoring."""
    rates = load_saved_rates(features.sparkSession, model)
    return rates.attach(features) if rates else features


def build_features_for_model(data: InputTables, model: DelayModel) -> DataFrame:
    """Build the full feature table, computing delay rates from the visit log only if the model has none saved."""
    rates = load_saved_rates(data.spark, model)
    return (
        rates.attach(build_features_without_rates(data))
        if rates
        else build_full_features(data)
    )


def _fallback_model_name(features: Sequence[str]) -> str:
    return f"stand_in_model_{len(features)}_features"


def train_fallback_model(
    workspace: Workspace,
    table: DataFrame,
    features: Sequence[str],
    boosting: BoostingParams,
) -> str:
    """Train a fallback model on a materialized feature table, without overwriting the workspace model."""
    training = TrainingSet.of(to_matrix(table, features), features)
    return fit_and_save(
        training, boosting, workspace.path(_fallback_model_name(features))
    )


def report_results(
    workspace: Workspace, name: str, metrics: Mapping[str, float]
) -> None:
    """Report a model's test-set confusion counts, AUC and per-class metrics."""
    counts = workspace.spark.range(1).select(
        *[F.lit(metrics[key]).cast("bigint").alias(key) for key in CONFUSION_COLUMNS]
    )
    workspace.report(
        name,
        {
            **metrics,
            "classes": [row.asDict() for row in class_report(counts).collect()],
        },
    )


def _evaluate_and_save(
    workspace: Workspace,
    name: str,
    model: DelayModel,
    boosting: BoostingParams,
    test_df: DataFrame,
    metadata: Mapping[str, object],
    tables: Mapping[str, DataFrame] | None = None,
) -> dict[str, float]:
    """Evaluate a model on the test set, and save it with its feature importances and training ``metadata``."""
    metrics = _evaluate(model, test_df)
    importance_doc = build_importance_document(
        model.importances, metrics["auc"], boosting.as_published()
    )
    model.save(
        workspace.spark,
        workspace.path(name),
        {IMPORTANCE: importance_doc, TRAINING: metadata},
        tables,
    )
    report_results(workspace, name, metrics)
    return metrics


def train(
    workspace: Workspace,
    table: DataFrame,
    features: Sequence[str],
    boosting: BoostingParams,
    metadata: Mapping[str, object] | None = None,
    name: str = MODEL,
) -> str:
    """Fit and evaluate a model on an 80/20 train/test split of a feature table, and return its saved path."""
    training, test_df = hold_out(table, features)
    metadata = {"fitted_rows": training.size, **(metadata or {})}
    _evaluate_and_save(
        workspace, name, DelayModel.fit(training, boosting), boosting, test_df, metadata
    )
    return workspace.path(name)


def load_training_metadata(spark: SparkSession, model_dir: str) -> dict[str, object]:
    """Load the training metadata that ``train`` or ``tune`` saved with a model."""
    return json.loads(
        files.read_text(
            spark, files.join_path(require_model(spark, model_dir), TRAINING)
        )
    )


def tune(
    workspace: Workspace,
    table: DataFrame,
    features: Sequence[str],
    grid: Sequence[BoostingParams],
    exact: bool = False,
) -> DataFrame:
    """Run a grid search on the class-balanced training set, and save the best model as the workspace model.

    Returns one row per parameter set with its ``cv_auc``; the best one also has its test metrics. An
    interrupted search resumes from the scores checkpointed in the workspace.
    """
    training, test_df = hold_out(table, features)
    balanced = balance(training, exact=exact)
    cv_auc, best_params, model = search(balanced, grid, workspace.path(SEARCH))
    metadata = {"fitted_rows": balanced.size, "settings_tried": len(cv_auc)}
    metrics = _evaluate_and_save(
        workspace, MODEL, model, best_params, test_df, metadata
    )
    rows = [
        dict(
            dataclasses.asdict(params),
            cv_auc=auc,
            is_best=params == best_params,
            **(metrics if params == best_params else {}),
        )
        for params, auc in cv_auc.items()
    ]
    schema = f"{_SETTING_SCHEMA}, cv_auc double, is_best boolean, auc double, {_COUNTS_SCHEMA}"
    return workspace.spark.createDataFrame(rows, schema).withColumnRenamed(
        "auc", "test_auc"
    )


def republish_importance(workspace: Workspace, model_dir: str) -> None:
    """Copy a model's feature importance file, if it has one, to the directory that the map is served from."""
    spark = workspace.spark
    source_path = files.join_path(require_model(spark, model_dir), IMPORTANCE)
    if files.exists(spark, source_path):
        write_text_atomically(
            spark,
            workspace.path(PUBLISHED, IMPORTANCE),
            files.read_text(spark, source_path),
        )


def compute_metrics(scored_df: DataFrame) -> dict[str, float]:
    """Compute the confusion counts and ``auc`` for scored, labelled rows."""
    return {
        **confusion_counts(scored_df, F.col(PROBABILITY_COLUMN)).first().asDict(),
        "auc": model_auc(scored_df),
    }


def _evaluate(
    model: DelayModel | Baseline | ForestModel, test_df: DataFrame
) -> dict[str, float]:
    return compute_metrics(
        files.materialize(model.score(test_df).select(LABEL_COLUMN, PROBABILITY_COLUMN))
    )


def _build_comparison(
    spark: SparkSession, key: str, results: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    rows = [{key: name, **metrics} for name, metrics in results.items()]
    return spark.createDataFrame(
        rows, f"{key} string, {_COUNTS_SCHEMA}, auc double"
    ).withColumns(classification_metrics())


def _score_held_out(model: DelayModel, test_df: DataFrame) -> DataFrame:
    return model.score(test_df).select(
        KEY_COLUMN,
        LABEL_COLUMN,
        PROBABILITY_COLUMN,
        predicted_label(F.col(PROBABILITY_COLUMN)).alias("predicted"),
    )


def train_delay_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[BoostingParams] = FULL_GRID,
    exact: bool = False,
) -> DataFrame:
    """Tune boosted trees on the full feature set, then refit, evaluate and save the best model.

    Rerunning with the same ``out_dir`` resumes an interrupted search and skips completed fits. With ``exact``,
    oversampling uses exact nearest neighbours.
    """
    return tune(
        Workspace(spark, out_dir),
        build_full_features(InputTables(spark, data_dir)),
        FULL_FEATURES,
        grid,
        exact,
    )


def train_leak_free_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Train and evaluate the full model with delay rates fitted on the training set only, and save both.

    The default rates include the label being predicted, and this target leakage inflates metrics. Here training
    rows use out-of-fold rates, and test rows use rates from the whole training set. Returns every labelled
    visit with its ``split``, ``fold`` and rates; test rows also have the saved model's probability.
    If the training set lacks either class, nothing is saved and the result is empty.
    """
    data = InputTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    visits = with_trip(filter_valid_time_visits(data.visits), data.trips).drop(
        "arrival_time", "logged_at"
    )
    split_df = with_split(files.materialize(visits.filter(F.isnotnull(LABEL_COLUMN))))
    rates = FittedRates.fit(split_df.filter(F.col("split") == "train"), FOLDS)
    # Join the rates first so that only narrow rows are shuffled. Unlabelled visits are needed for the run features.
    visits_with_rates = rates.attach(split_df, out_of_fold=True).unionByName(
        visits.filter(F.isnull(LABEL_COLUMN)), allowMissingColumns=True
    )
    features = add_remaining_features(data, visits_with_rates).filter(
        F.isnotnull(LABEL_COLUMN)
    )
    matrix = files.materialize(
        features.select(
            KEY_COLUMN,
            "stop_id",
            "route_id",
            LABEL_COLUMN,
            "split",
            "fold",
            *FULL_FEATURES,
        )
    )
    train_df, test_df = (
        matrix.filter(F.col("split") == split_name) for split_name in ("train", "test")
    )
    training = TrainingSet.of(
        train_df.coalesce(train_df.count() // _SUMMARISED_ROWS + 1), FULL_FEATURES
    )
    output_columns = (
        KEY_COLUMN,
        "stop_id",
        "hour",
        "route_id",
        LABEL_COLUMN,
        "split",
        "fold",
        *RATE_KEYS,
        PROBABILITY_COLUMN,
    )
    unscored_df = training.rows.withColumn(
        PROBABILITY_COLUMN, F.lit(None).cast("double")
    ).select(*output_columns)
    if not training.has_both_classes:
        return unscored_df.limit(0)

    model = DelayModel.fit(training, boosting)
    metadata = {"fitted_rows": training.size}
    _evaluate_and_save(
        workspace, MODEL, model, boosting, test_df, metadata, rates.tables
    )
    saved_model = DelayModel.load(spark, workspace.path(MODEL))
    return unscored_df.unionByName(
        saved_model.score(with_saved_rates(test_df, saved_model)).select(
            *output_columns
        )
    )


def train_null_aware_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingParams = BEST_BOOSTING,
) -> DataFrame:
    """Fit and save boosted trees on all labelled visits without imputing nulls, and return the saved trees.

    There is one row per node, and the children of ``node_no`` n are 2n and 2n + 1. A visit goes left if its
    ``feature`` is below the ``threshold``, or is null and ``null_left`` is set. ``gradient`` and ``weight`` sum
    p - delayed and p * (1 - p) over a node's ``visits``, where p is the probability predicted by earlier trees.
    """
    matrix = files.materialize(
        to_matrix(build_full_features(InputTables(spark, data_dir)), FULL_FEATURES)
    )
    model_dir = fit_and_save(
        TrainingSet.of(matrix, FULL_FEATURES),
        boosting,
        Workspace(spark, out_dir).path(MODEL),
    )
    return spark.read.parquet(
        files.join_path(require_model(spark, model_dir), TREES_FILE)
    ).select(
        "tree_no",
        "node_no",
        "feature",
        "threshold",
        "null_left",
        "gain",
        "leaf_value",
        "visits",
        "gradient",
        "weight",
    )


def boosted_delay_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingParams = BEST_BOOSTING,
) -> DataFrame:
    """Retrain and save boosted trees with the best known hyperparameters, and score the test set."""
    training, test_df = hold_out(
        build_full_features(InputTables(spark, data_dir)), FULL_FEATURES
    )
    model = DelayModel.fit(balance(training), boosting)
    importance_doc = build_importance_document(
        model.importances, model_auc(model.score(test_df)), boosting.as_published()
    )
    model.save(
        spark, Workspace(spark, out_dir).path(MODEL), {IMPORTANCE: importance_doc}
    )
    return _score_held_out(model, test_df)


def _score_weighted_baseline(
    data: InputTables, classifier: Estimator | RandomForest
) -> DataFrame:
    training, test_df = hold_out(build_full_features(data), FULL_FEATURES)
    return _score_held_out(BaselineTrainer(training).fit(classifier), test_df)


def logistic_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a class-balanced logistic regression, the linear baseline."""
    return _score_weighted_baseline(InputTables(spark, data_dir), logistic_regression())


def forest_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a class-balanced random forest."""
    return _score_weighted_baseline(InputTables(spark, data_dir), random_forest())


def categorical_delay_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Score the test set with boosted trees that also use weather conditions, route name and direction.

    The categories are saved with the model, so it can score a feature table without a separate encoder.
    """
    data = InputTables(spark, data_dir)
    model_dir = Workspace(spark, out_dir).path(CATEGORICAL_MODEL)
    training, test_df = hold_out(
        with_route(build_full_features(data), data.routes),
        FULL_FEATURES,
        carry=CATEGORIES,
    )
    return _score_held_out(
        DelayModel.load(spark, fit_and_save(training, boosting, model_dir, CATEGORIES)),
        test_df,
    )


def score_with_categories(features: DataFrame, model_dir: str) -> DataFrame:
    """Add a saved model's score, its one-hot encoding, and the names of columns with values unseen in training."""
    spark = features.sparkSession
    model = DelayModel.load(spark, model_dir)
    return with_saved_one_hot_encoding(
        model.score(features),
        spark.read.parquet(model.path(INDICATORS)),
        model.categories,
    )


def score_with_saved_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    days: int = BACKTEST_DAYS,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Score visits from the last ``days`` days with a saved model and its one-hot vocabulary.

    Without a ``model_dir``, a model is first trained on the earlier visits; the result is empty unless they
    contain both classes.
    """
    data = InputTables(spark, data_dir)
    base_columns = (KEY_COLUMN, "service_date", LABEL_COLUMN)
    table = files.materialize(
        with_route(build_full_features(data), data.routes).select(
            *base_columns, *FULL_FEATURES, *CATEGORIES
        )
    )
    is_recent = _in_last_days(table, days)
    can_score = True
    if not model_dir:
        training = TrainingSet.of(
            to_matrix(table.filter(~is_recent), FULL_FEATURES, CATEGORIES),
            FULL_FEATURES,
        )
        model_dir = fit_and_save(
            training,
            boosting,
            Workspace(spark, out_dir).path(CATEGORICAL_MODEL),
            CATEGORIES,
        )
        can_score = training.has_both_classes
    scored_df = score_with_categories(
        table.filter(is_recent & F.lit(can_score)), model_dir
    )
    return scored_df.select(
        *base_columns, "width", "positions", "names", "unseen", PROBABILITY_COLUMN
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Score all feature rows, labelled or not, with a saved model, training a small fallback if there is none."""
    data = InputTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    if resolved_dir := resolve_model_dir(workspace, model_dir, FULL_FEATURES):
        model = DelayModel.load(spark, resolved_dir)
        features = build_features_for_model(data, model)
    else:
        features = files.materialize(
            build_full_features(data).select(
                KEY_COLUMN, "stop_id", LABEL_COLUMN, *FULL_FEATURES
            )
        )
        model = DelayModel.load(
            spark, train_fallback_model(workspace, features, FULL_FEATURES, boosting)
        )
    return model.score(features).select(
        KEY_COLUMN, "stop_id", "hour", LABEL_COLUMN, PROBABILITY_COLUMN
    )


def publish_feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Publish a saved full model's feature importance file, and return the ranking used by the map page.

    Uses the model in ``model_dir``, or else the workspace model. Without either, a small fallback is trained.
    """
    workspace = Workspace(spark, out_dir)
    if not (resolved_dir := resolve_model_dir(workspace, model_dir, FULL_FEATURES)):
        features = build_full_features(InputTables(spark, data_dir))
        resolved_dir = train(
            workspace,
            features,
            FULL_FEATURES,
            boosting,
            name=_fallback_model_name(FULL_FEATURES),
        )
    republish_importance(workspace, resolved_dir)
    return read_importance(spark, workspace.path(PUBLISHED, IMPORTANCE)).select(
        "feature",
        feature_label(F.col("feature")).alias("label"),
        "importance",
        "rank",
        (F.col("rank") <= REPORTED_FEATURES).alias("in_report"),
        (F.col("rank") <= CHARTED_FEATURES).alias("in_chart"),
        "auc_score",
    )


def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingParams = QUICK_BOOSTING,
    max_conditions: int = MAX_DENSE_CONDITIONS,
) -> DataFrame:
    """Compare logistic regression, random forest and boosted trees on a 50/50 split of the busiest stops' visits."""
    matrix = files.materialize(
        top_stop_matrix(spark, data_dir, max_conditions=max_conditions)
    )
    array_columns = ("condition_flags", "stop_flags")
    array_sizes = matrix.select(*map(F.size, array_columns)).first() or (0, 0)
    flag_exprs = [
        f"{name}[{index}] AS {name}_{index}"
        for name, size in zip(array_columns, array_sizes)
        for index in range(size)
    ]
    table = matrix.selectExpr("*", *flag_exprs)

    training, test_df = hold_out(table, feature_columns(table), test_one_in=2)
    balanced = balance(training)
    trainer = BaselineTrainer(balanced)
    fit_functions = {
        "logistic_regression": lambda: trainer.fit(logistic_regression()),
        "random_forest": lambda: trainer.fit(random_forest()),
        "boosted_trees": lambda: DelayModel.fit(balanced, boosting),
    }
    results = run_concurrently(
        spark, lambda fit: _evaluate(fit(), test_df), fit_functions.values()
    )
    comparison = _build_comparison(spark, "model", dict(zip(fit_functions, results)))
    return comparison.select(
        "model", *CONFUSION_COLUMNS, "precision", "recall", "f1", "accuracy", "auc"
    )


def spatial_feature_ablation(
    spark: SparkSession, data_dir: str, boosting: BoostingParams = QUICK_BOOSTING
) -> DataFrame:
    """Compare schedule and weather models with and without spatial features, on the same rows and hyperparameters."""
    training, test_df = hold_out(
        build_basic_features(InputTables(spark, data_dir)), BASIC_FEATURES
    )
    balanced = balance(training)
    feature_sets = {"baseline": SCHEDULE_WEATHER_FEATURES, "spatial": BASIC_FEATURES}

    def fit_and_evaluate(features: Sequence[str]) -> dict[str, float]:
        return _evaluate(
            DelayModel.fit(dataclasses.replace(balanced, features=features), boosting),
            test_df,
        )

    results = dict(
        zip(
            feature_sets,
            run_concurrently(spark, fit_and_evaluate, feature_sets.values()),
        )
    )
    comparison = _build_comparison(spark, "feature_set", results)
    return comparison.select(
        "feature_set", *CONFUSION_COLUMNS, "recall", "f1", "accuracy", "auc"
    )


def _in_last_days(rows: DataFrame, days: int) -> Column:
    last_date = rows.agg(F.max("service_date")).first()[0]
    return F.col("service_date") > F.date_sub(F.lit(last_date).cast("date"), days)


def backtest(
    table: DataFrame, features: Sequence[str], days: int, boosting: BoostingParams
) -> DataFrame:
    """Score labelled rows from the last ``days`` days with a model trained on the earlier rows.

    The result is empty unless the earlier rows contain both classes.
    """
    base_columns = (KEY_COLUMN, "service_date", LABEL_COLUMN)
    labelled_df = files.materialize(
        table.filter(F.isnotnull(LABEL_COLUMN)).select(*base_columns, *features)
    )
    is_recent = _in_last_days(labelled_df, days)
    training = TrainingSet.of(labelled_df.filter(~is_recent), features)
    if not training.has_both_classes:
        return labelled_df.select(
            *base_columns, F.lit(None).cast("double").alias(PROBABILITY_COLUMN)
        ).filter(F.lit(False))
    return (
        DelayModel.fit(training, boosting)
        .score(labelled_df.filter(is_recent))
        .select(*base_columns, PROBABILITY_COLUMN)
    )


def forward_backtest(
    spark: SparkSession,
    data_dir: str,
    days: int = BACKTEST_DAYS,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Run an out-of-time backtest of the basic model: train on earlier visits and score the last ``days`` days."""
    return backtest(
        build_basic_features(InputTables(spark, data_dir)),
        BASIC_FEATURES,
        days,
        boosting,
    )


def prior_history_backtest(
    spark: SparkSession,
    data_dir: str,
    days: int = BACKTEST_DAYS,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Backtest the full model with point-in-time delay rates, as of the day before each visit.

    The default rates include the test labels. This backtest shows how much of the full model's
    advantage remains without that target leakage.
    """
    return backtest(
        build_full_features(InputTables(spark, data_dir), prior_history=True),
        FULL_FEATURES,
        days,
        boosting,
    )
