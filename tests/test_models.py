"""Tests for training, tuning, saving and evaluating the delay models."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from punctual.learning.boosting import BoostingParams
from punctual.learning.evaluation import model_auc
from punctual.learning.matrix import FULL_FEATURES, TrainingSet, feature_columns
from punctual.learning.models import DelayModel
from punctual.plans import datasets_sql, features_sql, models
from tests.odd_tables import DATES, generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    in_parallel,
    compute_rank_auc,
    run_duckdb_query,
)

SMALL_MODEL_PARAMS = BoostingParams(trees=3, max_depth=2, learning_rate=0.3)


@pytest.fixture(scope="module")
def toy(spark):
    """Return a synthetic dataset whose label depends on ``x`` and ``y``, with some nulls in ``y``."""
    rng = np.random.default_rng(0)
    x, y, noise = rng.normal(size=(3, 900))
    rows = [
        (
            n,
            n % 3,
            int(x[n] + y[n] + noise[n] > 1),
            float(x[n]),
            None if n % 11 == 0 else float(y[n]),
        )
        for n in range(900)
    ]
    return spark.createDataFrame(
        rows, "visit_id long, fold int, delayed int, x double, y double"
    ).checkpoint()


@pytest.fixture(scope="module")
def training(toy):
    return TrainingSet.of(toy, ["x", "y"])


def test_feature_columns_exclude_ids_labels_and_strings(spark, odd_dir):
    features_df = spark.createDataFrame(
        run_duckdb_query(features_sql.BUILD_ADVANCED_FEATURES, odd_dir)
    )
    assert feature_columns(features_df.withColumn("delay_minutes", F.lit(1))) == list(
        FULL_FEATURES
    )


def test_reloaded_model_reproduces_scores_and_resolves_features_by_name(
    spark, toy, training, tmp_path
):
    model = DelayModel.fit(training, SMALL_MODEL_PARAMS)
    model.save(spark, str(tmp_path / "model"))
    loaded = DelayModel.load(spark, str(tmp_path / "model"))
    reordered_df = toy.select("y", F.lit("other").alias("probability"), "x", "visit_id")

    assert loaded.features == ["x", "y"]
    score_cols = ["visit_id", "delay_probability"]
    assert_same_rows(
        loaded.score(reordered_df).select(score_cols),
        model.score(toy).select(score_cols),
    )
    with pytest.raises(ValueError, match="lack the model's features: y"):
        loaded.score(toy.drop("y"))

    scores = loaded.score(toy).toPandas()
    assert scores.delay_probability.between(0, 1).all()
    assert model_auc(loaded.score(toy)) == pytest.approx(
        compute_rank_auc(scores.delayed, scores.delay_probability)
    )


def test_prior_history_scores_do_not_leak_same_day_or_future_labels(spark, tmp_path):
    tables = generate_edge_case_tables()
    last_day = DATES[-3]
    visits = [
        visit
        for visit in tables.pop("stop_visits")
        if visit["service_date"] <= last_day
    ]

    def make_backtest_job(delay):
        modified_visits = [
            (
                visit | {"delay_minutes": delay}
                if visit["service_date"] == last_day
                else visit
            )
            for visit in visits
        ]
        data_dir = write_tables(
            tmp_path / str(delay), stop_visits=modified_visits, **tables
        )
        return lambda: models.prior_history_backtest(spark, data_dir, days=200).drop(
            "delayed"
        )

    sorted_visits = pd.DataFrame(visits).sort_values(["stop_sequence", "visit_id"])
    first_visit_ids = sorted_visits.drop_duplicates(
        ["trip_id", "service_date"]
    ).visit_id
    with in_parallel(
        spark, {delay: make_backtest_job(delay) for delay in (0, 60)}
    ) as futures:
        on_time_scores, delayed_scores = (
            future.result().sort_by("visit_id").to_pandas()
            for future in futures.values()
        )
    unaffected_mask = (
        on_time_scores.service_date < last_day
    ) | on_time_scores.visit_id.isin(first_visit_ids)
    assert set(on_time_scores[unaffected_mask].service_date) == {DATES[-4], last_day}
    pd.testing.assert_frame_equal(
        on_time_scores[unaffected_mask], delayed_scores[unaffected_mask]
    )


def test_backtest_does_not_train_on_holdout_labels(toy):
    is_holdout = F.col("visit_id") >= 600
    dated_df = toy.withColumn(
        "service_date", F.date_add(F.lit(DATES[3]), F.when(is_holdout, 90).otherwise(0))
    )
    flipped_df = dated_df.withColumn(
        "delayed", F.when(is_holdout, 1 - F.col("delayed")).otherwise(F.col("delayed"))
    )
    scores, flipped_scores = (
        models.backtest(df, ["x", "y"], 90, SMALL_MODEL_PARAMS)
        .drop("delayed")
        .toArrow()
        for df in (dated_df, flipped_df)
    )
    assert scores.num_rows == 300
    assert_same_rows(flipped_scores, scores)
    assert models.backtest(dated_df, ["x", "y"], 91, SMALL_MODEL_PARAMS).isEmpty()
    assert models.backtest(
        dated_df.where(is_holdout | (F.col("delayed") == 0)),
        ["x", "y"],
        90,
        SMALL_MODEL_PARAMS,
    ).isEmpty()


@pytest.fixture(scope="module")
def matrix(small_dir):
    return run_duckdb_query(datasets_sql.TRAINING_MATRIX, small_dir).to_pandas()


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def assert_auc_meets_baseline(scores, matrix):
    joined = scores.merge(matrix, on=["visit_id", "delayed"], validate="one_to_one")
    assert (
        len(joined) == scores.delayed.count()
        and scores.delay_probability.between(0, 1).all()
    )
    assert (
        compute_rank_auc(joined.delayed, joined.delay_probability)
        >= compute_rank_auc(joined.delayed, joined.stop_hour_avg_delay) - 0.02
    )
