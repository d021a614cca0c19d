"""Test that delay rates fitted on training rows do not leak a row's label into its own features."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from punctual.functions.numbers import SEED, seeded_hash
from punctual.learning.boosting import BoostingParams
from punctual.operators.history import RATE_KEYS, FittedRates
from punctual.plans import models
from punctual.plans.features import build_full_features
from punctual.plans.promotions import promote_model
from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, compute_rank_auc


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    workspace = Workspace(spark, tmp_path_factory.mktemp("leak_free"))
    return (
        models.train_leak_free_model(spark, small_dir, workspace.folder).checkpoint(),
        workspace,
    )


def test_out_of_fold_rates_ignore_own_fold_and_holdout_labels(trained):
    label = F.col("delayed")
    should_flip = F.isnull("fold") | (F.col("fold") == 1)
    flipped_df = (
        trained[0]
        .withColumn("delayed", F.when(should_flip, 1 - label).otherwise(label))
        .where("split = 'train'")
    )
    refitted_df = FittedRates.fit(flipped_df, 3).attach(flipped_df, out_of_fold=True)
    assert_same_rows(
        *(
            df.where("fold = 1").select("visit_id", *RATE_KEYS)
            for df in (refitted_df, trained[0])
        )
    )


def test_flipping_holdout_labels_in_input_does_not_change_rates(
    spark, odd_dir, tmp_path
):
    def compute_rates(data_dir):
        return models.train_leak_free_model(
            spark, data_dir, boosting=BoostingParams(1, 1, 0.3)
        ).drop("delay_probability")

    # To preserve the train/test split, flip the same number of labels per class and avoid hashes near the cutoff.
    before_df = compute_rates(odd_dir)
    tables = generate_edge_case_tables()
    holdout_pdf = (
        before_df.where("split = 'test'")
        .orderBy(seeded_hash("split", SEED, "visit_id"))
        .toPandas()
    )
    ids_to_flip = set(holdout_pdf.groupby("delayed").head(20).visit_id)
    for visit in tables["stop_visits"]:
        if visit["visit_id"] in ids_to_flip:
            visit["delay_minutes"] = 0 if visit["delay_minutes"] > 5 else 60
    after_df = compute_rates(write_tables(tmp_path, **tables))
    assert after_df.exceptAll(before_df).count() == 40
    assert_same_rows(after_df.drop("delayed"), before_df.drop("delayed"))


def test_promotion_evaluates_and_deploys_model_with_fitted_rates(
    spark, small_dir, trained, tmp_path
):
    holdout_df = build_full_features(InputTables(spark, small_dir)).join(
        trained[0].where("split = 'test'"), "visit_id", "left_semi"
    )
    holdout_df, auc = (
        holdout_df.checkpoint(),
        trained[1].read_report(models.MODEL)["auc"],
    )
    *_, second_promotion = (
        promote_model(holdout_df, trained[1].path(models.MODEL), str(tmp_path))
        for _ in range(2)
    )
    assert second_promotion == pytest.approx((auc, auc, False))


def test_saved_model_and_rates_reproduce_holdout_scores(spark, small_dir, trained):
    scored_pdf = trained[0].toPandas().set_index("visit_id")
    workspace = trained[1]
    assert (scored_pdf.delay_probability.notna() == (scored_pdf.split == "test")).all()
    holdout_pdf = scored_pdf[scored_pdf.split == "test"]
    auc = compute_rank_auc(holdout_pdf.delayed, holdout_pdf.delay_probability)
    assert auc > 0.68 and workspace.read_report(models.MODEL)["auc"] == pytest.approx(
        auc
    )

    rescored_pdf = (
        models.score_with_saved_model(spark, small_dir, workspace.folder)
        .toPandas()
        .set_index("visit_id")
    )
    pd.testing.assert_series_equal(
        rescored_pdf.delay_probability[holdout_pdf.index], holdout_pdf.delay_probability
    )


def test_model_is_not_saved_without_both_classes(spark, empty_dir, tmp_path):
    assert models.train_leak_free_model(spark, empty_dir, str(tmp_path)).isEmpty()
    assert not (tmp_path / models.MODEL).exists()
