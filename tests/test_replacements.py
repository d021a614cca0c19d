"""Tests for replacing the live map and the live model. All failures and corrupt files are simulated."""

import json
import threading
from pathlib import Path
from uuid import uuid4

import pytest

from punctual.cli import main
from punctual.learning.boosting import BoostingParams
from punctual.learning.matrix import TrainingSet
from punctual.learning.models import TREES_FILE, DelayModel, require_model
from punctual.plans.models import IMPORTANCE, PUBLISHED, fit_and_save
from punctual.plans.promotions import deploy_model, promote_model, retrain_live_model
from punctual.sources import files
from tests.support import read_all_files, compute_rank_auc

STUMP_PARAMS = BoostingParams(trees=2, max_depth=1, learning_rate=0.3)


@pytest.fixture(scope="module")
def visits(spark):
    """Return visits with a highly predictive feature (``strong``) and a weakly predictive one (``weak``)."""
    columns = (
        "id AS visit_id",
        "int(id % 10 + id % 3 > 7) AS delayed",
        "id % 10 AS strong",
        "id % 3 AS weak",
    )
    return spark.range(600).selectExpr(*columns)


@pytest.fixture(scope="module")
def saved(visits, tmp_path_factory):
    candidates_dir = tmp_path_factory.mktemp("candidates")
    feature_names = ("weak", "strong")
    return {
        name: fit_and_save(
            TrainingSet.of(visits, [name]), STUMP_PARAMS, str(candidates_dir / name)
        )
        for name in feature_names
    }


def get_live_model_features(spark, live_dir):
    model = DelayModel.load(spark, str(live_dir))
    importances = json.loads(Path(model.path(IMPORTANCE)).read_text())["features"]
    assert [entry["feature"] for entry in importances] == model.features
    return model.features


def test_only_a_better_candidate_is_promoted(spark, visits, saved, tmp_path):
    weak_result = promote_model(visits, saved["weak"], str(tmp_path))
    previous_model_path = require_model(spark, str(tmp_path))
    strong_result = promote_model(visits, saved["strong"], str(tmp_path))
    scores = DelayModel.load(spark, str(tmp_path)).score(visits).toPandas()
    assert (weak_result.incumbent_auc, weak_result.promoted) == (None, True)
    assert strong_result == (
        weak_result.candidate_auc,
        pytest.approx(compute_rank_auc(scores.delayed, scores.delay_probability)),
        True,
    )

    files_before = read_all_files(tmp_path)
    assert not any(
        promote_model(visits, candidate, str(tmp_path)).promoted
        for candidate in saved.values()
    )
    assert promote_model(visits.where("delayed = 1"), saved["weak"], str(tmp_path)) == (
        None,
        None,
        False,
    )
    assert read_all_files(tmp_path) == files_before and get_live_model_features(
        spark, tmp_path
    ) == ["strong"]
    assert main(
        ["promote", previous_model_path, str(tmp_path), "--force"]
    ) == 0 and get_live_model_features(spark, tmp_path) == ["weak"]


def test_live_model_stays_intact_during_and_after_failed_deployment(
    spark, saved, tmp_path, monkeypatch
):
    deploy_model(spark, saved["weak"], str(tmp_path))
    files_before = read_all_files(tmp_path)
    observed_features = []
    original_copy = files.copy

    def copy_and_fail_on_trees_file(session, source, target):
        original_copy(session, source, target)
        observed_features.append(get_live_model_features(spark, tmp_path))
        if source.endswith(TREES_FILE):
            raise OSError("made-up failure")

    monkeypatch.setattr(files, "copy", copy_and_fail_on_trees_file)
    with pytest.raises(OSError, match="made-up"):
        deploy_model(spark, saved["strong"], str(tmp_path))
    assert (
        observed_features == [["weak"]] * 3 and read_all_files(tmp_path) == files_before
    )


def test_model_retrained_on_same_data_is_not_promoted(spark, odd_dir, tmp_path):
    first_run, second_run = (
        retrain_live_model(spark, odd_dir, str(tmp_path), boosting=STUMP_PARAMS).first()
        for _ in range(2)
    )
    assert (first_run.incumbent_auc, first_run.promoted) == (
        None,
        True,
    ) and first_run.candidate_auc > 0
    assert second_run == pytest.approx(
        (first_run.candidate_auc, first_run.candidate_auc, False)
    )
