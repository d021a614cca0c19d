"""Test gradient-boosted trees by traversing the stored node table with boolean masks."""

from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pytest

from punctual.learning import blocks as block_module
from punctual.learning import boosting
from punctual.learning.bins import Bins, FeatureBundles, compute_threshold_splits
from punctual.learning.blocks import as_blocks
from punctual.learning.boosting import BoostingParams, FitSpec, fit_boosted_trees
from punctual.learning.matrix import TrainingSet
from punctual.learning.models import DelayModel
from tests.support import measure_shuffle_bytes

FEATURES = ["x", "y", "absent"]
BOOSTING_PARAMS = BoostingParams(
    trees=4, max_depth=3, learning_rate=0.3, min_child_weight=8
)


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set of low-cardinality features, so every distinct value is a split threshold.

    One feature is often null and another is always null.
    """
    rng = np.random.default_rng(1)
    x, y, noise = rng.integers(0, 8, size=(3, 1200)).tolist()
    rows = [
        (
            n,
            n % 3,
            int(x[n] + (y[n] if n % 5 else 7) + noise[n] > 12),
            float(x[n]),
            y[n] / 3 if n % 5 else None,
            None,
        )
        for n in range(1200)
    ]
    df = spark.createDataFrame(
        rows, "visit_id long, fold int, delayed int, x double, y double, absent double"
    )
    return TrainingSet.of(df.checkpoint(), FEATURES)


def goes_left(values, threshold, null_left):
    return np.where(values.isna(), null_left, values < threshold)


def assert_valid_trees(nodes_pdf, data_pdf, params, candidate_splits=()):
    """Recompute each node's statistics, assert no candidate split has higher gain, and return predicted probabilities."""
    margins = np.zeros(len(data_pdf))
    assert sorted(set(nodes_pdf.tree_no)) == list(range(1, params.trees + 1))
    for _, tree in nodes_pdf.sort_values("node_no").groupby("tree_no"):
        probabilities = 1 / (1 + np.exp(-margins))
        derivatives = np.column_stack(
            [probabilities - data_pdf.delayed, probabilities * (1 - probabilities)]
        )

        def compute_gain(node_mask, left_mask):
            sums = np.array(
                [
                    derivatives[mask].sum(axis=0)
                    for mask in (
                        node_mask & left_mask,
                        node_mask & ~left_mask,
                        node_mask,
                    )
                ]
            )
            meets_min_weight = sums[:, 1].min() >= params.min_child_weight
            return meets_min_weight * (sums[:, 0] ** 2 / (sums[:, 1] + 1)) @ [1, 1, -1]

        pending_masks = {1: np.ones(len(data_pdf), bool)}
        for node in tree.itertuples():
            node_mask = pending_masks.pop(node.node_no)
            gradient, hessian = derivatives[node_mask].sum(axis=0)
            assert (node.visits, node.gradient, node.weight) == pytest.approx(
                (node_mask.sum(), gradient, hessian), abs=1e-6
            )
            can_split = node.node_no < 2**params.max_depth
            best_gain = max(
                (
                    compute_gain(node_mask, left_mask)
                    for left_mask in candidate_splits
                    if can_split
                ),
                default=0,
            )
            if node.feature is None:
                assert node.leaf_value == pytest.approx(
                    -params.learning_rate * gradient / (hessian + 1), abs=1e-8
                )
                assert (
                    best_gain < 1e-8
                    and pd.isna([node.threshold, node.null_left, node.gain]).all()
                )
                margins[node_mask] += node.leaf_value
            else:
                left_mask = goes_left(
                    data_pdf[node.feature], node.threshold, node.null_left
                )
                assert (
                    can_split
                    and pd.isna(node.leaf_value)
                    and node.gain > max(best_gain - 1e-6, 0)
                )
                assert node.gain == pytest.approx(
                    compute_gain(node_mask, left_mask), abs=1e-6
                )
                pending_masks |= {
                    2 * node.node_no: node_mask & left_mask,
                    2 * node.node_no + 1: node_mask & ~left_mask,
                }
        assert not pending_masks
    return 1 / (1 + np.exp(-margins))


def test_splits_maximize_gain_over_features_thresholds_and_null_directions(training):
    model = DelayModel.fit(training, BOOSTING_PARAMS)
    scored_pdf = model.score(training.rows).toPandas()
    candidate_splits = [
        goes_left(scored_pdf[name], threshold, null_left)
        for name in ("x", "y")
        for threshold, null_left in product(
            [*scored_pdf[name].dropna().unique(), np.inf], (True, False)
        )
    ]
    expected = assert_valid_trees(
        model.trees.to_table().to_pandas(),
        scored_pdf,
        BOOSTING_PARAMS,
        candidate_splits,
    )
    np.testing.assert_allclose(scored_pdf.delay_probability, expected)


def test_learns_label_from_missing_values_alone(spark, tmp_path):
    df = spark.range(700).selectExpr(
        "id AS visit_id", "int(id % 7 = 0) AS delayed", "if(id % 7 = 0, NULL, id % 3) x"
    )
    DelayModel.fit(
        TrainingSet.of(df, ["x"]), replace(BOOSTING_PARAMS, max_depth=1)
    ).save(spark, str(tmp_path))
    scored_pdf = DelayModel.load(spark, str(tmp_path)).score(df).toPandas()
    assert ((scored_pdf.delay_probability > 0.5) == scored_pdf.delayed).all()


def test_deep_trees_with_multibyte_paths_split_on_sparse_features(spark):
    feature_exprs = (
        "pmod(hash(id, 1), 30) x",
        "pmod(hash(id, 2), 30) y",
        "if(id % 9 = 0, id % 4, 0) rare",
    )
    visits_df = spark.range(1024).selectExpr(
        "id AS visit_id", "pmod(hash(id), 2) AS delayed", *feature_exprs
    )
    params = BoostingParams(trees=2, max_depth=11, learning_rate=0.3)
    model = DelayModel.fit(TrainingSet.of(visits_df, ["x", "y", "rare"]), params)
    nodes_pdf = model.trees.to_table().to_pandas()
    scored_pdf = model.score(visits_df).toPandas()
    assert nodes_pdf.node_no.max() >= 2**11 and "rare" in set(nodes_pdf.feature)
    np.testing.assert_allclose(
        scored_pdf.delay_probability, assert_valid_trees(nodes_pdf, scored_pdf, params)
    )


def test_trees_are_independent_of_partitioning_and_cache_eviction(
    spark, training, monkeypatch
):
    bins = Bins(compute_threshold_splits(training.rows, training.feature_means))
    fit_spec = FitSpec(BoostingParams(10, 2, 0.3, subsample=0.8))

    def fit_trees():
        with as_blocks(training, bins) as blocks:
            return fit_boosted_trees(blocks, [fit_spec])[0].to_table()

    def evict_caches_and_sum(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return block_module.sum_over(*args)

    baseline = fit_trees()
    monkeypatch.setattr(boosting, "sum_over", evict_caches_and_sum)
    for name, value in {"_MIN_TASK_ROWS": 300, "_FAN_IN": 2}.items():
        monkeypatch.setattr(block_module, name, value)
    assert fit_trees() == baseline


@pytest.mark.parametrize(("limit", "additions"), [(1, 7), (34, 5), (4096, 3)])
def test_feature_bundling_builds_same_histograms_with_fewer_additions(limit, additions):
    rng = np.random.default_rng(2)
    bin_counts = [3, 34, 3, 5000, 14, 34, 3]
    codes = np.array(
        [rng.integers(0, num_bins, 900) for num_bins in bin_counts], np.uint16
    )
    node_ids = rng.integers(0, 4, 900)
    derivatives = rng.integers(-9, 9, 900) + 1j
    bundles = FeatureBundles(bin_counts, limit)
    sums = np.zeros((4, bundles.size), complex)
    cells = bundles.cells(codes)
    bundles.tally(sums, node_ids, cells, derivatives)
    assert len(cells) == additions
    for node_id, histogram in enumerate(bundles.histograms(sums)):
        node_derivatives = derivatives * (node_ids == node_id)
        bin_sums = [
            [0, *(np.arange(1, num_bins)[:, None] == feature_codes) @ node_derivatives]
            for feature_codes, num_bins in zip(codes, bin_counts)
        ]
        np.testing.assert_array_equal(
            histogram, np.concatenate([[node_derivatives.sum()], *bin_sums])
        )


def test_task_count_is_multiple_of_cores_for_large_training_sets():
    row_counts = 0, 35_000, 3_000_000, 26_000_000, 50_000_000
    assert [
        block_module._tasks_per_fold(num_rows, folds=1, cores=12)
        for num_rows in row_counts
    ] == [1, 3, 12, 24, 36]


@pytest.mark.parametrize("subsample", [0.8, 1.0])
def test_passes_include_sampling_hashes_only_when_subsampling(training, subsample):
    with as_blocks(training, Bins([])) as blocks:
        (*_, sampling_hashes), _ = boosting._Margins(
            blocks, [FitSpec(replace(BOOSTING_PARAMS, subsample=subsample))]
        )._rdd.first()
    assert (sampling_hashes is None) == (subsample == 1)


def test_training_rows_are_shuffled_as_one_byte_per_feature(spark, monkeypatch):
    feature_names = [f"x{index}" for index in range(20)]
    feature_exprs = [f"double(hash(id, '{name}')) AS {name}" for name in feature_names]
    df = spark.range(40_000).selectExpr(
        "id AS visit_id", "int(id % 2) AS delayed", *feature_exprs
    )
    training_set = TrainingSet.of(df, feature_names)
    repartitioned_dfs = []
    original_repartition = type(df).repartitionById
    monkeypatch.setattr(
        type(df),
        "repartitionById",
        lambda *args: repartitioned_dfs.append(original_repartition(*args))
        or repartitioned_dfs[-1],
    )
    with as_blocks(
        training_set, Bins(compute_threshold_splits(df, training_set.feature_means))
    ) as blocks:
        sampling_hashes = np.concatenate([block[3] for block in blocks.rdd.collect()])
    assert len(sampling_hashes) == len(set(sampling_hashes)) == training_set.size
    assert (
        0
        < sum(measure_shuffle_bytes(repartitioned_dfs[0]))
        < 2 * len(feature_names) * training_set.size
    )
