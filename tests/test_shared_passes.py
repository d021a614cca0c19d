"""Tests that boosting passes skip redundant computation without changing the fitted trees."""

from dataclasses import replace

import numpy as np
import pytest

from punctual.learning import boosting
from punctual.learning.bins import Bins, Split, compute_threshold_splits
from punctual.learning.blocks import as_blocks
from punctual.learning.boosting import BoostingParams, FitSpec, fit_boosted_trees
from punctual.learning.matrix import TrainingSet
from punctual.learning.trees import LEAF, NodePaths, traverse_levels, bitset_members


@pytest.fixture(scope="module")
def blocks(spark):
    df = spark.range(900).selectExpr(
        "id AS visit_id", "pmod(hash(id, 1), 20) x", "pmod(hash(id, 2), 20) y"
    )
    training = TrainingSet.of(
        df.selectExpr("*", "int(x + y + pmod(hash(visit_id), 30) > 35) AS delayed"),
        ["x", "y"],
    )
    with as_blocks(
        training, Bins(compute_threshold_splits(training.rows, training.feature_means))
    ) as cached_blocks:
        yield cached_blocks


def test_fits_share_aggregation_until_trees_diverge(blocks, monkeypatch):
    base_params = BoostingParams(trees=3, max_depth=2, learning_rate=0.3)
    overrides = (
        {},
        {"min_child_weight": 3},
        {"min_child_weight": 60},
        {"learning_rate": 0.1},
        {"subsample": 0.8},
    )
    fit_specs = [FitSpec(replace(base_params, **override)) for override in overrides]
    expected = [fit_boosted_trees(blocks, [spec])[0].to_table() for spec in fit_specs]
    aggregation_sizes = []
    original_sum_over = boosting.sum_over
    monkeypatch.setattr(
        boosting,
        "sum_over",
        lambda *args: aggregation_sizes.append(args[2][0]) or original_sum_over(*args),
    )
    assert [
        trees.to_table() for trees in fit_boosted_trees(blocks, fit_specs)
    ] == expected
    assert expected[0] == expected[1] != expected[2] and aggregation_sizes[::2] == [
        2,
        4,
        4,
    ]


def test_node_paths_select_same_rows_as_full_traversal():
    bins = Bins(
        [
            Split(feature, float(threshold), True)
            for feature in "xy"
            for threshold in range(4)
        ]
    )
    bin_codes = np.random.default_rng(3).integers(0, 6, (2, 200), np.uint8)
    splits = [np.array([1, LEAF, 6]), np.array([5, LEAF, 0, 2])]
    nodes = np.array([1, 4, 5])
    *_, (roots, bitsets) = traverse_levels(bins, bin_codes, 3, splits)
    paths = NodePaths(splits, nodes)
    np.testing.assert_array_equal(paths.sets(bins, bin_codes), bitsets[nodes])
    # Row sets are only disjoint for nodes of the same tree (here, the last two).
    row_indices, set_indices = bitset_members(paths.sets(bins, bin_codes)[1:])
    expected = [
        np.flatnonzero(np.unpackbits(bitset.view(np.uint8))).tolist()
        for bitset in bitsets[nodes]
    ]
    assert [
        row_indices[set_indices == set_index].tolist() for set_index in range(2)
    ] == expected[1:]
    assert paths.roots.tolist() == roots[nodes].tolist()
