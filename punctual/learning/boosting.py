"""Second-order gradient boosting that trains many models in shared passes over the data (Chen and Guestrin, 2016).

Rows stay in their partitions. For each tree level, one pass aggregates the log-loss derivatives into a histogram
per node, for all models at once, and the driver selects splits from those histograms. Only the sibling with the
smaller hessian sum is aggregated; the other is derived by histogram subtraction. A search over 48 fits thus takes
the same 1,400 passes as one fit of 200 trees of depth 7, whereas Spark ML takes 58,000 and cannot route nulls.

A row's two derivatives are packed into one complex number, gradient + i * hessian, so one addition sums both.
"""

from __future__ import annotations

import operator
import random
from collections.abc import Hashable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from punctual.functions.numbers import SEED
from punctual.learning.bins import Bins, FeatureBundles, pack_bitsets
from punctual.learning.blocks import STORAGE, Block, Blocks, sum_over
from punctual.learning.trees import (
    LEAF,
    NODE_DTYPE,
    TreeEnsemble,
    NodePaths,
    values_by_path,
    bitset_members,
    row_paths,
)
from punctual.sources import files

MAX_DEPTH = 16

# L2 regularization: added to a leaf's hessian sum, which shrinks the values of low-weight leaves.
_RIDGE = 1.0
_LEAST_GAIN = 1e-12

# Adding and subtracting this rounds a derivative to a multiple of 2 ** -36. Sums up to 2 ** 17 are then exact,
# so ties between splits break the same way regardless of partitioning.
_ROUNDER = 1.5 * 2.0**16

# Checkpoint interval: at most this many trees are recomputed after an executor is lost.
_CHECKPOINT_TREES = 8

# Histogram cells per split-search batch, sized to fit in the CPU cache.
_SEARCHED_CELLS = 8000

# Feature bundles are sized for this many rows per cell in each task, within these bounds on the cell count.
_ROWS_PER_CELL = 32
_BUNDLE_CELLS = 34, 4096

# Number of node bitsets unpacked into row indices at a time.
_UNPACKED_NODES = 32

_UNWANTED = -1

_BlockWithMargins = tuple[Block, np.ndarray]

# A fit's margins, and the start and end offsets of its nodes among the requested nodes.
_NodeRequest = tuple[np.ndarray, int, int]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for log-loss boosted trees. ``min_child_weight`` is the minimum sum of p * (1 - p) in a leaf."""

    trees: int
    max_depth: int
    learning_rate: float
    min_child_weight: int = 1
    subsample: float = 1.0

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or not 1 <= self.max_depth <= MAX_DEPTH
            or not 0 < self.subsample <= 1
        ):
            raise ValueError(
                f"{self} needs a tree, a depth from 1 to {MAX_DEPTH} and a subsample above 0, up to 1."
            )

    def as_published(self) -> dict[str, float]:
        """Return the hyperparameters under the names used in the feature importance document."""
        return {
            "learning_rate": self.learning_rate,
            "max_depth": self.max_depth,
            "min_child_weight": self.min_child_weight,
            "n_estimators": self.trees,
            "subsample": self.subsample,
        }


# The best known hyperparameters, and a cheaper preset for jobs that only need a reasonably good model.
BEST_BOOSTING = BoostingParams(trees=200, max_depth=7, learning_rate=0.3)
QUICK_BOOSTING = BoostingParams(
    trees=10, max_depth=5, learning_rate=0.3, min_child_weight=10
)


class FitSpec(NamedTuple):
    """A model to train, either on all rows or with one fold held out."""

    setting: BoostingParams
    held_out: int = -1


class _BlockKernel(NamedTuple):
    """Per-block computations. A block's margins have one row for each fit that does not hold out its fold."""

    bins: Bins

    def histograms(
        self,
        items: Iterable[_BlockWithMargins],
        held_out: np.ndarray,
        sample_rates: np.ndarray,
        hash_multiplier: int,
        splits: Sequence[np.ndarray],
        slots: np.ndarray,
        bundle_cells: int,
    ) -> np.ndarray:
        bundles = FeatureBundles(self.bins.widths, bundle_cells)
        sums = np.zeros((slots.max() + 1, bundles.size), complex)
        requested = np.flatnonzero(slots != _UNWANTED)
        paths = NodePaths(splits, requested) if splits else None
        slots = slots[requested]
        offsets = np.searchsorted(
            paths.roots if paths else requested, range(len(held_out) + 1)
        )
        for (fold, codes, labels, row_hashes), margins in items:
            draws = (
                (row_hashes * hash_multiplier >> 11) / 2**53
                if sample_rates.min() < 1
                else np.zeros(len(labels))
            )
            cells, fits = bundles.cells(codes), np.flatnonzero(held_out != fold)
            if paths:
                # Gathering scattered rows is much faster when each row's cells are contiguous in memory.
                cells = cells.T.copy()
                bitsets = paths.sets(self.bins, codes)
            for rate in set(sample_rates[fits]):
                sample_mask = pack_bitsets(draws[None] < rate)
                requests = [
                    (fit_margins, *offsets[fit : fit + 2])
                    for fit, fit_margins in zip(fits, margins)
                    if sample_rates[fit] == rate
                ]
                if paths:
                    batches = _iter_node_gradients(
                        cells, labels, sample_mask, requests, slots, bitsets
                    )
                else:
                    batches = _iter_root_gradients(
                        cells, labels, sample_mask, requests, slots
                    )
                for batch in batches:
                    bundles.tally(sums, *batch)
        return bundles.histograms(sums)

    def advanced(
        self,
        item: _BlockWithMargins,
        held_out: np.ndarray,
        splits: Sequence[np.ndarray],
        values: Sequence[np.ndarray],
    ) -> _BlockWithMargins:
        (fold, codes, *_), margins = item[0], item[1].copy()
        leaf_values = values_by_path(splits, values)
        paths = row_paths(self.bins, codes, len(held_out), splits)
        for fit, fit_margins in zip(np.flatnonzero(held_out != fold), margins):
            fit_margins += leaf_values[fit].take(paths[fit])
        return item[0], margins


def _iter_root_gradients(
    cells: np.ndarray,
    labels: np.ndarray,
    sample_mask: np.ndarray,
    requests: Sequence[_NodeRequest],
    slots: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the histogram slot, cells and derivatives for each requested root. All share the same sampled rows."""
    row_indices, _ = bitset_members(sample_mask.copy())
    cells = cells.take(row_indices, axis=1)
    labels = labels.take(row_indices)
    for margins, start, end in requests:
        if start < end:
            yield slots[start], cells, _compute_derivatives(
                margins.take(row_indices), labels
            )


def _iter_node_gradients(
    cells: np.ndarray,
    labels: np.ndarray,
    sample_mask: np.ndarray,
    requests: Sequence[_NodeRequest],
    slots: np.ndarray,
    bitsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``_iter_root_gradients``, for non-root nodes given their row ``bitsets``. ``cells`` is indexed by row."""
    for margins, start, end in requests:
        for batch_start in range(start, end, _UNPACKED_NODES):
            nodes = slice(batch_start, min(batch_start + _UNPACKED_NODES, end))
            row_indices, node_indices = bitset_members(bitsets[nodes] & sample_mask)
            derivatives = _compute_derivatives(
                margins.take(row_indices), labels.take(row_indices)
            )
            yield slots[nodes].take(node_indices), cells.take(
                row_indices, axis=0
            ).T, derivatives


def _init_margins(
    block: Block, held_out: np.ndarray, subsampled: bool
) -> _BlockWithMargins:
    """Pair a block with zero margins. Every pass reads the whole block, so drop its row hashes unless subsampling."""
    fold, codes, labels, row_hashes = block
    return (fold, codes, labels, row_hashes if subsampled else None), np.zeros(
        ((held_out != fold).sum(), len(labels))
    )


class _Margins:
    """The current log odds of each block's rows, stored with the block for every fit that trains on it.

    Fits are equivalent if they sample the same rows and have identical trees so far, for example when they differ
    only in a ``min_child_weight`` that has not yet constrained a split. Their nodes below the same splits are also
    equivalent, so histograms are computed once per equivalence class (``_kinds``).
    """

    def __init__(self, blocks: Blocks, fits: Sequence[FitSpec]) -> None:
        self._spark = blocks.spark
        self._kernel = blocks.kernel(_BlockKernel)
        self._width = blocks.bins.histogram_size
        self._held_out = held_out = np.array([fit.held_out for fit in fits])
        self._shares = np.array([fit.setting.subsample for fit in fits])
        subsampled = self._shares.min() < 1
        self._rdd = blocks.rdd.map(
            lambda block: _init_margins(block, held_out, subsampled)
        )
        self._kept = []
        self._trees = 0
        self._task_rows = blocks.task_rows
        self._kinds = _factorize((fit.held_out, fit.setting.subsample) for fit in fits)

    def _node_kinds(self, splits: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each node's equivalence class ID, from the roots down to the level below ``splits``."""
        class_ids = [self._kinds]
        for level in splits:
            _, inverse = np.unique(
                ((class_ids[-1] << 32) + level)[level != LEAF], return_inverse=True
            )
            class_ids.append(
                np.add.outer(2 * inverse, [1, 2]).ravel() + class_ids[-1].max()
            )
        return class_ids

    def histograms(
        self, splits: Sequence[np.ndarray], requested: np.ndarray
    ) -> np.ndarray:
        """Compute, in one pass, the next tree's histograms for the ``requested`` nodes on the level below ``splits``."""
        hash_multiplier = random.Random(f"{SEED}:{self._trees}").getrandbits(64) | 1
        class_ids = self._node_kinds(splits)[-1]
        _, unique_indices, inverse = np.unique(
            class_ids[requested], return_index=True, return_inverse=True
        )
        requested = requested[unique_indices]
        slots = np.full(len(class_ids), _UNWANTED)
        slots[requested] = np.arange(len(requested))
        rows_per_node = self._task_rows * len(self._held_out) // len(inverse)
        bundle_cells = int(np.clip(rows_per_node // _ROWS_PER_CELL, *_BUNDLE_CELLS))
        kernel = self._kernel
        args = (
            self._held_out,
            self._shares,
            hash_multiplier,
            splits,
            slots,
            bundle_cells,
        )
        partials_rdd = self._rdd.mapPartitions(
            lambda items: [kernel().histograms(items, *args)]
        )
        totals = sum_over(
            partials_rdd, operator.iadd, (len(requested), self._width), complex
        )
        if not splits:
            self._let_go_of_earlier()
        return totals[inverse]

    def add_trees(
        self, splits: Sequence[np.ndarray], values: Sequence[np.ndarray]
    ) -> None:
        """Add a tree to every fit. The margins are updated lazily, during the next pass."""
        kernel = self._kernel
        args = (self._held_out, splits, values)
        self._rdd = self._rdd.map(lambda item: kernel().advanced(item, *args)).persist(
            STORAGE
        )
        self._kept.append(self._rdd)
        signatures = np.hstack(
            [
                values_by_path(splits, self._node_kinds(splits)),
                values_by_path(splits, values),
            ]
        )
        self._kinds = _factorize(signature.tobytes() for signature in signatures)
        self._trees += 1
        if self._trees % _CHECKPOINT_TREES == 0:
            files.mark_for_checkpoint(self._spark, self._rdd)

    def _let_go_of_earlier(self) -> None:
        """Unpersist the previous margins once the latest are cached, and release the lineage once checkpointed."""
        if len(self._kept) > 1:
            self._kept[-2].unpersist()
            while len(self._kept) > 1 and self._rdd.isCheckpointed():
                files.unpersist_rdd(self._spark, self._kept.pop(0))

    def close(self) -> None:
        """Release all cached RDDs and checkpoints."""
        while self._kept:
            files.unpersist_rdd(self._spark, self._kept.pop())


def _factorize(keys: Iterable[Hashable]) -> np.ndarray:
    """Encode keys as integer IDs, giving equal keys the same ID."""
    key_ids = {}
    return np.array([key_ids.setdefault(key, len(key_ids)) for key in keys])


def _compute_derivatives(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's gradient and hessian. Overwrites ``margins`` to avoid allocating an array at every step."""
    probs = margins
    derivatives = np.empty(len(labels), complex)
    with np.errstate(over="ignore"):
        np.exp(np.negative(margins, out=probs), out=probs)
    probs += 1
    np.divide(1, probs, out=probs)
    derivatives.real, derivatives.imag = probs - labels, probs * (1 - probs)
    components = derivatives.view(float)
    components += _ROUNDER
    components -= _ROUNDER
    return derivatives


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums.real**2 / (sums.imag + _RIDGE)


def _find_best_splits(
    bins: Bins, histograms: np.ndarray, min_weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Return the nodes with enough gain to split, and for each its best split, gain and right-child sums."""

    def search_batch(nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        totals = histograms[nodes, :1]
        right = bins.right_sums(histograms[nodes])
        left = totals - right
        gains = (
            _structure_score(left) + _structure_score(right) - _structure_score(totals)
        )
        gains *= np.minimum(left.imag, right.imag) >= min_weights[nodes, None]
        splittable = np.flatnonzero(gains.max(axis=1, initial=0) > _LEAST_GAIN)
        best = gains[splittable].argmax(axis=1) if len(splittable) else splittable
        return nodes[splittable], best, gains[splittable, best], right[splittable, best]

    candidates = np.flatnonzero(histograms[:, 0].imag >= 2 * min_weights)
    batches = np.array_split(
        candidates, len(candidates) * bins.histogram_size // _SEARCHED_CELLS + 1
    )
    return map(np.concatenate, zip(*map(search_batch, batches)))


def _grow_trees(
    margins: _Margins, bins: Bins, param_sets: Sequence[BoostingParams]
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree per fit, level by level. Return the nodes and the index of the fit each belongs to."""
    max_depths, learning_rates, min_weights = np.array(
        [(p.max_depth, p.learning_rate, p.min_child_weight) for p in param_sets]
    ).T
    fit_ids = np.arange(len(param_sets))
    node_ids = np.ones(len(param_sets), int)
    histograms = margins.histograms([], fit_ids)
    sums, levels, splits = histograms[:, 0], [], []
    while len(fit_ids):
        level = np.zeros(len(fit_ids), NODE_DTYPE)
        level["node_no"], level["split"], level["gradient"], level["weight"] = (
            node_ids,
            LEAF,
            sums.real,
            sums.imag,
        )
        level["leaf_value"] = (
            -learning_rates[fit_ids] * sums.real / (sums.imag + _RIDGE)
        )
        levels.append((level, fit_ids))
        can_split = max_depths[fit_ids] > len(splits)
        if not can_split.any():
            break
        if splits:
            smaller_siblings = np.arange(0, len(sums), 2) + (
                sums.imag[1::2] < sums.imag[0::2]
            )
            histograms = histograms.repeat(2, axis=0)
            histograms[smaller_siblings] = sibling_histograms = margins.histograms(
                splits, smaller_siblings
            )
            histograms[smaller_siblings ^ 1] -= sibling_histograms

        parents, best, gains, right = _find_best_splits(
            bins, histograms, np.where(can_split, min_weights[fit_ids], np.inf)
        )
        level["split"][parents], level["gain"][parents] = best, gains
        splits.append(level["split"].copy())
        histograms = histograms[parents]
        fit_ids = fit_ids[parents].repeat(2)
        node_ids = np.add.outer(2 * node_ids[parents], [0, 1]).ravel()
        sums = np.stack([histograms[:, 0] - right, right], axis=1).ravel()

    margins.add_trees(
        splits[: len(levels) - 1], [level["leaf_value"].copy() for level, _ in levels]
    )
    nodes, fit_ids = map(np.concatenate, zip(*levels))
    return nodes, fit_ids


def fit_boosted_trees(blocks: Blocks, fits: Sequence[FitSpec]) -> list[TreeEnsemble]:
    """Train all fits together. Each produces the same trees as it would if trained separately."""
    param_sets = [fit.setting for fit in fits]
    rounds = []
    with closing(_Margins(blocks, fits)) as margins:
        for tree_no in range(1, max(params.trees for params in param_sets) + 1):
            rounds.append(_grow_trees(margins, blocks.bins, param_sets))
            rounds[-1][0]["tree_no"] = tree_no
    nodes, fit_ids = map(np.concatenate, zip(*rounds))
    return [
        TreeEnsemble.of(blocks.bins, nodes[fit_ids == i]).first(params.trees)
        for i, params in enumerate(param_sets)
    ]


def with_node_counts(blocks: Blocks, trees: TreeEnsemble) -> TreeEnsemble:
    """Return the trees with the number of rows that reach each node, including rows excluded by subsampling."""
    nodes = np.concatenate(trees.levels)

    def accumulate_counts(counts: np.ndarray, block: Block) -> None:
        counts += trees.visits(block[1])

    nodes["visits"] = sum_over(blocks.rdd, accumulate_counts, [len(nodes)], np.int64)
    return TreeEnsemble.of(trees.bins, nodes)
