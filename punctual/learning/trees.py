"""Decision tree ensembles: vectorized traversal for a block of rows, and conversion to and from a node table.

Trees are stored level by level. The children of a level's k-th internal node are nodes 2k and 2k + 1 of the next,
whichever tree they belong to. The rows at a node are stored as a bitset, so a split costs one AND per 64 rows.

A *path* has one bit for each level below the root, where 1 means right. It is zero-padded below a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from punctual.learning.bins import Bins, Split, pack_bitsets

LEAF = -1

# ``split`` is an index into ``Bins.splits``, or LEAF. ``gradient`` and ``weight`` are the gradient and hessian sums.
NODE_DTYPE = np.dtype(
    [
        ("tree_no", "i4"),
        ("node_no", "i4"),
        ("split", "i4"),
        ("gain", "f8"),
        ("leaf_value", "f8"),
        ("visits", "i8"),
        ("gradient", "f8"),
        ("weight", "f8"),
    ]
)

_SPLIT_SCHEMA = pa.schema(
    zip(Split._fields, (pa.string(), pa.float64(), pa.bool_(), pa.string()))
)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(np.minimum(-margins, 700)))


def traverse_levels(
    bins: Bins, codes: np.ndarray, n_trees: int, splits: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's root indices and row bitsets, from the roots to the level below the last ``splits``."""
    used_splits = np.unique(np.concatenate([[LEAF], *splits]))[1:]
    right_rows = bins.right_rows(codes, used_splits)
    roots = np.arange(n_trees)
    bitsets = pack_bitsets(np.ones((1, codes.shape[1]), bool)).repeat(n_trees, axis=0)
    for level in splits:
        yield roots, bitsets
        parents = np.flatnonzero(level != LEAF)
        roots = roots[parents.repeat(2)]
        bitsets = bitsets.take(parents.repeat(2), axis=0)
        bitsets[1::2] &= right_rows.take(
            np.searchsorted(used_splits, level[parents]), axis=0
        )
        bitsets[0::2] ^= bitsets[1::2]
    yield roots, bitsets


def row_paths(
    bins: Bins, codes: np.ndarray, n_trees: int, splits: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each row's path through each tree, down to the level below the last ``splits``."""
    paths = np.zeros(
        (n_trees, codes.shape[1]), np.min_scalar_type(2 ** len(splits) - 1)
    )
    for roots, bitsets in islice(
        traverse_levels(bins, codes, n_trees, splits), 1, None
    ):
        active_trees, offsets = np.unique(roots[1::2], return_index=True)
        right_bitsets = np.bitwise_or.reduceat(bitsets[1::2], offsets)
        paths += paths
        paths[active_trees] |= np.unpackbits(
            right_bitsets.view(np.uint8), axis=1, count=codes.shape[1]
        )
    return paths


def values_by_path(
    splits: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> np.ndarray:
    """Build a lookup table of terminal node values by tree and path. ``values`` has one more level than ``splits``."""
    table = np.zeros((len(values[0]), 2 ** len(splits)), values[0].dtype)
    positions = np.arange(len(values[0]))
    table[:, 0] = values[0]
    for depth, (level, child_values) in enumerate(
        zip(splits, values[1:], strict=True), 1
    ):
        positions = np.add.outer(2 * positions[level != LEAF], [0, 1]).ravel()
        table.ravel()[positions << len(splits) - depth] = child_values
    return table


class NodePaths:
    """Paths to selected ``nodes`` on the level below the last ``splits``. ``roots`` holds each node's tree index."""

    def __init__(self, splits: Sequence[np.ndarray], nodes: np.ndarray) -> None:
        self._steps = []
        for level in reversed(splits):
            parents = np.flatnonzero(level != LEAF)[nodes // 2]
            branches = level[parents], nodes % 2
            nodes, parent_indices = np.unique(parents, return_inverse=True)
            self._steps.insert(0, (parent_indices, *branches))
        self._used = np.unique(
            np.concatenate([split_ids for _, split_ids, _ in self._steps])
        )
        self._trees = len(nodes)
        self.roots = reduce(
            np.take, (parent_indices for parent_indices, *_ in self._steps), nodes
        )

    def sets(self, bins: Bins, codes: np.ndarray) -> np.ndarray:
        """Return each selected node's row bitset, skipping branches that lead to no selected node."""
        right_rows = bins.right_rows(codes, self._used)
        branch_masks = np.concatenate([~right_rows, right_rows])
        bitsets = pack_bitsets(np.ones((1, codes.shape[1]), bool)).repeat(
            self._trees, axis=0
        )
        for parent_indices, split_ids, is_right in self._steps:
            bitsets = bitsets.take(parent_indices, axis=0)
            bitsets &= branch_masks.take(
                np.searchsorted(self._used, split_ids) + is_right * len(self._used),
                axis=0,
            )
        return bitsets


def bitset_members(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in the union of disjoint bitsets, and each row's bitset index. Overwrites ``bitsets``."""
    set_indices = np.zeros(64 * bitsets.shape[1], np.min_scalar_type(len(bitsets) - 1))
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper = bitsets[: 1 << bit], bitsets[1 << bit :]
        set_indices += set_indices
        set_indices |= np.unpackbits(np.bitwise_or.reduce(upper).view(np.uint8))
        bitsets[: len(upper)] |= upper
    row_indices = np.flatnonzero(np.unpackbits(bitsets.view(np.uint8)).view(bool))
    return row_indices, set_indices.take(row_indices)


class TreeEnsemble(NamedTuple):
    """The trees of one model, stored as one array of ``NODE_DTYPE`` records per level."""

    bins: Bins
    levels: Sequence[np.ndarray]

    @classmethod
    def of(cls, bins: Bins, nodes: np.ndarray) -> TreeEnsemble:
        """Build an ensemble from nodes in any order. A root is node 1, and the children of n are 2n and 2n + 1."""
        depths = np.frexp(nodes["node_no"])[1]
        order = np.lexsort((nodes["node_no"], nodes["tree_no"], depths))
        return cls(
            bins, np.split(nodes[order], np.flatnonzero(np.diff(depths[order])) + 1)
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> TreeEnsemble:
        """Deserialize an ensemble from the output of ``to_table``."""
        nodes = np.zeros(table.num_rows, NODE_DTYPE)
        split_ids = {}
        splits = map(Split, *(table[name].to_pylist() for name in Split._fields))
        nodes["split"] = [
            split_ids.setdefault(split, len(split_ids)) if split.feature else LEAF
            for split in splits
        ]
        for name in set(NODE_DTYPE.names) - {"split"}:
            nodes[name] = table[name].fill_null(0)
        return cls.of(Bins(list(split_ids)), nodes)

    def to_table(self) -> pa.Table:
        """Serialize to one row per node. Split fields and ``gain`` are null for leaves, ``leaf_value`` for the rest."""
        nodes = np.concatenate(self.levels)
        is_leaf = nodes["split"] == LEAF
        null_masks = {"split": is_leaf, "gain": is_leaf, "leaf_value": ~is_leaf}
        columns = {
            name: pa.array(nodes[name].copy(), mask=null_masks.get(name))
            for name in NODE_DTYPE.names
        }
        splits = pa.Table.from_pylist(
            [split._asdict() for split in self.bins.splits], _SPLIT_SCHEMA
        )
        node_splits = splits.take(columns.pop("split"))
        return pa.table(
            columns | dict(zip(node_splits.column_names, node_splits.columns))
        )

    def first(self, n_trees: int) -> TreeEnsemble:
        """Return the ensemble truncated to its first ``n_trees`` trees."""
        return self._replace(
            levels=[level[level["tree_no"] <= n_trees] for level in self.levels]
        )

    def _field(self, name: str) -> list[np.ndarray]:
        return [level[name] for level in self.levels]

    def margins(self, codes: np.ndarray) -> np.ndarray:
        """Compute each row's log odds by summing its leaf values in an order independent of the other rows."""
        total = np.zeros(codes.shape[1])
        splits = self._field("split")[:-1]
        leaf_values = values_by_path(splits, self._field("leaf_value"))
        for values, paths in zip(
            leaf_values, row_paths(self.bins, codes, len(leaf_values), splits)
        ):
            total += values.take(paths)
        return total

    def visits(self, codes: np.ndarray) -> np.ndarray:
        """Count the rows that reach each node, in level order."""
        levels = traverse_levels(
            self.bins, codes, len(self.levels[0]), self._field("split")
        )
        return np.concatenate(
            [
                np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
                for _, bitsets in levels
            ]
        )
