"""Candidate pairs of similar sets from an LSH forest (Bawa et al. 2005).

In each tree a set has a label, a sequence of MinHash values, and the tree is stored as the sorted labels.
Sets that agree in the first ``min_depth`` values form a region. Within a region each set's prefix is extended one
value at a time until at most ``leaf_size`` sets share it; those are its candidates. Sparse regions therefore stay
shallow and miss no pairs, while dense ones produce a bounded number of pairs per set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.numbers import SEED
from punctual.llm.arrays import to_list_array, mix64
from punctual.llm.shingles import ShingleSets
from punctual.operators.joins import join_summary

LABELS_SCHEMA = "array<struct<region: bigint, path: bigint>>"

# Number of one-byte values in a label's path, the part that follows its region prefix.
_PATH_DEPTH = 8
_OVERSIZED_REGION_NEIGHBORS = 2


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of an LSH forest."""

    trees: int
    min_depth: int = 4
    leaf_size: int = 8
    seed: int = SEED

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float = 1e-6
    ) -> ForestConfig:
        """Size a forest so a pair at ``similarity`` shares no region with probability at most ``false_negative_rate``.

        Uses the greatest region depth at which such a pair still collides in 40% of the trees.
        """
        similarity = min(similarity, 0.9)
        depth = max(1, math.floor(math.log(0.4, similarity)))
        return cls(
            math.ceil(math.log(false_negative_rate, 1 - similarity**depth)), depth
        )

    def labels(self, sets: ShingleSets) -> pa.ListArray:
        """Compute each set's label in every tree. Region hashes include the tree index, so one sort covers all trees."""
        depth = self.min_depth + _PATH_DEPTH
        num_sets = len(sets.sizes)
        minhashes = (
            sets.minhashes(self.trees * depth, self.seed)
            .reshape(-1, depth)
            .astype(np.uint64)
        )
        regions = mix64(np.tile(np.arange(self.trees, dtype=np.uint64), num_sets))
        for level in range(self.min_depth):
            regions = mix64(regions + minhashes[:, level])
        paths = (
            mix64(minhashes[:, self.min_depth :])
            .astype(np.uint8, order="C")
            .view(">i8")
            .ravel()
            .astype(np.int64)
        )
        labels = pa.StructArray.from_arrays(
            [regions.view(np.int64), paths], ["region", "path"]
        )
        return to_list_array(labels, np.arange(num_sets + 1) * self.trees)


def build_forest_index(nodes: DataFrame, leaf_size: int) -> DataFrame:
    """Return the index entries (``node``, ``size``, ``region``, ``path``) of regions with more than one node.

    ``crowded`` flags oversized regions, those with more than ``leaf_size`` entries.
    """
    entries = nodes.select("node", "size", F.inline("labels"))
    regions = entries.groupBy("region").count().filter(F.col("count") > 1)
    regions = regions.select("region", (F.col("count") > leaf_size).alias("crowded"))
    return join_summary(entries, regions, "region", "inner")


def candidates(entries: DataFrame, leaf_size: int, threshold_pct: int) -> DataFrame:
    """Return distinct node pairs (``high``, ``low``) whose sizes allow a similarity of ``threshold_pct`` percent.

    All pairs in a single-leaf region are candidates. In oversized regions, a node keeps only the
    lower-id neighbours with the longest common prefixes summed over all trees. That is enough to connect
    a cluster of near-duplicates, but the caller must search any oversized regions left disconnected.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = []
        for batch in batches:
            combined = pa.concat_batches([*tail, batch])
            tail = [combined.slice(max(0, combined.num_rows - leaf_size))]
            yield _neighbours(combined, leaf_size, threshold_pct)

    # Only oversized regions may be split across partitions, and they may be split at any point.
    split_key = F.when(F.col("crowded"), F.struct("path", "node"))
    ordered = entries.repartitionByRange("region", split_key).sortWithinPartitions(
        "region", "path", "node"
    )
    pairs = ordered.mapInArrow(
        generate_pairs, "high bigint, low bigint, prefix bigint, crowded boolean"
    )
    distinct = pairs.groupBy("high", "low").agg(
        F.sum("prefix").alias("prefix"), F.every("crowded").alias("crowded")
    )
    rank = F.row_number().over(
        Window.partitionBy("high").orderBy(F.desc("prefix"), "low")
    )
    selected = distinct.withColumn("rank", rank).filter(
        ~F.col("crowded") | (F.col("rank") <= _OVERSIZED_REGION_NEIGHBORS)
    )
    return selected.select("high", "low")


def _neighbours(
    entries: pa.RecordBatch, leaf_size: int, threshold_pct: int
) -> pa.RecordBatch:
    """Return the pairs of sorted entries that share a leaf or are adjacent in a region, and pass the size filter."""
    region, path, node, size = (
        entries[name].to_numpy() for name in ("region", "path", "node", "size")
    )

    def common_prefix_length(offset: int) -> np.ndarray:
        """Compare entries ``offset`` rows apart: 0 across regions, otherwise 1 plus their common path prefix length."""
        diff_bits = (path[offset:] ^ path[:-offset]).view(np.uint64)
        matching_levels = sum(
            diff_bits >> 8 * level == 0 for level in range(_PATH_DEPTH)
        )
        return (region[offset:] == region[:-offset]) * (1 + matching_levels)

    leaf_depth = np.ones(len(node), np.int64)
    overflow_depth = common_prefix_length(leaf_size)
    for offset in range(leaf_size + 1):
        depth_view = leaf_depth[offset : offset + len(overflow_depth)]
        np.maximum(depth_view, overflow_depth + 1, out=depth_view)

    matches = []
    for offset in range(1, max(leaf_size, 2)):
        prefix = common_prefix_length(offset)
        indices = np.flatnonzero(prefix >= (leaf_depth[:-offset] if offset > 1 else 1))
        matches.append((indices, indices + offset, prefix[indices]))
    left, right, prefix = map(np.concatenate, zip(*matches))
    pairs = {
        "high": np.maximum(node[left], node[right]),
        "low": np.minimum(node[left], node[right]),
        "prefix": prefix,
    }
    size_mask = 100 * np.minimum(size[left], size[right]) >= threshold_pct * np.maximum(
        size[left], size[right]
    )
    return pa.record_batch({**pairs, "crowded": entries["crowded"].take(left)}).filter(
        pa.array(size_mask)
    )
