"""Prune candidate pairs from long posting lists with a cheap bitmap filter, distributed across tasks.

Pages built from the same template co-occur in dozens of posting lists. Those lists are merged so that each pair
is tested once. Each list is then split into blocks, and each *tile* (a pair of blocks) is evaluated as a matrix
within one task. Only pairs that an exact bound cannot prune are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.kernels import iter_consecutive_groups
from punctual.llm.components import connected_components, with_component
from punctual.operators.joins import join_summary
from punctual.session import shuffle_partitions
from punctual.sources.files import materialize

BLOCK_NODES = 4096

_PAIR_BATCH_SIZE = 1 << 16
_SHINGLES_PER_WORD = 48
_MEMBER_COLUMNS = ("node", "size", "component")


def merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Assign unresolved postings to a ``list``, merging overlapping posting lists when that yields fewer pairs."""
    edge_cols = F.greatest("node", "leader.node").alias("high"), F.least(
        "node", "leader.node"
    ).alias("low")
    pools = connected_components(
        materialize(postings.select(*edge_cols).filter("high != low").distinct())
    )
    labeled = with_component(postings.withColumnRenamed("component", "own"), pools)
    labeled = labeled.withColumnRenamed("component", "pool").withColumnRenamed(
        "own", "component"
    )
    members = labeled.groupBy("pool", *_MEMBER_COLUMNS).agg(
        F.max("reach").alias("reach"), F.sum("holders").alias("meetings")
    )
    members = materialize(members)
    sparse = (
        members.groupBy("pool")
        .agg((F.count("*") > F.avg("meetings")).alias("sparse"))
        .filter("sparse")
    )
    unmerged = join_summary(labeled, sparse, "pool", "left_semi").select(
        F.col("shingle").alias("list"), *_MEMBER_COLUMNS, "reach"
    )
    merged = join_summary(members, sparse, "pool", "left_anti").withColumnRenamed(
        "pool", "list"
    )
    return unmerged.unionByName(merged.drop("meetings"))


def assign_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Replicate each member to every ``tile`` of its ``block``. A tile has at most about ``2 * block_nodes`` rows.

    Blocks of a list's largest component are paired only with blocks of its remaining (minority) members,
    never with each other.
    """
    component_sizes = members.groupBy("list", "component").count()
    list_stats = component_sizes.groupBy("list").agg(
        F.max(F.struct("count", "component")).component.alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / block_nodes).alias("stray_blocks"),
        F.ceil(F.max("count") / block_nodes).alias("settled_blocks"),
    )
    is_minority = F.col("component") != F.col("largest")
    n_minority = F.col("stray_blocks")
    n_largest = F.col("settled_blocks")

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("node"), n_blocks)

    tiled = join_summary(members, list_stats.filter(n_minority > 0), "list", "inner")
    tiled = tiled.withColumn(
        "block",
        F.when(is_minority, hash_to_block(n_minority)).otherwise(
            n_minority + hash_to_block(n_largest)
        ),
    )
    tiled = tiled.withColumn(
        "other",
        F.explode(
            F.sequence(F.lit(0), n_minority + is_minority.cast("int") * n_largest - 1)
        ),
    )
    tile = F.xxhash64(
        "list", F.least("block", "other"), F.greatest("block", "other")
    ).alias("tile")
    return tiled.select(
        *members.drop("list").columns,
        tile,
        F.signum(F.col("block") - F.col("other")).alias("side"),
    )


def _candidate_pairs_in_tile(
    tile: pa.RecordBatch, threshold_pct: int
) -> Iterator[np.ndarray]:
    """Yield candidate node pairs as 2 x N arrays. Most pairs are pruned using bitmaps XOR-folded to a few words."""
    node, size, component, max_size, side = (
        tile[name].to_numpy() for name in (*_MEMBER_COLUMNS, "reach", "side")
    )
    bitmaps = tile["bits"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    n_words = min(
        1 << int(np.median(size) // _SHINGLES_PER_WORD).bit_length(), bitmaps.shape[1]
    )
    folded = np.bitwise_xor.reduce(bitmaps.reshape(len(tile), -1, n_words), axis=1).T
    bit_budget = np.minimum(
        (100 - threshold_pct) * size // (100 + threshold_pct) + 1, 64 * n_words
    ).astype(np.int16)

    all_rows = np.flatnonzero(side <= 0)
    columns = np.flatnonzero(side >= 0)
    column_words = np.ascontiguousarray(folded[:, columns])
    for rows in np.array_split(
        all_rows, len(all_rows) * len(columns) // _PAIR_BATCH_SIZE + 1
    ):
        # A block paired with itself has a symmetric matrix, so only the upper triangle is needed.
        first_col = rows[0] if len(rows) and not side[0] else 0
        remaining_budget = bit_budget[rows, None] + bit_budget[columns[first_col:]]
        for left_words, right_words in zip(
            folded[:, rows], column_words[:, first_col:]
        ):
            remaining_budget -= np.bitwise_count(left_words[:, None] ^ right_words)
        left, right = np.divmod(
            np.flatnonzero(remaining_budget >= 0), max(remaining_budget.shape[1], 1)
        )
        left = rows[left]
        right = columns[first_col + right]
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = (100 + threshold_pct) * hamming_distance <= (
            100 - threshold_pct
        ) * (size[left] + size[right])
        is_candidate &= (
            (component[left] != component[right])
            & (size[left] <= max_size[right])
            & (size[right] <= max_size[left])
        )
        yield np.stack([node[left[is_candidate]], node[right[is_candidate]]])


def find_candidate_pairs(tiled: DataFrame, threshold_pct: int) -> DataFrame:
    """Return distinct (``high``, ``low``) pairs within tiles whose parity ``bits`` allow ``threshold_pct`` similarity."""

    def find_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in iter_consecutive_groups(batches, "tile"):
            for pairs in filter(
                np.size,
                _candidate_pairs_in_tile(
                    pa.concat_batches(list(tile_batches)), threshold_pct
                ),
            ):
                yield pa.record_batch(
                    {"high": pairs.max(axis=0), "low": pairs.min(axis=0)}
                )

    partitioned = tiled.repartition(
        shuffle_partitions(tiled.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        find_partition_pairs, "high bigint, low bigint"
    ).distinct()
