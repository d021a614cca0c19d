"""Exact similarity join with prefix filtering, to find missing edges between components (Xiao et al. 2008).

Each set's shingles are sorted from rarest to most frequent. The first shingle that two similar sets share must
appear early in both lists, because the suffix starting there must contain their entire intersection. Each
position therefore has a ``reach``: the largest set size that could still meet the threshold if the first match
were at that position. Only these prefixes are indexed, which skips common passages because they sort last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.numbers import integer_divide
from punctual.llm import tiles
from punctual.llm.arrays import to_list_array
from punctual.llm.batches import map_rows
from punctual.llm.components import with_component
from punctual.llm.shingles import ShingleSets
from punctual.operators.joins import join_summary
from punctual.sources.files import materialize

_PARITY_WORDS = 32
_ENTRY_COLUMNS = ("shingle", "node", "size", "reach")


def index_prefixes(
    texts: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Build an inverted index (``shingle``, ``node``, ``size``, ``reach``) of each text's shared prefix shingles."""

    def compute_shingles(column: pa.Array) -> list:
        shingle_sets = ShingleSets.of(column, shingle_words)
        return [
            shingle_sets.sizes,
            to_list_array(shingle_sets.hashes.view(np.int64), shingle_sets.offsets),
        ]

    shingle_sets = materialize(
        map_rows(
            texts, ["text"], compute_shingles, "size bigint, shingles array<bigint>"
        )
    )
    postings = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared_postings = join_summary(
        postings,
        postings.groupBy("shingle").count().filter(F.col("count") > 1),
        "shingle",
        "inner",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    suffix_length, size = F.col("rest"), F.col("size")
    prefixes = shared_postings.withColumn(
        "rest", F.row_number().over(frequency_window).cast("bigint")
    ).filter(100 * suffix_length >= threshold_pct * size)
    return prefixes.withColumn(
        "reach",
        integer_divide((100 + threshold_pct) * suffix_length, threshold_pct) - size,
    ).select(*_ENTRY_COLUMNS)


def find_unresolved_entries(index: DataFrame, components: DataFrame) -> DataFrame:
    """Return the entries that could still merge two components, with their ``component`` and shingle ``leader``.

    The smaller set of a similar pair must have ``reach >= size``; ``smallest_host`` is the minimum size of such
    entries. The leader has the largest ``reach - size``: in a near-duplicate cluster, it is closest to the original.
    """
    entries = materialize(with_component(index.select(*_ENTRY_COLUMNS), components))
    slack = F.col("reach") - F.col("size")
    shingle_stats = entries.groupBy("shingle").agg(
        F.max(
            F.struct(slack.alias("spare"), "node", "size", "reach", "component")
        ).alias("leader"),
        F.min(F.when(slack >= 0, F.col("size"))).alias("smallest_host"),
        (F.min("component") != F.max("component")).alias("divided"),
        F.count("*").alias("holders"),
    )
    joined = join_summary(entries, shingle_stats.filter("divided"), "shingle", "inner")
    return joined.filter(F.col("reach") >= F.col("smallest_host")).select(
        *_ENTRY_COLUMNS, "component", "leader", "holders"
    )


def _is_candidate_pair(left: Column, right: Column) -> Column:
    return (
        (left.component != right.component)
        & (left.size <= right.reach)
        & (right.size <= left.reach)
    )


def _pairs(df: DataFrame, left: Column | str, right: Column | str) -> DataFrame:
    return df.select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    ).distinct()


def leader_pairs(entries: DataFrame) -> DataFrame:
    """Pair each node with its best leader, if any. Verifying these first leaves few pairs to enumerate."""
    candidates = entries.filter(
        _is_candidate_pair(F.struct("size", "reach", "component"), F.col("leader"))
    )
    return _pairs(
        candidates.groupBy("node").agg(F.max("leader").alias("leader")),
        "node",
        "leader.node",
    )


def remaining_pairs(
    entries: DataFrame, texts: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return all cross-component node pairs that are not pruned by an exact bound."""

    def compute_parities(column: pa.Array) -> list:
        bitmaps = ShingleSets.of(column, shingle_words).parities(_PARITY_WORDS)
        return [
            to_list_array(bitmaps.ravel(), np.arange(len(bitmaps) + 1) * _PARITY_WORDS)
        ]

    postings = materialize(tiles.merge_posting_lists(entries))
    node_bitmaps = map_rows(
        texts.join(postings.select("node").distinct(), "node"),
        ["text"],
        compute_parities,
        "bits array<bigint>",
    )
    return tiles.find_candidate_pairs(
        tiles.assign_tiles(postings, tiles.BLOCK_NODES).join(node_bitmaps, "node"),
        threshold_pct,
    )
