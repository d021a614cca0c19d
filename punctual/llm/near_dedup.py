"""Near-duplicate detection on word shingles with a MinHash LSH forest.

Texts with identical shingle sets collapse into one node. The forest generates a few candidate pairs per node,
and each pair is verified on the full sets. A crowded region that still spans several connected components may
have missed edges, so its nodes go through an exact search. Components are therefore no smaller than with an
all-pairs comparison in every region, while a near-duplicate cluster costs only a few comparisons per member.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm import prefix_filter
from punctual.llm.batches import map_rows
from punctual.llm.components import connected_components, with_component
from punctual.llm.corpus import join_by_key, select_kept_rows, row_key, working_tables
from punctual.llm.lsh_forest import (
    LABELS_SCHEMA,
    ForestConfig,
    candidates,
    build_forest_index,
)
from punctual.llm.shingles import ShingleSets, compute_overlap_sizes
from punctual.operators.joins import join_summary
from punctual.sources.files import materialize
from punctual.sources.tables import create_empty_df

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def _compute_sketches(
    docs: DataFrame, shingle_words: int, forest_config: ForestConfig
) -> DataFrame:
    """Return each row's ``key`` with the ``digest``, ``size`` and ``labels`` of its shingle set."""

    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        return [
            shingle_sets.digests(),
            shingle_sets.sizes,
            forest_config.labels(shingle_sets),
        ]

    keyed_texts = docs.select(row_key(docs).alias("key"), "text")
    return map_rows(
        keyed_texts,
        ["text"],
        sketch_batch,
        f"digest binary, size bigint, labels {LABELS_SCHEMA}",
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` ID to each distinct non-empty set, with its ``first_id`` and a representative row ``key``."""
    grouped = sketches.filter(F.col("size") > 0).groupBy("digest", "size")
    first_id = F.min("key.doc_id").alias("first_id")
    nodes = grouped.agg(
        first_id, F.min("key").alias("key"), F.first("labels").alias("labels")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return the pairs whose full texts have a Jaccard similarity of at least ``threshold_pct`` percent."""
    text_pairs = pairs.join(texts.toDF("high", "high_text"), "high").join(
        texts.toDF("low", "low_text"), "low"
    )
    schema = "shared bigint, either bigint"
    overlaps = map_rows(
        text_pairs,
        ["low_text", "high_text"],
        lambda low, high: compute_overlap_sizes(low, high, shingle_words),
        schema,
    )
    return overlaps.filter(
        100 * F.col("shared") >= threshold_pct * F.col("either")
    ).select("high", "low")


def _nodes_in_unresolved_regions(
    forest_index: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the distinct nodes in crowded regions that span more than one component."""
    members = materialize(
        with_component(
            forest_index.filter("crowded").select("region", "node"), components
        )
    )
    regions = members.groupBy("region").agg(
        (F.min("component") != F.max("component")).alias("divided")
    )
    return (
        join_summary(members, regions.filter("divided"), "region", "left_semi")
        .select("node")
        .distinct()
    )


def _cluster_nodes(
    docs: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    forest_config: ForestConfig,
) -> DataFrame:
    """Cluster similar nodes and return the components in the format of ``connected_components``."""
    forest_index = materialize(build_forest_index(nodes, forest_config.leaf_size))
    indexed_nodes = nodes.select("node", "key").join(
        forest_index.select("node").distinct(), "node"
    )
    indexed_docs = join_by_key(
        docs.select(row_key(docs).alias("key"), "text"), materialize(indexed_nodes)
    )
    texts = materialize(indexed_docs.groupBy("node").agg(F.first("text").alias("text")))

    def merge_components(
        components: DataFrame, pairs: DataFrame, node_texts: DataFrame
    ) -> DataFrame:
        edges = materialize(
            _verify_pairs(pairs, node_texts, shingle_words, threshold_pct)
        )
        return (
            connected_components(edges.unionByName(components))
            if edges.count()
            else components
        )

    components = create_empty_df(docs.sparkSession, {"high": "bigint", "low": "bigint"})
    components = merge_components(
        components,
        candidates(forest_index, forest_config.leaf_size, threshold_pct),
        texts,
    )

    unresolved_texts = materialize(
        texts.join(_nodes_in_unresolved_regions(forest_index, components), "node")
    )
    if unresolved_texts.count():
        prefix_index = prefix_filter.index_prefixes(
            unresolved_texts, shingle_words, threshold_pct
        )
        prefix_index = materialize(
            prefix_filter.find_unresolved_entries(prefix_index, components)
        )
        components = merge_components(
            components, prefix_filter.leader_pairs(prefix_index), unresolved_texts
        )
        prefix_index = materialize(
            prefix_filter.find_unresolved_entries(prefix_index, components)
        )
        if prefix_index.count():
            pairs = materialize(
                prefix_filter.remaining_pairs(
                    prefix_index, unresolved_texts, shingle_words, threshold_pct
                )
            )
            components = merge_components(components, pairs, unresolved_texts)
    return components


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
    forest_config: ForestConfig | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, the ``kept`` flag and ``key`` for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold_pct`` percent.
    There are no false positives, and the default forest misses a pair exactly at the threshold with a probability
    of one in a million. ``component_id`` is the smallest doc_id in the connected component, and that document is kept.

    Null texts and texts without words have no shingles and no edges. A null ID is kept only if its component
    has no other ID. Duplicate rows get the same result; rows that share only an ID are separate documents. Long
    texts are compared in full, which uses on the order of a hundred bytes of task memory per word.
    """
    if shingle_words < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
        )
    forest_config = forest_config or ForestConfig.for_similarity(threshold_pct / 100)
    with working_tables(docs.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(docs, shingle_words, forest_config))
        nodes = materialize(_build_nodes(sketches))
        components = _cluster_nodes(
            docs, nodes, shingle_words, threshold_pct, forest_config
        )

        members = with_component(nodes.select("node", "digest", "first_id"), components)
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        digest_to_component = join_summary(
            members, component_ids, "component", "inner"
        ).select("digest", "component_id")
        doc_id = F.col("key.doc_id")
        component_id = F.coalesce("component_id", doc_id)
        return persist_result(
            sketches.join(digest_to_component, "digest", "left").select(
                doc_id,
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                doc_id.eqNullSafe(component_id).alias("kept"),
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicating identical rows."""
    return select_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, threshold_pct)
    )
