"""Connected components for graphs of any size, using per-partition edge contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.joins import join_summary
from punctual.sources.files import rolling_scratch

EDGES_PER_TASK = 1_000_000


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the minimum node of its local component."""
    endpoints = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = parent != np.arange(len(nodes))
    yield pa.record_batch({"high": nodes[non_root], "low": nodes[parent[non_root]]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one edge from each node (``high``) to the minimum node of its component (``low``).

    ``edges`` must be materialized, with ``high`` > ``low``. The minimum nodes have no row of their own.
    Steps alternate as in Kiveris et al. (2014): each ``low`` is replaced by its minimum neighbour, then each
    task contracts its edges. Edges are partitioned by ``high``, which has at most one edge per upstream task,
    so the root of a very large component does not cause skew.
    """
    num_partitions = edges.count() // edges_per_task + 1
    checkpoint = rolling_scratch()
    partitioned = edges.select("high", "low").repartition(num_partitions)
    while True:
        edges = checkpoint(
            partitioned.mapInArrow(_contract_edges, "high bigint, low bigint")
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        rewired = join_summary(edges, parents, "low").select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        partitioned = rewired.repartition(num_partitions, "high")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as ``high`` has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).count() == 0


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, given the result of ``connected_components``."""
    roots = components.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return df.join(roots, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
