"""Hard negative mining for contrastive training: rows with another label that score nearly as high as a positive.

Vectors are quantized, so scores are exact integers and results are reproducible across machines. Rows and
anchors are hash-partitioned by id into blocks of bounded size, which avoids skew from a frequent label or many
duplicate vectors. Each pair of blocks is searched with the threshold algorithm and emits only the top k rows
per score window.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.numbers import integer_divide
from punctual.llm.corpus import working_tables
from punctual.llm.threshold_search import HIGHEST, LOWEST, SortedLists
from punctual.session import shuffle_partitions
from punctual.sources.files import materialize

BLOCK_VALUES = 1 << 22

_ANCHOR_BATCH_SIZE = 256
_HIT_COLUMNS = ("anchor_id", "window", "id", "score")

# Sorting a block only pays off with enough rows, and each extra block replicates the anchors once more.
_MIN_BLOCK_ROWS = 2048

# Inner products of vectors below this squared norm fit in a bigint.
_MAX_SQUARED_NORM = 9.2e18

LabelPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows, deduplicated by id, as ``id``, ``label``, the integer ``vector`` and ``is_anchor``."""
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale).alias(
        "scaled"
    )
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        "label",
        scaled,
        is_anchor.alias("is_anchor"),
    )
    # A null, infinite or NaN component makes the norm null or greater than any number, so the row is filtered out.
    squared_norm = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, value: acc + value * value
    )
    valid_rows = rows.filter(
        F.isnotnull("id") & F.isnotnull("label") & (squared_norm < _MAX_SQUARED_NORM)
    )
    row = F.struct(
        "label",
        F.transform("scaled", lambda value: F.floor(value)).alias("vector"),
        "is_anchor",
    )
    return valid_rows.groupBy("id").agg(F.min(row).alias("row")).select("id", "row.*")


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, padding: int = 0
) -> np.ndarray:
    lists = lists.combine_chunks()
    matrix = np.full((len(lists), width), padding, np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _max_list_length(*columns: pa.ChunkedArray) -> int:
    return max(
        column.combine_chunks().value_lengths().to_numpy().max(initial=1)
        for column in columns
    )


def _search_block(
    anchors: pa.Table, rows: pa.Table, k: int, predicate: LabelPredicate
) -> pa.Table:
    """Return a block's top ``k`` rows per anchor and score window, among those whose labels satisfy ``predicate``."""
    results = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if len(anchors) and len(rows):
        rows = rows.sort_by("id")
        dim = _max_list_length(anchors["vector"], rows["vector"])
        num_windows = _max_list_length(anchors["lows"])
        index = SortedLists(_to_padded_matrix(rows["vector"], dim))
        ids = rows["id"].to_numpy()
        labels = (
            pa.concat_arrays([*rows["label"].chunks, *anchors["label"].chunks])
            .dictionary_encode()
            .indices
        )
        row_labels, anchor_labels = np.split(labels.to_numpy(), [len(rows)])

        def search_batch(start: int) -> list[np.ndarray]:
            batch = anchors.slice(start, _ANCHOR_BATCH_SIZE)
            batch_labels = anchor_labels[start:]
            anchor_ids = batch["id"].to_numpy()
            hits = index.search(
                _to_padded_matrix(batch["vector"], dim),
                _to_padded_matrix(batch["lows"], num_windows, HIGHEST),
                _to_padded_matrix(batch["highs"], num_windows, LOWEST),
                k,
                lambda anchor, row: predicate(batch_labels[anchor], row_labels[row])
                & (anchor_ids[anchor] != ids[row]),
            )
            return [
                anchor_ids[hits.windows // num_windows],
                hits.windows % num_windows,
                ids[hits.rows],
                hits.scores,
            ]

        results += map(search_batch, range(0, len(anchors), _ANCHOR_BATCH_SIZE))
    return pa.table(list(np.concatenate(results, axis=1)), names=_HIT_COLUMNS)


def _top_k_per_window(
    anchors: DataFrame,
    rows: DataFrame,
    shape: tuple[int, int],
    k: int,
    predicate: LabelPredicate,
) -> DataFrame:
    """Return the ``id``, ``score`` and ``rank`` of the global top ``k`` rows per ``anchor_id`` and ``window``.

    Each anchor's ``lows`` and ``highs`` bound its score windows. ``shape`` is (anchor blocks, row blocks).
    """

    def group_by_cell(df: DataFrame, axis: int) -> DataFrame:
        block_id = F.pmod(F.xxhash64("id"), F.lit(shape[axis]))
        replicated = df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(shape[1 - axis] - 1)))
        )
        anchor_block, row_block = (
            (F.col("other"), block_id) if axis else (block_id, F.col("other"))
        )
        return (
            replicated.withColumn("cell", anchor_block * shape[1] + row_block)
            .repartition(num_partitions, "cell")
            .groupBy("cell")
        )

    num_partitions = max(shuffle_partitions(rows.sparkSession), math.prod(shape))
    schema = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
    cells = group_by_cell(anchors, 0).cogroup(group_by_cell(rows, 1))
    hits = cells.applyInArrow(
        lambda left, right: _search_block(left, right, k, predicate), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percents: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine training triples from a table with ``vec_id``, ``embedding`` and ``label``.

    Each component x is quantized to floor(``scale`` * x), and a row's score is its inner product with the anchor.
    Each anchor gets the top ``positives`` other rows with its label. Each positive gets the top ``negatives`` rows
    with another label that score between the two ``percents`` of its score; rows above that range are likely
    mislabelled. Ties go to the lower id, and a positive that scores below 0 gets no negatives. Output columns:
    ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label, vector or any component is null, a component is not finite, or its
    squared norm would overflow 64 bits. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the smallest by label and vector. Other columns are ignored, and empty input gives empty output.
    ``block_values`` limits the number of components per block and does not affect the result.
    """
    if min(positives, negatives) < 1 or not 0 <= percents[0] <= percents[1] <= 100:
        raise ValueError(
            "At least one positive and one negative are needed, between ascending percents from 0 to 100."
        )
    spark = embeddings.sparkSession
    with working_tables(spark) as persist:
        rows = materialize(_quantize_embeddings(embeddings, is_anchor, scale))
        row_count, anchor_count, dim = rows.agg(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
        ).first()
        block_rows = max(block_values // (dim or 1), 1)
        min_row_blocks = min(shuffle_partitions(spark), row_count // _MIN_BLOCK_ROWS)
        shape = anchor_count // block_rows + 1, max(
            row_count // block_rows + 1, min_row_blocks
        )

        anchors = rows.filter("is_anchor")
        full_range = {"lows": F.array(F.lit(LOWEST)), "highs": F.array(F.lit(HIGHEST))}
        matches = _top_k_per_window(
            materialize(anchors.withColumns(full_range)),
            rows,
            shape,
            positives,
            np.equal,
        )
        matches = matches.filter(F.col("score") >= 0).groupBy("anchor_id")
        matches = matches.agg(
            F.sort_array(F.collect_list(F.struct("id", "score"))).alias("positives")
        )

        def scale_positive_scores(percent: int, rounding_offset: int) -> Column:
            scores = F.col("positives.score").cast("array<decimal(20)>")
            return F.transform(
                scores,
                lambda score: integer_divide(score * percent + rounding_offset, 100),
            )

        windows = {
            "lows": scale_positive_scores(percents[0], 99),
            "highs": scale_positive_scores(percents[1], 0),
        }
        anchors = materialize(
            anchors.join(matches, F.col("id") == F.col("anchor_id")).withColumns(
                windows
            )
        )
        negative_hits = _top_k_per_window(
            anchors.drop("positives"), rows, shape, negatives, np.not_equal
        )
        positive = F.get("positives", F.col("window").cast("int"))
        return persist(
            negative_hits.join(
                anchors.select("anchor_id", "positives"), "anchor_id"
            ).select(
                "anchor_id",
                positive.id.alias("positive_id"),
                "rank",
                F.col("id").alias("negative_id"),
                positive.score.alias("positive_score"),
                F.col("score").alias("negative_score"),
            )
        )
