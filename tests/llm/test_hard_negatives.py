"""Test that the threshold algorithm matches brute-force scoring and terminates early when possible."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.llm.corpus import read_embeddings
from punctual.llm.hard_negatives import mine_hard_negatives
from punctual.llm.jobs import training_triples
from punctual.llm.threshold_search import HIGHEST, LOWEST, SortedLists
from tests.llm.brute_force import hard_negatives
from tests.llm.corpora import to_multiset, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    )


@pytest.mark.parametrize("unit", [1, 2**28 + 1])
@pytest.mark.parametrize("width", [1, 2, 7])
def test_returns_top_k_per_score_window_with_ties(width, unit):
    rng = np.random.default_rng(width)
    vectors = unit * rng.integers(-3, 4, (400, width))
    anchors = unit * rng.integers(-3, 4, (30, width))
    lower_bounds, upper_bounds = unit**2 * rng.integers(-12, 12, (2, 30, 3))
    index = SortedLists(vectors)
    scores = anchors @ vectors.T
    for anchor_ids in [list(range(30)), *([anchor_id] for anchor_id in range(30))]:
        hits = index.search(
            anchors[anchor_ids],
            lower_bounds[anchor_ids],
            upper_bounds[anchor_ids],
            4,
            lambda _, rows: rows % 5 > 0,
        )
        expected = []
        for window, (anchor, i) in enumerate(
            (anchor, i) for anchor in anchor_ids for i in range(3)
        ):
            ranked = sorted(
                (-score, row)
                for row, score in enumerate(scores[anchor].tolist())
                if row % 5
            )
            in_window = [
                (window, row, -key)
                for key, row in ranked
                if lower_bounds[anchor, i] <= -key <= upper_bounds[anchor, i]
            ]
            expected += in_window[:4]
        assert list(zip(*hits)) == expected


def test_search_terminates_early_in_low_dimensions():
    vectors = np.random.default_rng(0).normal(0, 1000, (50_000, 3)).astype(int)
    scored_rows = []
    anchor = np.array([[5, -7, 2]])
    index = SortedLists(vectors)
    hits = index.search(
        anchor,
        np.array([[LOWEST]]),
        np.array([[HIGHEST]]),
        5,
        lambda _, rows: not scored_rows.extend(rows),
    )
    assert list(hits.scores) == sorted(vectors @ anchor[0])[:-6:-1]
    assert len(scored_rows) == len(set(scored_rows)) < len(vectors) / 10


def test_score_window_bounds_are_inclusive(spark):
    values = {
        0: (1, 0),
        1: (100, 0),
        2: (96, 1),
        3: (95, 1),
        4: (50, 1),
        5: (49, 1),
        6: (-1, 0),
        7: (-1, 1),
    }
    df = embeddings(
        spark,
        [(vec_id, [value / 256], label) for vec_id, (value, label) in values.items()],
    )
    triples = mine_hard_negatives(df, F.col("vec_id") == 0)
    assert sorted(to_multiset(triples)) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


def test_handles_edge_case_rows_and_duplicate_vectors_across_blocks(spark):
    rng = random.Random(3)
    rows = [
        (n, [rng.gauss(0, 0.02) if n % 3 else 0.03 for _ in range(4)], n % 7 // 3)
        for n in range(-20, 300)
    ]
    edge_case_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [],
        [0.0],
        [0.1] * 6,
        [1e6, -1e6],
    ]
    rows += [
        (1000 + 10 * i, vector, i % 2) for i, vector in enumerate(edge_case_vectors)
    ]
    rows += [
        (2000, [1.0], None),
        (None, [1.0], 1),
        (2010, [0.1], 9),
        (2**62 + 6, [0.05], 1),
        *rows[:30],
    ]
    df = embeddings(spark, [*rows, (3000, [1e30], 1), (10, [1.0], 8)])
    is_anchor = F.col("vec_id") % 10 == 0
    assert to_multiset(mine_hard_negatives(df, is_anchor, block_values=200)) == Counter(
        hard_negatives(rows, 10)
    )
    assert not to_multiset(mine_hard_negatives(df.limit(0), is_anchor))


def test_job_matches_brute_force(spark, tiny_dir):
    rows = (
        read_embeddings(spark, tiny_dir)
        .select("vec_id", "embedding", "label")
        .collect()
    )
    expected = Counter(hard_negatives(rows, 50))
    assert expected and to_multiset(training_triples(spark, tiny_dir)) == expected
