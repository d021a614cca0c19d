"""Test that operator results are joined to the correct rows under every join strategy."""

import pytest
from pyspark.sql import functions as F

from punctual.llm import corpus
from tests.llm.corpora import to_multiset
from tests.support import get_final_plan


@pytest.mark.parametrize(
    "limits",
    [{}, {"_SIEVE_WORDS": 1}, {"_SIEVE_KEYS": 0}],
    ids=["sparse", "crowded", "unused"],
)
def test_bloom_filter_preserves_join_results(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(corpus, name, value)
    docs = spark.range(0, 300, numPartitions=2).selectExpr(
        "nullif(id % 150, 0) AS doc_id", "string(id % 4) AS text"
    )
    packed_df = corpus.pack_rows(docs)
    results_df = packed_df.filter("coalesce(key.doc_id, 0) % 10 = 0").select(
        "key", F.lit("found").alias("finding")
    )
    for how in ("left", "left_anti"):
        assert to_multiset(
            corpus.join_by_key(packed_df, results_df, how)
        ) == to_multiset(packed_df.join(results_df, "key", how))


@pytest.mark.parametrize(
    ("hashed_keys", "join"), [(100, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_falls_back_to_sort_merge_join_above_key_limit(
    spark, monkeypatch, hashed_keys, join
):
    monkeypatch.setattr(corpus, "_HASHED_KEYS", hashed_keys)
    packed_df = corpus.pack_rows(
        spark.range(300).selectExpr("id AS doc_id", "string(id) AS text")
    )
    joined_df = corpus.join_by_key(
        packed_df, packed_df.filter("key.doc_id < 200").select("key")
    )
    assert join in get_final_plan(joined_df)
    assert to_multiset(joined_df, "key.doc_id") == {
        (doc_id,): 1 for doc_id in range(200)
    }


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(5, "only")],
        [(2**62 + 1, "d"), (-3, None), (2**62, "c"), (7, "")],
        [(n * n, f"t{n}") for n in range(50)],
    ],
    ids=["none", "one", "odd", "many"],
)
def test_next_text_crosses_range_boundaries_and_wraps_around(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS next", "1 AS range"
    )
    sorted_rows = [(doc_id, text or "") for doc_id, text in sorted(rows)]
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    assert sorted(corpus.with_next_text(docs).collect()) == expected


def test_next_text_preserves_rows_with_null_or_duplicate_ids(spark):
    docs = spark.createDataFrame(
        [(None, "n"), (1, "b"), (1, "a"), (1, "a"), (2, "c")],
        "doc_id long, text string",
    )
    actual = sorted(corpus.with_next_text(docs).select("text", "next").collect())
    assert actual == [("a", "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("n", "a")]
