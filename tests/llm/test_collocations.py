"""Test that Misra-Gries summaries retain all frequent phrases and that collocations match brute-force counting."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punctual.llm.collocations import find_collocations, rank_collocations
from punctual.llm.corpus import read_documents
from punctual.llm.frequent_phrases import _find_candidates, count_frequent_phrases
from punctual.llm.jobs import top_collocations
from punctual.llm.misra_gries import Summary, required_capacity, merge, merge_stream
from tests.llm.brute_force import collocations, count_ngrams
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, generate_passage


def create_texts_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").repartition(3)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 500), max_size=40), min_size=2
    ),
    st.integers(1, 12),
)
def test_any_merge_tree_retains_frequent_keys(partitions, threshold):
    true_counts = Counter(key for partition in partitions for key in partition)
    capacity = required_capacity(true_counts.total(), threshold)
    summaries = [
        Summary(*np.unique(np.array(partition, int), return_counts=True))
        for partition in partitions
    ]
    merged = merge(
        [
            merge_stream(summaries[::2], capacity),
            merge_stream(summaries[1::2], capacity),
        ],
        capacity,
    )
    estimated_counts = Counter(dict(zip(merged.keys, merged.counts)))
    assert len(estimated_counts) <= capacity and merged.error < threshold
    assert all(
        0 <= count - estimated_counts[key] <= merged.error
        for key, count in true_counts.items()
    )
    assert {key for key, count in true_counts.items() if count >= threshold} <= set(
        merged.possibly_frequent(threshold)
    )


def test_prunes_most_rare_phrases_and_reports_no_false_positives(spark):
    rows = [
        ("ab"[i % 2], generate_passage(i, 300) + ", spread thin" * (i < 19))
        for i in range(60)
    ]
    counts = count_ngrams(rows, 3)
    texts = create_texts_df(spark, rows)
    num_candidates = sum(
        len(row.fingerprints) // 4
        for row in _find_candidates(texts, 3, 10, buckets=2).collect()
    )
    assert num_candidates < len(counts) / 50

    expected = Counter(
        (lang, " ".join(words), count)
        for (lang, words), count in counts.items()
        if count >= 10
    )
    assert ("a", "spread thin", 10) in expected
    assert (
        to_multiset(
            count_frequent_phrases(texts, 3, 10, bucket_counters=400, sieve_bits=1)
        )
        == expected
    )


def test_matches_hand_computed_example(spark):
    rows = [("en", "New  York\tcity; new york\nNEW YORK CITY. ha ha ha! É é?É é")]
    rows += [(None, "a b:a b,b"), ("und", "a")]
    assert sorted(
        to_multiset(find_collocations(create_texts_df(spark, rows), min_count=2))
    ) == [
        ("en", 1, "É é", 2, 2, 2, 15, 1_000_000),
        ("en", 2, "new york city", 2, 3, 2, 15, 666_666),
        ("en", 3, "ha ha", 2, 3, 3, 15, 444_444),
        ("und", 1, "a b", 2, 3, 3, 6, 444_444),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count, total_words = 10**13, 10**14
    rows = [
        ("en", "", total_words),
        ("en", "x y", phrase_count),
        ("en", "x", 2 * phrase_count),
        ("en", "y", phrase_count + 1),
    ]
    counts = spark.createDataFrame(
        rows, "lang string, phrase string, occurrences bigint"
    )
    assert list(to_multiset(rank_collocations(counts))) == [
        (
            "en",
            1,
            "x y",
            phrase_count,
            2 * phrase_count,
            phrase_count + 1,
            total_words,
            499_999,
        )
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    expected = collocations(
        [(source, text) for _, text, source in EDGE_CASE_ROWS],
        max_words=4,
        min_count=2,
        top=40,
    )
    actual = find_collocations(
        odd_docs.withColumn("lang", odd_docs["source"]),
        max_words=4,
        min_count=2,
        top=40,
    )
    assert max(rank for _, rank, *_ in expected) == 40 and to_multiset(
        actual
    ) == Counter(expected)
    assert not to_multiset(find_collocations(no_docs))
    assert not to_multiset(find_collocations(odd_docs.filter("doc_id IN (1, 2, 3)")))
    with pytest.raises(ValueError, match="two words"):
        find_collocations(odd_docs, max_words=1)


def test_job_matches_brute_force(spark, tiny_dir):
    rows = read_documents(spark, tiny_dir).select("lang", "text").collect()
    assert to_multiset(top_collocations(spark, tiny_dir)) == Counter(collocations(rows))
