"""Test that deduplication by depth-limited suffix sort removes exactly the bytes in repeated windows."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punctual.llm.arrays import flatten_bytes
from punctual.llm.jobs import repeated_passages
from punctual.llm.repeats import remove_repeats
from punctual.llm.suffix_sort import MinimizerScheme, find_duplicate_suffixes
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import EDGE_CASE_DOCS, to_multiset, documents, generate_passage


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"abababab\0"]), max_size=40).map(
        b"".join
    ),
    st.integers(1, 30),
)
def test_duplicate_suffixes_match_repeated_windows(data, depth):
    suffixes = np.arange(max(len(data) - depth + 1, 0))
    window_counts = Counter(data[offset : offset + depth] for offset in suffixes)
    duplicates = find_duplicate_suffixes(
        np.frombuffer(data, np.uint8), suffixes, suffixes == 0, depth
    )
    assert sorted(duplicates) == [
        offset
        for offset in suffixes
        if window_counts[data[offset : offset + depth]] > 1
    ]


@pytest.mark.parametrize("anchor", [1, 5, 20])
def test_runs_cover_all_windows_and_equal_windows_share_a_bucket(anchor):
    rng = random.Random(anchor)
    texts = [
        "".join(rng.choices("ab", k=length)) for length in (19, 20, 0, 21, 70_000, 300)
    ] + ["abc" * 900]
    buckets_by_window = defaultdict(set)
    positions = []
    for text_index, bucket, start, end, may_repeat in zip(
        *MinimizerScheme(20, anchor).runs(*flatten_bytes(pa.array(texts)))
    ):
        windows = [
            texts[text_index][offset : offset + 20] for offset in range(start, end - 19)
        ]
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(text_index, offset) for offset in range(start, end - 19)]
        for window in windows:
            buckets_by_window[window].add(bucket)
    assert positions == [
        (index, offset)
        for index, text in enumerate(texts)
        for offset in range(len(text) - 19)
    ]
    assert {len(buckets) for buckets in buckets_by_window.values()} == {1}


def test_windows_overlap_but_never_cross_documents(spark):
    docs_df = documents(
        spark,
        [(1, "xabcdy"), (2, "zabcd"), (3, "ab"), (4, "cd"), (5, "qqqqq-rrrr")],
        partitions=1,
    )
    assert set(to_multiset(remove_repeats(docs_df, width=4))) == {
        (1, 6, ((1, 5),), b"xy"),
        (2, 5, ((1, 5),), b"z"),
        (3, 2, (), b"ab"),
        (4, 2, (), b"cd"),
        (5, 10, ((0, 5),), b"-rrrr"),
    }


@pytest.mark.parametrize("bucket_bytes", [1, 1500])
def test_splitting_skewed_buckets_preserves_results(spark, bucket_bytes):
    shared_passage = generate_passage("common", 15)
    short_passage = "x" * 3 + generate_passage("nearly", 20)[:30]
    texts = [
        f"{generate_passage(n, 9)} {(shared_passage, short_passage)[n % 2]} {generate_passage(-n, 9)}"
        for n in range(150)
    ]
    rows = list(
        enumerate(
            texts
            + [generate_passage("copy", 40)] * 60
            + ["z" * length for length in (39, 40, 45, 2000)]
        )
    )
    assert to_multiset(
        remove_repeats(documents(spark, rows), 40, bucket_bytes)
    ) == Counter(remove_duplicate_spans(rows, 40))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert to_multiset(remove_repeats(odd_docs)) == Counter(
        remove_duplicate_spans(EDGE_CASE_DOCS, 400)
    )
    assert not to_multiset(remove_repeats(no_docs))


def test_removed_span_may_split_multibyte_character(spark):
    rows = [(1, "é-abc-é"), (2, "©-abc-è")]
    assert to_multiset(remove_repeats(documents(spark, rows), width=4)) == Counter(
        remove_duplicate_spans(rows, 4)
    )


def test_repeated_passages_job_matches_reference(spark, tiny_dir, tiny_docs):
    assert to_multiset(repeated_passages(spark, tiny_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        + (bool(spans), spans, deduped_bytes.decode(errors="replace"))
        for doc_id, size, spans, deduped_bytes in remove_duplicate_spans(tiny_docs, 400)
    )
