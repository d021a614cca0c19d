"""Test that water-filling allocates per-source targets and that seeded sampling meets them."""

import pytest
from pyspark.sql import functions as F

from punctual.llm.jobs import DEFAULT_MIX_CONFIG, source_mix
from punctual.llm.mixing import (
    MixConfig,
    count_copies,
    allocate_targets,
    mix_documents,
    named_weights,
    repeating_weights,
)
from tests.llm.brute_force import compute_mix_targets, words_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_passage,
)
from tests.support import index_by_key, get_final_plan, settings

SOURCES = [
    ("a", 10, 4.0),
    ("b", 60, 1.0),
    ("c", 130, 1.0),
    ("d", 0, 9.0),
    ("e", 100, None),
]


@pytest.mark.parametrize(
    ("scale", "targets"),
    [
        (0.06, [12, 3, 3, 0, 0]),
        (0.5, [20, 65, 65, 0, 0]),
        (1, [20, 120, 160, 0, 0]),
        (5, [20, 120, 260, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, scale, targets):
    sources = spark.createDataFrame(
        SOURCES, "source string, source_size bigint, weight double"
    )
    assert index_by_key(
        allocate_targets(sources, scale, 2), "source", "target"
    ) == pytest.approx(dict(zip("abcde", targets)))


def test_assigns_weights_by_sort_order_and_by_name(spark):
    sources = spark.createDataFrame(
        [(name,) for name in ("a", None, "\U0001f600", "Z", "￮")], "source string"
    )
    weights_by_order = index_by_key(
        repeating_weights([3, 1, 2])(sources), "source", "weight"
    )
    assert weights_by_order == {"Z": 3, "a": 1, "￮": 2, "\U0001f600": 3, None: 1}
    weights_by_name = index_by_key(
        named_weights({"a": 5, None: 2}, default=1)(sources), "source", "weight"
    )
    assert weights_by_name == {"Z": 1, "a": 5, "￮": 1, "\U0001f600": 1, None: 2}


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rows = [
        (n, generate_passage(n, n % 40), "hot" if n % 3 else f"s{n % 4}")
        for n in range(1500)
    ]
    config = MixConfig(
        named_weights({"hot": 2, "s0": 9}, default=1), scale=0.8, max_epochs=3
    )
    copy_counts = count_copies(documents(spark, rows), config)
    for _, group in copy_counts.toPandas().groupby("source"):
        assert abs((group["size"] * group.copies).sum() - group.target.iloc[0]) <= 20
        assert group.copies.max() <= min(3, group.copies.min() + 1)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert to_multiset(
            count_copies(documents(spark, rows[::-1], partitions=5), config)
        ) == to_multiset(copy_counts)


def test_handles_edge_case_rows(odd_docs, no_docs):
    copy_counts = count_copies(odd_docs, DEFAULT_MIX_CONFIG)
    mixed = mix_documents(odd_docs, DEFAULT_MIX_CONFIG)
    assert set(to_multiset(copy_counts, "doc_id", "size")) == {
        (doc_id, len(words_of(text))) for doc_id, text in EDGE_CASE_DOCS
    }
    assert index_by_key(copy_counts, "source", "target") == pytest.approx(
        compute_mix_targets(EDGE_CASE_ROWS)
    )
    expected = copy_counts.select(
        "doc_id",
        "source",
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))),
    )
    assert mixed.columns == odd_docs.columns and to_multiset(
        mixed, "doc_id", "source"
    ) == to_multiset(expected, "doc_id", "source")
    assert not to_multiset(mix_documents(no_docs, DEFAULT_MIX_CONFIG))


def test_job_meets_reference_targets_without_python_udfs(spark, tiny_dir, tiny_docs):
    result = source_mix(spark, tiny_dir)
    assert not any(
        keyword in get_final_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    mix = result.toPandas().sort_values("doc_id")
    assert mix["size"].tolist() == [len(words_of(text)) for _, text in tiny_docs]
    assert (mix.taken <= 2 * mix["size"]).all()
    sources = mix.groupby("source").agg(
        {"target": "first", "source_size": "first", "taken": "sum", "size": "max"}
    )
    rows = [(*doc, source) for doc, source in zip(tiny_docs, mix.source)]
    assert sources.target.to_dict() == pytest.approx(compute_mix_targets(rows))
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    words_per_weight = sources.target / ([3, 1, 2] * len(sources))[: len(sources)]
    assert (
        (sources.target == 2 * sources.source_size)
        | (words_per_weight > words_per_weight.max() - 1e-6)
    ).all()
