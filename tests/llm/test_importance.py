"""Test that importance resampling selects documents resembling the target distribution."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from punctual.llm.corpus import read_documents, read_labels
from punctual.llm.importance import (
    fit_log_ratios,
    select_resampled,
    compute_log_weights,
    hash_ngrams,
    resample_by_importance,
)
from tests.llm.brute_force import compute_importance_weights
from tests.llm.corpora import to_multiset, documents, generate_passage

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_selection_agrees_with_held_out_labels(spark, small_dir):
    labels = read_labels(spark, small_dir)
    is_held_out = F.col("doc_id") % 2 == 0
    resampled = resample_by_importance(
        read_documents(spark, small_dir), labels.where(~is_held_out)
    )
    confusion_matrix = to_multiset(
        resampled.join(labels.where(is_held_out), "doc_id"), "quality", "selected"
    )
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(20, 19 * confusion_matrix[0, True])


def test_log_ratios_are_fitted_on_all_documents(spark):
    texts = [generate_passage(seed, 200) for seed in range(12)]
    docs = documents(spark, list(enumerate(texts))).withColumn(
        "is_target", F.col("doc_id") < 3
    )
    raw_counts, target_counts = (
        np.bincount(hash_ngrams(pa.array(subset), 6)[0].ravel())
        for subset in (texts, texts[:3])
    )
    np.testing.assert_allclose(
        fit_log_ratios(docs, 6), np.log((target_counts + 10) / (raw_counts / 4 + 10))
    )


def test_long_text_weight_is_normalized_to_passage_length():
    texts = pa.array(
        [
            generate_passage(1, 10),
            None,
            generate_passage(2, 128),
            "",
            generate_passage(3, 5000),
        ]
    )
    assert compute_log_weights(texts, np.ones(64)).tolist() == [30, 0, 384, 0, 384]


def test_ngrams_do_not_cross_document_boundaries():
    standalone_hashes, batched_hashes = (
        hash_ngrams(pa.array(texts), 16)[0][:, -2:]
        for texts in (["a b"], ["x a", "a b"])
    )
    np.testing.assert_array_equal(standalone_hashes, batched_hashes)


def test_selection_uses_gumbel_top_k_sampling(spark):
    rows = [(doc_id, "same") for doc_id in range(3000)]
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    resampled = resample_by_importance(documents(spark, rows), labels, k=700).toPandas()
    assert (
        resampled.selected.sum() == 700
        and resampled.draw[resampled.selected].min()
        > resampled.draw[~resampled.selected].max()
    )
    assert (resampled.draw.mean(), resampled.draw.std()) == pytest.approx(
        (np.euler_gamma, np.pi / 6**0.5), abs=0.08
    )


def test_weights_and_selection_match_unhashed_ngram_reference(spark):
    rng = random.Random(0)
    vocabularies = [
        ["The", "tram", "is", "late,", "naïvely."],
        ["BUY!!", "now", "99", "tram"],
    ]
    rows = [
        (n, " ".join(rng.choices(vocabularies[n % 3 == 0], k=100 + 3 * n)))
        for n in range(60)
    ]
    rows += [rows[1], (None, "is late,"), (70, None), (71, "")]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(30)]
    resampled = resample_by_importance(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA), bits=20
    ).collect()

    weights = compute_importance_weights(
        rows, {doc_id for doc_id, quality in labels if quality}
    )
    expected = {doc_id: weight for (doc_id, _), weight in zip(rows, weights)}
    assert {row.doc_id: row.log_weight for row in resampled} == pytest.approx(expected)
    negative_weights, positive_weights = (
        [expected[doc_id] for doc_id, label in labels if label == quality]
        for quality in (0, 1)
    )
    k = sum(
        weight > (max(negative_weights) + min(positive_weights) - 32) / 2
        for weight in weights
    )
    assert [row.selected for row in sorted(resampled, key=lambda row: -row.draw)] == [
        True
    ] * k + [False] * 20


def test_selects_all_rows_tied_at_cutoff(spark):
    docs = documents(spark, [(doc_id, "same") for doc_id in range(5)] * 2)
    assert (
        resample_by_importance(docs, spark.createDataFrame([], LABELS_SCHEMA), k=3)
        .where("selected")
        .count()
        == 4
    )


def test_handles_edge_case_rows(spark, odd_docs):
    labels = [
        (7, 1),
        (-8, 1),
        (2**62 + 1, 1),
        (2**62 + 2, 1),
        (2**62 + 2, 0),
        (None, 0),
        (4, None),
        (99, 0),
    ]
    resampled = resample_by_importance(
        odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_labels=3
    )
    assert to_multiset(resampled, "doc_id") == to_multiset(odd_docs, "doc_id")
    assert to_multiset(
        resampled.where(F.col("doc_id").isin(1, 2, 3, 9)), "log_weight"
    ) == {(0.0,): 4}
    assert sorted(
        to_multiset(resampled.where("doc_id = 7"), "draw", "selected").values()
    ) == [1, 2]


def test_selects_all_rows_when_there_are_no_negative_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(7, 1)], LABELS_SCHEMA)
    assert to_multiset(select_resampled(odd_docs, labels)) == to_multiset(odd_docs)
    assert not to_multiset(select_resampled(no_docs, labels))
