"""Test that each corpus pipeline stage takes effect and clean documents pass through unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from punctual.llm.jobs import BYTE_VOCABULARY
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_passage,
    generate_words,
    with_conflicting_columns,
)
from tests.support import index_by_key

FOOTER = generate_passage("footer", 8)
CLEAN_DOCS = {doc_id: generate_passage(doc_id, 150) for doc_id in range(100, 220)}
# Deliberately corrupted so that the quality filter rejects them.
LOW_QUALITY_DOCS = {
    doc_id: " ".join(word.upper() + "!!" for word in generate_words(doc_id, 150))
    for doc_id in range(300, 330)
}
NEAR_DUPLICATE_DOCS = {
    400: CLEAN_DOCS[100] + " more",
    401: "so " + CLEAN_DOCS[100],
    402: CLEAN_DOCS[101],
}
SYNDICATED_DOCS = dict.fromkeys(range(600, 612), generate_passage("syndicated", 150))
DOCS_WITH_FOOTER = {
    doc_id: f"{CLEAN_DOCS[doc_id]}\n{FOOTER}" for doc_id in range(200, 220)
} | {500: FOOTER}


def write_corpus(spark, data_dir, docs_df, labels):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline on synthetic and edge-case rows and return (data dir, output dir, input columns)."""
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | NEAR_DUPLICATE_DOCS
        | SYNDICATED_DOCS
        | DOCS_WITH_FOOTER
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, f"site{doc_id % 12}") for doc_id, text in texts.items()]
    docs_df = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2]
    ] + [(2**62 + 1, 1)]
    corpus_pipeline.run(
        spark, write_corpus(spark, data_dir, docs_df, labels), str(data_dir / "out")
    )
    return str(data_dir), data_dir / "out", docs_df.columns


@pytest.fixture(scope="module")
def stored(spark, finished):
    return {
        name: spark.read.parquet(str(finished[1] / name))
        for name, _ in corpus_pipeline.STAGES
    }


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_columns(finished, stored):
    assert [df.columns for df in stored.values()][:-1] == [finished[2]] * 4


def test_quality_filter_removes_low_quality_docs(stored):
    assert ids(stored["quality"]) == Counter(
        [
            *CLEAN_DOCS,
            *NEAR_DUPLICATE_DOCS,
            *SYNDICATED_DOCS,
            500,
            *(row[0] for row in EDGE_CASE_ROWS),
        ]
    )


def test_line_dedup_removes_footer_and_keeps_one_syndicated_copy(stored):
    assert ids(stored["quality"]) - ids(stored["line_dedup"]) == Counter(
        [500, *range(601, 612)]
    )
    assert (
        index_by_key(stored["near_dedup"], "doc_id", "text")[600]
        == SYNDICATED_DOCS[600]
    )
    docs_by_id = index_by_key(stored["line_dedup"], "doc_id", "text", "n_chars")
    assert all(
        docs_by_id[doc_id] == (text, len(text)) for doc_id, text in CLEAN_DOCS.items()
    )


def test_near_dedup_keeps_one_doc_per_cluster(stored):
    assert ids(stored["line_dedup"]) - ids(stored["near_dedup"]) == Counter(
        [*NEAR_DUPLICATE_DOCS, 5, 7, None]
    )


def test_tokens_stage_encodes_mix_output(stored):
    encode = tiktoken_encoding(BYTE_VOCABULARY).encode_ordinary
    expected = Counter(
        (row.doc_id, tuple(encode(row.text or "")), True)
        for row in stored["mix"].collect()
    )
    assert (
        max(expected.values()) == 2
        and to_multiset(stored["tokens"], "doc_id", "token_ids", "round_trip")
        == expected
    )


def test_resume_rebuilds_only_incomplete_stages(spark, finished, stored):
    data_dir, output_dir, _ = finished
    expected_ids = ids(stored["tokens"])
    mix_mtime = (output_dir / "mix" / "_SUCCESS").stat().st_mtime_ns
    (output_dir / "tokens" / "_SUCCESS").unlink()
    assert (
        ids(corpus_pipeline.run(spark, data_dir, str(output_dir), resume=True))
        == expected_ids
    )
    assert (output_dir / "mix" / "_SUCCESS").stat().st_mtime_ns == mix_mtime


def test_empty_corpus_produces_empty_output(spark, no_docs, tmp_path):
    assert not to_multiset(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, no_docs, []))
    )
