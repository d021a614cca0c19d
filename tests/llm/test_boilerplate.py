"""Test that boilerplate lines are removed by distinct site count, regardless of occurrence count."""

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from punctual.llm.boilerplate import (
    drop_boilerplate,
    remove_boilerplate,
    find_boilerplate_lines,
)
from punctual.llm.corpus import read_documents
from punctual.llm.jobs import texts_without_boilerplate
from punctual.llm.jobs_sql import TEXTS_WITHOUT_BOILERPLATE
from tests.llm.brute_force import without_boilerplate
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_passage

ROWS = [
    (1, "Menu\nours\n\nMenu\nfirst", "a"),
    (2, "ours\n\nours\n Menu\r\n", "a"),
    (3, "ours\n\nMenu", "b"),
    (4, "Menu\n\nMenu", None),
    (5, "menu", "c"),
]


def test_counts_distinct_sites_not_occurrences(spark):
    docs = documents(spark, ROWS).withColumn("n_lines_removed", F.lit("old"))
    assert set(
        to_multiset(
            remove_boilerplate(docs, min_sites=3), "doc_id", "text", "n_lines_removed"
        )
    ) == {
        (1, "ours\n\nfirst", 2),
        (2, "ours\n\nours\n", 1),
        (3, "ours\n", 1),
        (4, "", 2),
        (5, "menu", 0),
    }


def test_threshold_is_exact_with_low_precision_sketches(spark):
    sites = F.explode(F.sequence(F.lit(1), "id")).alias("site")
    lines = spark.range(1, 900).select(F.col("id").alias("line_hash"), sites)
    lines = lines.withColumn("site", F.xxhash64("line_hash", "site"))
    assert to_multiset(find_boilerplate_lines(lines, 200, sketch_bits=6)) == {
        (site_count,): 1 for site_count in range(200, 900)
    }


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert to_multiset(remove_boilerplate(odd_docs, min_sites=3)) == to_multiset(
        odd_docs.withColumn("n_lines_removed", F.lit(0))
    )
    is_shared = F.col("text").eqNullSafe(generate_passage("shared", 120))
    cleaned = to_multiset(
        remove_boilerplate(odd_docs, min_sites=2), "doc_id", "text", "n_lines_removed"
    )
    assert cleaned == Counter(without_boilerplate(EDGE_CASE_ROWS, 2))
    assert to_multiset(
        drop_boilerplate(odd_docs, min_sites=2, document_bytes=None)
    ) == to_multiset(odd_docs.filter(~is_shared))
    assert to_multiset(drop_boilerplate(odd_docs, min_sites=2)) == to_multiset(
        odd_docs.filter(~is_shared | (F.col("doc_id") == -8))
    )
    assert not to_multiset(remove_boilerplate(no_docs))


def test_job_matches_sql_and_brute_force(spark, small_dir):
    with duckdb.connect() as connection:
        connection.register("documents", read_documents(spark, small_dir).toArrow())
        expected = Counter(connection.sql(TEXTS_WITHOUT_BOILERPLATE).fetchall())
    rows = read_documents(spark, small_dir).select("doc_id", "text", "source").collect()
    assert any(removed for _, _, removed in expected) and expected == Counter(
        without_boilerplate(rows, 10)
    )
    assert to_multiset(texts_without_boilerplate(spark, small_dir)) == expected
