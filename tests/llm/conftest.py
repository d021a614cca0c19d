"""Shared input fixtures that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame

from punctual.llm.corpus import read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Documents with nulls in every column, empty and long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory) -> DataFrame:
    """An empty table, read from Parquet so that the optimizer cannot prune the plan."""
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    documents(spark, EDGE_CASE_ROWS).limit(0).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def tiny_docs(spark, tiny_dir) -> list[tuple]:
    """The (doc_id, text) pairs of the smallest test corpus, sorted by ID."""
    return sorted(
        map(tuple, read_documents(spark, tiny_dir).select("doc_id", "text").collect())
    )
