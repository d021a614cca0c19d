"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per shard, and each shard's filters are then merged
losslessly. Only rows whose fingerprint occurs more than once are compared byte for byte.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.corpus import (
    join_by_key,
    select_kept_rows,
    row_key,
    choose_partition_count,
    text_or_empty,
    working_tables,
)
from punctual.llm.quotient_filter import QuotientFilter
from punctual.operators.joins import join_summary
from punctual.sources.files import materialize

# Gives a false positive rate of about 1 in 10,000 at 30 billion texts. Each costs an extra byte comparison.
FINGERPRINT_BITS = 48

# A task flushes its filters after this many rows, regardless of partition size.
_FLUSH_ROWS = 4_000_000

# A shard's filters are merged in memory, so a larger corpus gets more shards rather than larger ones.
SHARD_ROWS = 2_000_000


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def build_partition_filters(
    df: DataFrame, bits: int, rows_per_shard: int = SHARD_ROWS
) -> DataFrame:
    """Build a quotient ``filter`` of ``fingerprint`` values per partition and ``shard`` of a materialized table.

    A shard holds up to roughly ``rows_per_shard`` distinct values. A duplicated value uses only a few slots
    per task, regardless of its count.
    """
    num_shards = choose_partition_count(df, rows_per_shard)

    def build_shard_filters(chunks: list[np.ndarray]) -> pa.RecordBatch:
        fingerprints = np.concatenate(chunks)
        by_shard = fingerprints[np.argsort(fingerprints % num_shards)]
        shard_ids, shard_starts = np.unique(by_shard % num_shards, return_index=True)
        serialized = [
            QuotientFilter.of(values, bits).to_bytes()
            for values in np.split(by_shard, shard_starts[1:])
        ]
        return pa.record_batch(
            {"shard": shard_ids, "filter": pa.array(serialized, pa.binary())}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, buffered_rows = [], 0
        for batch in batches:
            chunks.append(batch["fingerprint"].to_numpy())
            buffered_rows += batch.num_rows
            if buffered_rows >= _FLUSH_ROWS:
                yield build_shard_filters(chunks)
                chunks, buffered_rows = [], 0
        if buffered_rows:
            yield build_shard_filters(chunks)

    return df.select("fingerprint").mapInArrow(
        process_partition, "shard bigint, filter binary"
    )


def find_duplicate_fingerprints(filters: DataFrame, bits: int) -> DataFrame:
    """Merge the output of ``build_partition_filters`` and return each ``fingerprint`` counted more than once."""

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge(
            map(QuotientFilter.from_bytes, shard["filter"].to_pylist()), bits
        )
        fingerprints, counts = merged.items()
        return pa.table({"fingerprint": fingerprints[counts > 1]})

    return filters.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint bigint"
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Group exact duplicates and mark which document to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``key`` for every input row.

    Texts are duplicates if their bytes are equal after ``normalise``; the digest is computed on those bytes.
    Null text is treated as empty, and all empty texts form one group. The largest doc_id in a group is kept,
    and a null id only if there is no other. Identical rows each count towards ``group_size`` and share one
    decision. Lowering ``bits`` trades smaller filters for more comparisons without changing the result.
    Long texts are compared in full.
    """
    keyed_docs = docs.select(
        row_key(docs).alias("key"), text_or_empty(docs).alias("text")
    )
    normalised = normalise(F.col("text")).cast("binary").alias("bytes")
    digest = F.sha2("bytes", 256).alias("text_sha256")
    fingerprint = F.shiftrightunsigned(F.xxhash64("bytes"), 64 - bits).alias(
        "fingerprint"
    )
    doc_id = F.col("key.doc_id")
    with working_tables(docs.sparkSession) as retain:
        hashed = retain(
            keyed_docs.select("key", normalised).select("key", digest, fingerprint)
        )
        duplicate_fingerprints = materialize(
            find_duplicate_fingerprints(build_partition_filters(hashed, bits), bits)
        )
        candidate_keys = retain(
            hashed.join(duplicate_fingerprints, "fingerprint", "left_semi").select(
                "key"
            )
        )

        texts = materialize(
            join_by_key(keyed_docs, candidate_keys, "left_semi").select(
                "key", normalised
            )
        )
        groups = texts.groupBy("bytes").agg(
            F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size")
        )
        verified = retain(
            join_summary(texts, groups.select("*", digest), "bytes", "inner").drop(
                "bytes"
            )
        )

    unique = hashed.join(candidate_keys, "key", "left_anti")
    unique = unique.select(
        "key",
        doc_id.alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        "text_sha256",
    )
    is_kept = doc_id.eqNullSafe(F.col("keep_id")).alias("kept")
    return verified.unionByName(unique).select(
        doc_id, "keep_id", "group_size", is_kept, "text_sha256", "key"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = lower_ascii
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_exact_duplicates``."""
    return select_kept_rows(docs, find_exact_duplicates(docs, normalise))
