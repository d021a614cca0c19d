"""Exact substring deduplication (Lee et al. 2022) using a depth-limited suffix sort.

Suffixes are sorted only by their first ``width`` bytes (their window), so the remaining ties are exactly the
duplicate windows. The first radix digit is the hash of the window's anchor (its minimizer), which is the Spark
partition key. The remaining digits are the window's bytes, which are sorted within tasks. Suffixes that are
unique after the first digit are pruned, so most of the text never reaches the later passes. Hashes only
determine where a window is sorted, never whether two windows are equal.

Buckets that are too large for one task are split without affecting the result. Identical runs are deduplicated
by an aggregation, and one copy of each is rebucketed by a longer anchor, ultimately the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.kernels import cache_per_worker
from punctual.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from punctual.llm.batches import expand_rows, map_rows, slice_batches
from punctual.llm.corpus import join_by_key, row_key, text_or_empty, working_tables
from punctual.llm.suffix_sort import MinimizerScheme, find_duplicate_suffixes
from punctual.operators.joins import join_summary
from punctual.sources.files import materialize

WINDOW_BYTES = 400
BUCKET_BYTES = 1 << 18

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _anchor_lengths(width: int) -> Iterator[int]:
    """Yield anchor lengths from a quarter of the window, which rarely repeats by chance, up to the full width."""
    slack = width * 3 // 4
    while slack:
        yield width - slack
        slack //= 8
    yield width


def _bucket_runs(
    segments: DataFrame, width: int, anchor_length: int, bucket_bytes: int
) -> DataFrame:
    """Split segments into minimizer runs and return those whose ``bucket`` has multiple anchor occurrences.

    Segments and runs both hold the ``bytes`` at offset ``start`` of the document identified by ``key``.
    ``crowded`` flags oversized buckets. Bucket sizes are computed from offsets only; bytes are joined back later.
    """
    get_scheme = cache_per_worker(
        segments.sparkSession, lambda: MinimizerScheme(width, anchor_length)
    )
    segments = segments.select("key", "start", "bytes")
    schema = "bucket bigint, first int, last int, recurs boolean"
    runs = materialize(
        expand_rows(
            segments,
            ["bytes"],
            lambda texts: get_scheme().runs(*flatten_bytes(texts)),
            schema,
        )
    )

    length = F.col("last") - F.col("first")
    anchor_count = F.when(F.col("recurs"), 2).otherwise(1)
    buckets = runs.groupBy("bucket").agg(
        F.sum(anchor_count).alias("anchors"), F.sum(length).alias("load")
    )
    buckets = buckets.filter(F.col("anchors") > 1).select(
        "bucket", (F.col("load") > bucket_bytes).alias("crowded")
    )
    grouped = join_summary(runs, buckets, "bucket", "inner").groupBy("key", "start")
    candidates = materialize(
        grouped.agg(
            F.collect_set(F.struct("first", "last", "bucket", "crowded")).alias("runs")
        )
    )
    exploded = join_by_key(segments, candidates, on=["key", "start"]).select(
        "*", F.inline(F.sort_array("runs"))
    )
    return exploded.select(
        "key",
        (F.col("start") + F.col("first")).alias("start"),
        F.substring("bytes", F.col("first") + 1, length).alias("bytes"),
        "bucket",
        "crowded",
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches, never splitting a bucket across batches."""
    buffer = None
    for batch in slice_batches(batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        buckets = buffer["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield buffer.slice(0, last_bucket_start)
            buffer = buffer.slice(last_bucket_start)
    if buffer is not None:
        yield buffer


def _find_repeats_in_buckets(runs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the spans of duplicate windows in complete buckets. Identical runs match in full and are sorted once."""
    encoded = runs["bytes"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    bucket = runs["bucket"].to_numpy()[first_rows]
    data, offsets = flatten_bytes(encoded.dictionary)

    unresolved = np.flatnonzero(np.isin(bucket, bucket[counts == 1]))
    window_counts = np.diff(offsets)[unresolved] - width + 1
    suffixes = concat_ranges(offsets[unresolved], window_counts)
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[
        lengths_to_offsets(window_counts)[
            np.unique(bucket[unresolved], return_index=True)[1]
        ]
    ] = True
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[find_duplicate_suffixes(data, suffixes, is_group_start, width)] = True

    starts, ends = find_true_runs(is_duplicate, offsets)
    run = np.searchsorted(offsets, starts, "right") - 1
    duplicate_rows = np.flatnonzero(counts[codes] > 1)
    rows = np.concatenate([first_rows[run], duplicate_rows])
    base = runs["start"].to_numpy()[rows]
    start = base + np.concatenate(
        [starts - offsets[run], np.zeros_like(duplicate_rows)], dtype=np.int32
    )
    end = base + np.concatenate(
        [ends + width - 1 - offsets[run], np.diff(offsets)[codes[duplicate_rows]]],
        dtype=np.int32,
    )
    return pa.record_batch({"key": runs["key"].take(rows), "start": start, "end": end})


def _find_repeated_spans(texts: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    """Return possibly overlapping spans (``key``, ``start``, ``end``) that cover exactly the duplicate windows."""
    segments = texts.withColumn("start", F.lit(0))
    runs_to_sort = []
    resolved_spans = []
    for anchor_length in _anchor_lengths(width):
        runs = materialize(_bucket_runs(segments, width, anchor_length, bucket_bytes))
        runs_to_sort.append(runs.filter(~F.col("crowded")).drop("crowded"))
        skewed_runs = runs.filter("crowded")
        if not skewed_runs.count():
            break
        representative = F.min(F.struct("key", "start")).alias("one")
        distinct_runs = skewed_runs.groupBy("bucket", "bytes").agg(
            F.count("*").alias("copies"), representative
        )
        segments = materialize(
            distinct_runs.select("one.*", "bytes", "bucket", "copies")
        )
        duplicate_runs = skewed_runs.join(
            segments.filter(F.col("copies") > 1), ["bucket", "bytes"], "left_semi"
        )
        resolved_spans.append(
            duplicate_runs.select(
                "key", "start", (F.col("start") + F.length("bytes")).alias("end")
            )
        )
    else:
        runs_to_sort.append(segments.drop("copies"))

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_buckets(batch, width)
            for batch in _rebatch_by_bucket(batches)
        )

    partitioned = (
        reduce(DataFrame.unionByName, runs_to_sort)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    schema = partitioned.select("key", "start", F.col("start").alias("end")).schema
    return reduce(
        DataFrame.unionByName,
        resolved_spans,
        materialize(partitioned.mapInArrow(find_partition_repeats, schema)),
    )


def _merge_spans(spans: pa.ListArray) -> list[list]:
    """Merge overlapping or adjacent spans in each text's sorted span list."""
    merged_per_text = []
    for text_spans in spans.to_pylist():
        merged_per_text.append(merged := text_spans[:1])
        for span in text_spans[1:]:
            if span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
    return [merged_per_text]


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted ``spans`` from ``data``. ``array_join`` requires strings, and the cast preserves every byte."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def remove_repeats(
    docs: DataFrame, width: int = WINDOW_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate substrings from every document.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` UTF-8 byte spans and the ``kept`` bytes for each row.

    A byte is removed if it lies in a ``width``-byte substring that also occurs elsewhere, in the same text or
    another. All occurrences are removed, including overlapping ones, and a span may split a multi-byte character.
    Spans are maximal, sorted and end-exclusive. Null text is treated as empty, and texts shorter than ``width``
    are unchanged. Duplicate rows count as copies of each other; rows that only share an id, or have a null id,
    are separate documents. Very long texts are searched in full, with their windows distributed across tasks.
    ``bucket_bytes`` limits how much data is sorted as one bucket and does not affect the result.
    """
    if width < 1:
        raise ValueError("The width must be at least one byte.")
    texts = docs.select(
        row_key(docs).alias("key"), text_or_empty(docs).cast("binary").alias("bytes")
    )
    with working_tables(docs.sparkSession) as persist_result:
        spans = _find_repeated_spans(texts, width, bucket_bytes).groupBy("key")
        spans = spans.agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
        spans = persist_result(
            map_rows(spans, ["spans"], _merge_spans, f"removed {_SPANS_SCHEMA}")
        )
    data, removed = F.col("bytes"), F.col("removed")
    return join_by_key(texts, spans, "left").select(
        "key.doc_id",
        F.length(data).cast("bigint").alias("n_bytes"),
        F.coalesce(removed, F.array()).alias("removed"),
        F.coalesce(_remove_spans(data, removed), data).alias("kept"),
    )
