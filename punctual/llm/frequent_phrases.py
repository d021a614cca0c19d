"""Exact counts of all frequent phrases, computed in two passes without holding a counter for every phrase.

Phrases are hash-partitioned into *buckets*, whose number grows with the corpus. The first pass shuffles only
32-bit fingerprints, pre-aggregated per slice of text, and merges them into one Misra-Gries summary per bucket. Its
capacity exceeds the bucket's total count divided by the threshold, so every frequent phrase is a *candidate*.
The second pass counts the phrases with a candidate fingerprint by their exact bytes, so a hash collision can add
work but never change a count. However frequent a phrase is, it takes one entry per slice in either shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.kernels import iter_consecutive_groups
from punctual.llm.arrays import HashTable, to_list_array, flatten_bytes
from punctual.llm.batches import expand_rows, map_slices
from punctual.llm.corpus import working_tables
from punctual.llm.misra_gries import Summary, required_capacity, merge_stream
from punctual.llm.phrases import Phrases, build_phrases
from punctual.session import shuffle_partitions
from punctual.sources.files import materialize

BUCKET_COUNTERS = 1 << 20

# Candidates also set bits in a bitmap prefilter of this fixed size, which keeps other phrases out of the second
# shuffle until it saturates at around a hundred million candidates. Its segments are built by separate tasks.
PREFILTER_BITS = 1 << 27
_PREFILTER_SEGMENTS = 64

_SLICE_BYTES = 3 << 20
_BYTES_PER_WORD = 6
_COUNTS_SCHEMA = "lang string, phrase string, occurrences bigint"
_GROUPED_COUNTS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "lang": pa.string(),
        "phrases": pa.string(),
        "counts": pa.binary(),
    }
)


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a bucket using its high 32 bits. The low 32 bits are the fingerprint."""
    return (hashes >> 32) * np.uint64(buckets) >> 32


def _group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of consecutive rows that are equal in all columns."""
    changes = (
        np.flatnonzero(np.any([np.diff(column) != 0 for column in columns], axis=0)) + 1
    )
    return np.unique([0, *changes, len(columns[0])])


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into one binary value each, as little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(values.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_uint32(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view("<u4"), offsets // 4


def _find_candidates(
    texts: DataFrame, max_words: int, min_count: int, buckets: int
) -> DataFrame:
    """First pass: return, per ``bucket``, the sorted ``fingerprints`` that may be frequent in some language."""

    def count_fingerprints(column: pa.Array) -> list:
        hashes = np.concatenate(
            [hashes for *_, hashes in Phrases.of(column).by_length(max_words)]
        )
        keys, counts = np.unique(
            _hash_to_bucket(hashes, buckets) << 32 | hashes & 0xFFFFFFFF,
            return_counts=True,
        )
        offsets = _group_offsets(bucket_ids := (keys >> 32).astype(np.int32))
        totals = np.add.reduceat(counts, offsets[:-1])
        return [
            None,
            bucket_ids[offsets[:-1]],
            totals,
            _pack_uint32(keys, offsets),
            _pack_uint32(counts, offsets),
        ]

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, bucket_batches in iter_consecutive_groups(batches, "bucket"):
            for total_count, group in iter_consecutive_groups(bucket_batches, "mass"):
                merged = merge_stream(
                    _summarize_batches(group), required_capacity(total_count, min_count)
                )
                yield pa.record_batch(
                    [[bucket], [merged.possibly_frequent(min_count).tobytes()]], schema
                )

    schema = pa.schema({"bucket": pa.int32(), "fingerprints": pa.binary()})
    partial_schema = "bucket int, mass bigint, fingerprints binary, counts binary"
    partial_counts = expand_rows(
        texts.select("text"), ["text"], count_fingerprints, partial_schema, _SLICE_BYTES
    )
    bucket_total = F.sum("mass").over(Window.partitionBy("bucket"))
    with_totals = partial_counts.repartitionById(buckets, "bucket").withColumn(
        "mass", bucket_total
    )
    return map_slices(with_totals, merge_summaries, "bucket int, fingerprints binary")


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
    """Convert each batch of exact per-slice counts to one summary, which may still contain duplicate keys."""
    return (
        Summary(
            _unpack_uint32(batch["fingerprints"])[0], _unpack_uint32(batch["counts"])[0]
        )
        for batch in batches
    )


def _build_prefilter(
    candidates: DataFrame, num_bits: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a bitmap of the candidates and return a membership test for kernels, with no false negatives."""
    segment_bits = math.ceil(num_bits / _PREFILTER_SEGMENTS / 8) * 8
    num_bits = segment_bits * _PREFILTER_SEGMENTS

    def split_by_segment(column: pa.Array) -> list:
        segments, positions = np.divmod(
            np.sort(_unpack_uint32(column)[0] % num_bits), segment_bits
        )
        offsets = _group_offsets(segments)
        return [
            None,
            segments[offsets[:-1]].astype(np.int32),
            _pack_uint32(positions, offsets),
        ]

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, segment_batches in iter_consecutive_groups(batches, "segment"):
            is_set = np.zeros(segment_bits, bool)
            for batch in segment_batches:
                is_set[_unpack_uint32(batch["places"])[0]] = True
            yield pa.record_batch(
                {
                    "segment": [segment],
                    "bits": [np.packbits(is_set, bitorder="little").tobytes()],
                }
            )

    rows = expand_rows(
        candidates.select("fingerprints"),
        ["fingerprints"],
        split_by_segment,
        "segment int, places binary",
    )
    rows = rows.repartition("segment").sortWithinPartitions("segment")
    bitmap = np.zeros((_PREFILTER_SEGMENTS, segment_bits // 8), np.uint8)
    for segment, packed_bits in map_slices(
        rows, build_segments, "segment bigint, bits binary"
    ).collect():
        bitmap[segment] = np.frombuffer(packed_bits, np.uint8)
    broadcast_bitmap = candidates.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        positions = hashes.astype(np.uint32) % num_bits
        return broadcast_bitmap.value.take(positions >> 3) >> (positions & 7) & 1 == 1

    return might_contain


def _sum_occurrences(tables: list[pa.Table], *keys: str) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(list(keys), use_threads=False)
        .aggregate([("occurrences", "sum")])
    )
    return sums.rename_columns({"occurrences_sum": "occurrences"})


def _count_by_group(
    group_keys: np.ndarray, phrases: pa.Array, langs: pa.Array
) -> pa.RecordBatch:
    """Count phrases per group key (a packed bucket and language index) and return one row per group."""
    occurrences = pa.table(
        {
            "shelf": group_keys,
            "phrase": phrases,
            "occurrences": np.ones_like(group_keys),
        }
    )
    totals = _sum_occurrences([occurrences], "shelf", "phrase")
    totals = totals.take(totals["shelf"].to_numpy().argsort())
    offsets = _group_offsets(group_keys := totals["shelf"].to_numpy())
    bucket_ids, lang_ids = np.divmod(group_keys[offsets[:-1]], 1 << 32)
    lines = pc.binary_join(
        to_list_array(totals["phrase"].combine_chunks(), offsets), "\n"
    )
    counts = _pack_uint32(totals["occurrences"].to_numpy(), offsets)
    return pa.record_batch(
        [bucket_ids.astype(np.int32), langs.take(lang_ids), lines, counts],
        _GROUPED_COUNTS_SCHEMA,
    )


def _count_per_slice(
    texts: DataFrame, max_words: int, buckets: int, prefilter: Callable
) -> DataFrame:
    """Return the prefiltered, newline-delimited ``phrases`` and their ``counts`` per slice, ``bucket`` and ``lang``.

    The total word count is stored as the count of the empty phrase, in bucket 0.
    """

    def count_phrases(langs: pa.Array, column: pa.Array) -> list:
        phrases = Phrases.of(column)
        langs = langs.dictionary_encode()
        words = phrases.spellings()
        lang_ids = langs.indices.to_numpy().repeat(np.diff(phrases.words.offsets))
        num_langs = len(langs.dictionary)
        word_counts = _pack_uint32(
            np.bincount(lang_ids, minlength=num_langs), np.arange(num_langs + 1)
        )
        batches = [
            pa.record_batch(
                [[0] * num_langs, langs.dictionary, [""] * num_langs, word_counts],
                _GROUPED_COUNTS_SCHEMA,
            )
        ]
        for length, starts, hashes in phrases.by_length(max_words):
            matches = np.flatnonzero(prefilter(hashes))
            group_keys = (_hash_to_bucket(hashes[matches], buckets) << 32).view(
                np.int64
            ) | lang_ids[starts[matches]]
            batches.append(
                _count_by_group(
                    group_keys,
                    build_phrases(words, starts[matches], length),
                    langs.dictionary,
                )
            )
        return [None, *pa.concat_batches(batches).columns]

    schema = "bucket int, lang string, phrases string, counts binary"
    return expand_rows(texts, ["lang", "text"], count_phrases, schema, _SLICE_BYTES)


def _count_bucket(batches: Iterator[pa.RecordBatch], max_words: int) -> pa.Table:
    """Sum the per-slice counts of one bucket's candidates. The row of candidate fingerprints must come first."""
    candidates, partials = None, []
    for batch in batches:
        if candidates is None:
            fingerprints = _unpack_uint32(batch["fingerprints"])[0].astype(np.uint64)
            candidates = HashTable(len(fingerprints))
            candidates.insert(fingerprints, np.zeros(len(fingerprints), np.int32))
        counts, offsets = _unpack_uint32(batch["counts"])
        phrases = pc.split_pattern(batch["phrases"], "\n").flatten()
        langs = batch["lang"].take(np.arange(len(batch)).repeat(np.diff(offsets)))
        keep_mask = pc.binary_length(phrases).to_numpy() == 0
        hashes = Phrases.of(batch["phrases"]).piece_hashes(max_words)
        keep_mask[~keep_mask] = candidates.get(hashes & 0xFFFFFFFF) != HashTable.MISSING
        batch_counts = pa.table(
            {"lang": langs, "phrase": phrases, "occurrences": counts.astype(np.int64)}
        )
        partials.append(batch_counts.filter(keep_mask))
        if sum(map(len, partials)) > 4 * len(partials[0]):
            partials = [_sum_occurrences(partials, "lang", "phrase")]
    return _sum_occurrences(partials, "lang", "phrase")


def count_frequent_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    bucket_counters: int = BUCKET_COUNTERS,
    sieve_bits: int = PREFILTER_BITS,
) -> DataFrame:
    """Materialize each ``lang``'s phrases of up to ``max_words`` words with at least ``min_count`` ``occurrences``.

    ``texts`` must have a non-null ``lang`` and a ``text``. The empty ``phrase`` holds the total word count.
    ``bucket_counters`` (typical summary capacity) and ``sieve_bits`` (prefilter size) do not affect the result.
    """
    spark = texts.sparkSession
    texts = texts.select("lang", "text")
    estimated_phrases = (
        max_words
        * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        / _BYTES_PER_WORD
    )
    buckets = max(
        shuffle_partitions(spark),
        math.ceil(estimated_phrases / min_count / bucket_counters),
    )

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in iter_consecutive_groups(batches, "bucket"):
            totals = _count_bucket(bucket_batches, max_words)
            yield from totals.filter(
                pc.greater_equal(totals["occurrences"], min_count)
            ).to_batches(50_000)

    with working_tables(spark) as persist:
        candidates = materialize(_find_candidates(texts, max_words, min_count, buckets))
        counts = _count_per_slice(
            texts, max_words, buckets, _build_prefilter(candidates, sieve_bits)
        )
        bucketed = counts.unionByName(
            candidates, allowMissingColumns=True
        ).repartitionById(buckets, "bucket")
        return persist(
            map_slices(
                bucketed.sortWithinPartitions("bucket", F.isnull("fingerprints")),
                count_buckets,
                _COUNTS_SCHEMA,
            )
        )
