"""Corpus table readers and helpers for joining results back to document rows."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.session import shuffle_partitions
from punctual.sources import files

# Language code used when the language is unknown.
UNDETERMINED = "und"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size of the ``join_by_key`` Bloom filter in 64-bit words, and the key count above which it is ineffective.
_SIEVE_WORDS = 1 << 20
_SIEVE_KEYS = 16 * _SIEVE_WORDS

# Maximum build-side rows per task for a shuffle hash join, which avoids sorting the texts but cannot spill.
_HASHED_KEYS = 500_000

_RANGE_DOCUMENTS = 500_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(files.join_path(data_dir, "documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which assigns a ``quality`` of 0 or 1 to a subset of doc_ids."""
    return spark.read.parquet(files.join_path(data_dir, "labels.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: vec_id, embedding and label."""
    return spark.read.parquet(files.join_path(data_dir, "embeddings.parquet"))


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> str:
    """Read a vocabulary file as text from ``folder``, which defaults to the local path in ``TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return files.read_text(spark, files.join_path(folder, name))


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """Build a compact join key from doc_id and a text hash, which distinguishes rows with null or shared ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(text_or_empty(docs)).alias("text_hash"),
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, with all its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))


def join_by_key(
    rows: DataFrame, lookup: DataFrame, how: str = "inner", on: Sequence[str] = ("key",)
) -> DataFrame:
    """Join document rows to a materialized lookup table covering some of them, minimizing shuffled text.

    The lookup table grows with the corpus, so only a fixed-size Bloom filter of its keys is broadcast. Rows
    rejected by the filter bypass the shuffle. If there are too many keys for the filter, all rows are shuffled.
    """
    num_keys = lookup.count()
    fits_in_memory = num_keys <= _HASHED_KEYS * shuffle_partitions(rows.sparkSession)
    hinted_lookup = lookup.hint("shuffle_hash" if fits_in_memory else "merge")
    if num_keys > _SIEVE_KEYS:
        return rows.join(hinted_lookup, list(on), how)
    word_idx = F.pmod(F.xxhash64("key"), F.lit(_SIEVE_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(key), {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = F.broadcast(
        lookup.groupBy(word_idx.alias("sieve_word")).agg(
            F.bit_or(mask).alias("sieve_bits")
        )
    )
    might_contain = (word_idx == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )

    joined = rows.join(bloom_filter, might_contain, "left_semi").join(
        hinted_lookup, list(on), how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_contain, "left_anti"), allowMissingColumns=True
    )


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose key appears in the materialized ``keys`` table."""
    return join_by_key(pack_rows(docs), keys.select("key"), "left_anti").select("row.*")


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows marked ``kept``, deduplicated by ``key``. ``decisions`` must have an entry for every row."""
    key_counts = decisions.groupBy("key", "kept").count()
    affected_keys = files.materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.count():
        return drop_by_keys(docs, affected_keys)
    deduped = (
        join_by_key(pack_rows(docs), duplicate_keys, "left_semi")
        .groupBy("key")
        .agg(F.first("row").alias("row"))
    )
    return drop_by_keys(docs, affected_keys).union(deduped.select("row.*"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` that also cleans up shuffle files after each completed step.

    Spark otherwise keeps them until garbage collection, so full-corpus shuffles would accumulate on disk.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with files.scratch_scope(spark) as retain:
            yield retain
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def choose_partition_count(rows: DataFrame, rows_per_partition: int) -> int:
    """Return a partition count targeting ``rows_per_partition``, but no less than the shuffle partition count."""
    return max(
        shuffle_partitions(rows.sparkSession),
        math.ceil(rows.count() / rows_per_partition),
    )


def _long_array(values: Iterable[float], kind: str) -> Column:
    """Build an array literal from a single string, avoiding one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def range_partition_id(doc_id: Column, starts: Sequence[int]) -> Column:
    """Return the range index of ``doc_id``, given ascending ``starts``. Null ids and ids below all ranges map to 0."""
    bounds = _long_array(starts or [0], "bigint")

    def bisect_step(idx: Column, step: Column) -> Column:
        return idx + F.when(F.get(bounds, idx + step) <= doc_id, step).otherwise(0)

    return F.aggregate(
        F.lit([1 << bit for bit in range(len(starts).bit_length(), -1, -1)]),
        F.lit(0),
        bisect_step,
    )


def compute_range_starts(docs: DataFrame, count: int) -> list[int]:
    """Return the starting ids of up to ``count`` ranges with roughly equal row counts. Reads only ``doc_id``."""
    doc_id = F.col("doc_id").cast("bigint")
    quantiles = _long_array((i / count for i in range(count)), "double")
    approx_bounds = (
        docs.agg(
            F.percentile_approx(doc_id, quantiles, max(10_000, 10 * count))
        ).first()[0]
        or []
    )
    starts = docs.groupBy(range_partition_id(doc_id, sorted(set(approx_bounds)))).agg(
        F.min(doc_id).alias("first")
    )
    return sorted(row["first"] for row in starts.dropna(subset="first").collect())


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next`` text by ascending doc_id, wrapping from last to first.

    Texts are range-partitioned by id in a single shuffle. The first document of each range is also replicated
    to the preceding range. Null text is treated as empty, and rows with the same id are ordered by text. Rows
    with a null id sort first and are never the successor of a row with an id.
    """
    starts = compute_range_starts(docs, choose_partition_count(docs, _RANGE_DOCUMENTS))
    n_ranges = max(len(starts), 1)
    df = docs.select(
        "doc_id",
        text_or_empty(docs).alias("text"),
        range_partition_id(F.col("doc_id"), starts).alias("home"),
    )
    is_range_start = F.col("doc_id").isin(starts)
    df = df.withColumn(
        "lent", F.explode(F.when(is_range_start, F.lit([0, 1])).otherwise(F.lit([0])))
    )
    df = df.withColumn(
        "range", F.pmod(F.col("home") - F.col("lent"), F.lit(n_ranges))
    ).repartitionById(n_ranges, "range")
    next_text = F.lead("text", default="").over(
        Window.partitionBy("range").orderBy("lent", "doc_id", "text")
    )
    return (
        df.withColumn("next", next_text)
        .filter(F.col("lent") == 0)
        .select("doc_id", "text", "next")
    )
