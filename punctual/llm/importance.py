"""Quality filtering by importance resampling (Xie et al. 2023).

Two bag-of-n-grams models are fitted, one on the target text and one on the whole raw corpus. A document's
weight is the ratio of its likelihoods under them. Adding Gumbel noise to the log weights and taking the
top k samples k documents in proportion to their weights, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.numbers import SEED, seeded_uniform
from punctual.llm.arrays import GOLDEN_RATIO_64, Words
from punctual.llm.batches import map_rows, map_slices
from punctual.llm.corpus import row_key, drop_by_keys, working_tables
from punctual.operators.ordered import with_row_index
from punctual.operators.sampling import sample_exact_size
from punctual.sources.files import materialize

BUCKET_BITS = 16
MAX_LABELS = 200_000
PASSAGE_WORDS = 128

# Additive smoothing for every bucket of both models, so that rare n-grams carry little weight.
_SMOOTHING = 10.0

# In-sample bias: the target model is fitted on the good examples, so unseen ones may score this much less per word.
_FLATTERY = 0.25

# Byte lookup table for word shapes: letters and digits map to their character class, punctuation to itself.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


def hash_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature buckets with three rows and one column per word, and each text's column offsets.

    The rows hold the unigram, the bigram ending at the word and that bigram's shape. A shape encodes the case
    and punctuation at a word's ends and whether it repeats the previous word. Shapes have low cardinality, so
    they stay informative in a corpus so large that many words collide in every bucket.
    """
    words = Words.of(texts)
    first_word_indices = words.offsets[:-1][np.diff(words.offsets) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = 0
        return shifted

    hashes = words.hashes()
    prev_hashes = lag(hashes)
    shapes = (hashes == prev_hashes).astype(np.uint64)
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_SHAPES[words.data[position]]
    ngrams = np.stack(
        [hashes, prev_hashes * GOLDEN_RATIO_64 + hashes, lag(shapes) << 32 | shapes]
    )
    return (ngrams * GOLDEN_RATIO_64 >> (64 - bits)).view(np.int64), words.offsets


def fit_log_ratios(docs: DataFrame, bits: int = BUCKET_BITS) -> np.ndarray:
    """Return each bucket's log probability in the ``is_target`` texts minus its log probability in all texts."""
    num_buckets = 1 << bits

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_buckets, np.int64)
        for batch in batches:
            buckets, offsets = hash_ngrams(batch["text"], bits)
            target_offset = np.repeat(
                batch["is_target"].to_numpy(zero_copy_only=False) * num_buckets,
                np.diff(offsets),
            )
            counts += np.bincount(
                (buckets + target_offset).ravel(), minlength=2 * num_buckets
            )
        raw = counts[:num_buckets] + counts[num_buckets:]
        target = counts[num_buckets:]
        seen = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw[seen], "target": target[seen]}
        )

    partials = map_slices(
        docs.select("text", "is_target"),
        count_buckets,
        "bucket bigint, raw bigint, target bigint",
    )
    totals = partials.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    bucket, raw, target = (column.to_numpy() for column in totals.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(num_buckets)
    log_ratios[bucket] = np.log((target + _SMOOTHING) / (expected + _SMOOTHING))
    return log_ratios


def compute_log_weights(
    texts: pa.Array, log_ratios: np.ndarray, passage_words: int = PASSAGE_WORDS
) -> np.ndarray:
    """Compute the log importance weight of each full text.

    Texts longer than ``passage_words`` are normalized to that length. Otherwise length alone would
    determine which documents are sampled.
    """
    buckets, offsets = hash_ngrams(texts, len(log_ratios).bit_length() - 1)
    lengths = np.diff(offsets)
    sums = np.bincount(
        np.repeat(np.arange(len(texts)), lengths),
        log_ratios[buckets].sum(axis=0),
        len(texts),
    )
    return sums * passage_words / np.maximum(lengths, passage_words)


def _fit_weight_threshold(weighted: DataFrame, in_sample_bias: float) -> float:
    """Return the midpoint of the log weight interval that misclassifies the fewest labelled rows."""
    debiased_weight = F.col("log_weight") - F.col("good").cast("int") * in_sample_bias
    binned = weighted.dropna(subset="good").groupBy(
        F.floor(debiased_weight).alias("step")
    )
    # Weights are bounded by the passage length, so there are at most a few thousand integer bins to collect.
    histogram = sorted(
        binned.agg(F.count_if("good"), F.count_if(~F.col("good"))).collect()
    )
    bins, good_counts, bad_counts = np.array(histogram, np.int64).reshape(-1, 3).T
    error_reduction = np.cumsum(bad_counts - good_counts)[:-1]
    if not len(error_reduction) or error_reduction.max() <= 0:
        return -np.inf
    best_split = error_reduction.argmax()
    return float(bins[best_split] + 1 + bins[best_split + 1]) / 2


def _is_in_top_k(df: DataFrame, column: str, k: int) -> Column:
    """Return a predicate for the top ``k`` values of ``column``, including ties. The sort is distributed."""
    ranked = with_row_index(
        df.select((-F.col(column)).alias("negated")), ["negated"], "rank"
    )
    negated_cutoff = ranked.filter(F.col("rank") < k).agg(F.max("negated")).first()[0]
    return F.lit(False) if negated_cutoff is None else F.col(column) >= -negated_cutoff


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    bits: int = BUCKET_BITS,
    passage_words: int = PASSAGE_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, Gumbel-perturbed ``draw``, ``selected`` flag and ``key``.

    The target set is the documents whose ``quality`` in ``labels`` is 1. A random sample of at most ``max_labels``
    labelled ids is used and broadcast, so no text is shuffled. The raw model is fitted on every document.
    ``k`` defaults to the number of documents above the weight threshold that best separates the two labels.

    Null labels and ids are ignored, and conflicting labels resolve to the lowest. Unless both labels are present,
    the default selects everything. A null or empty text has log weight 0. Duplicate rows get the same
    draw, and rows that tie with the k-th are all selected. Long texts are not truncated.
    """
    with working_tables(docs.sparkSession) as persist:
        doc_labels = (
            labels.select("doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg((F.min("quality") == 1).alias("good"))
        )
        sample = materialize(sample_exact_size(doc_labels, "doc_id", max_labels, seed))
        rows = docs.select("doc_id", row_key(docs).alias("key"), "text").join(
            F.broadcast(sample), "doc_id", "left"
        )
        log_ratios = fit_log_ratios(
            rows.withColumn("is_target", F.col("good").eqNullSafe(True)), bits
        )

        rows = map_rows(
            rows,
            ["text"],
            lambda texts: [compute_log_weights(texts, log_ratios, passage_words)],
            "log_weight double",
        )
        gumbel = -F.log(
            -F.log(F.greatest(seeded_uniform("gumbel", seed, "key"), F.lit(2.0**-54)))
        )
        scored = persist(rows.withColumn("draw", F.col("log_weight") + gumbel))
        if k is None:
            k = scored.filter(
                F.col("log_weight")
                >= _fit_weight_threshold(scored, _FLATTERY * passage_words)
            ).count()
        return scored.select(
            "doc_id",
            "log_weight",
            "draw",
            _is_in_top_k(scored, "draw", k).alias("selected"),
            "key",
        )


def select_resampled(docs: DataFrame, labels: DataFrame, **options: int) -> DataFrame:
    """Filter ``docs`` to the rows that ``resample_by_importance`` selects, keeping all columns."""
    return drop_by_keys(
        docs, resample_by_importance(docs, labels, **options).filter("NOT selected")
    )
