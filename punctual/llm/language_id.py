"""Language identification that picks the language whose model compresses a text best (Teahan 2000).

Training counts every byte of every labelled text. Only the fitted model, which is bounded in size, is
sent to the tasks, so texts are scored without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.kernels import cache_per_worker
from punctual.llm.batches import map_rows, map_slices
from punctual.llm.corpus import UNDETERMINED, working_tables
from punctual.llm.ppm import MAX_ORDER, ContextTree, iter_ngrams
from punctual.sources.files import materialize

ORDER = 4
MAX_GRAMS = 2_000_000

_SLICE_BYTES = 3 << 20


class LanguageModel(NamedTuple):
    """The ``count`` of each retained ``gram`` per ``lang``, for contexts of up to ``order`` bytes."""

    counts: pa.Table
    order: int

    def trees(self) -> dict[str, ContextTree]:
        """Build one context tree per language, ordered by language name."""
        grouped = self.counts.group_by("lang", use_threads=False).aggregate(
            [("gram", "list"), ("count", "list")]
        )
        return {
            lang.as_py(): ContextTree(
                ngrams.values.to_numpy().view(np.uint64),
                counts.values.to_numpy(),
                self.order,
            )
            for lang, ngrams, counts in zip(
                *grouped.sort_by("lang").select(["lang", "gram_list", "count_list"])
            )
        }


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of every length per ``lang``. Shorter n-gram counts are aggregated from the longest ones."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for ngrams, _ in iter_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    distinct, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": distinct,
                            "count": counts,
                        }
                    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))

    longest = sum_counts(
        map_slices(
            examples,
            count_batches,
            "lang string, gram bigint, count bigint",
            _SLICE_BYTES,
        )
    )
    sentinel_bits = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = F.array(
        *[
            F.col("gram").bitwiseAND(sentinel - 1).bitwiseOR(sentinel)
            for sentinel in sentinel_bits
        ]
    )
    return sum_counts(longest.withColumn("gram", F.explode(suffixes)))


def fit_language_model(
    docs: DataFrame, order: int = ORDER, max_grams: int = MAX_GRAMS
) -> LanguageModel:
    """Count the bytes that follow each context in the full ``text`` of every row with a non-null ``lang``.

    Each tree is pruned to its most frequent contexts, with all their counts, to fit an equal share of
    ``max_grams`` per language; the empty context is always kept. Trees are therefore deepest where there is
    most data. Duplicate rows are counted each time. A language with only null or empty texts is left out.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    examples = docs.select(docs["lang"], docs["text"]).dropna()
    context = F.shiftright("gram", 8)
    # Contexts are pruned in whole frequency tiers. No context is in a higher tier than its parent.
    tier = F.floor(4 * F.log2(F.sum("count").over(Window.partitionBy("lang", context))))
    with working_tables(docs.sparkSession):
        counts = materialize(_count_ngrams(examples, order).withColumn("tier", tier))
        tiers = materialize(
            counts.groupBy("lang", "tier").agg(F.count("*").alias("grams"))
        )
        budget_per_lang = max_grams // max(tiers.select("lang").distinct().count(), 1)
        in_budget = (
            F.sum("grams").over(Window.partitionBy("lang").orderBy(F.desc("tier")))
            <= budget_per_lang
        )
        retained = counts.join(
            tiers.withColumn("fits", in_budget), ["lang", "tier"]
        ).filter(F.col("fits") | (context == 1))
        return LanguageModel(retained.select("lang", "gram", "count").toArrow(), order)


def code_lengths(
    trees: Sequence[ContextTree], texts: pa.Array, order: int
) -> np.ndarray:
    """Return each text's code length in bits under each tree. Each distinct n-gram is looked up once per window."""
    bits = np.zeros((len(trees), len(texts)))
    for ngrams, offsets in iter_ngrams(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        nonempty = np.flatnonzero(np.diff(offsets))
        indices = encoded.indices.to_numpy().astype(np.intp)
        for tree_bits, tree in zip(bits, trees):
            tree_bits[nonempty] += np.add.reduceat(
                tree.code_lengths(encoded.dictionary.to_numpy())[indices],
                offsets[nonempty],
            )
    return bits


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` with ``lang_pred``, its ``score`` and ``bits_per_byte``, computed from ``text`` alone.

    Predicts the language with the shortest code length for the full, untruncated text; ties go to the first by name.
    The score is its posterior probability under a uniform prior. High bits per byte suggest a language unseen in
    training. A text that is null or has no letters, and any text under an empty model, gets ``und`` with a
    score of 0 and null bits. Rows are scored independently, so duplicates are preserved.
    """
    get_trees = cache_per_worker(docs.sparkSession, model.trees)
    order = model.order

    def predict(texts: pa.Array, has_letter: pa.Array) -> list:
        if not (trees := get_trees()):
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        bits = code_lengths(list(trees.values()), texts, order)
        min_bits = bits.min(axis=0)
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        predictions = pa.array(list(trees)).take(bits.argmin(axis=0)), 1 / np.exp2(
            min_bits - bits
        ).sum(axis=0)
        columns = zip(
            [*predictions, min_bits / np.maximum(byte_lengths, 1)],
            [UNDETERMINED, 0.0, None],
        )
        return [
            pc.if_else(has_letter.fill_null(False), column, default)
            for column, default in columns
        ]

    rows = docs.select(
        *keep_cols,
        docs["text"].alias("_text"),
        docs["text"].rlike(r"\p{L}").alias("_has_letter"),
    )
    schema = "lang_pred string, score double, bits_per_byte double"
    return map_rows(rows, ["_text", "_has_letter"], predict, schema, _SLICE_BYTES)
