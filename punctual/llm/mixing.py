"""Mixing sources to target weights, in built-in expressions only.

A budget of words is shared by weight. A source that would be repeated too often is clamped, and its excess
is shared among the others until none is above its cap. Every document of a source is then taken a whole
number of times, and once more if it comes early enough in a seeded order to make up the fraction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.numbers import SEED, seeded_hash, total
from punctual.llm.corpus import text_or_empty, working_tables
from punctual.operators.ordered import target_chunk_count, with_row_index
from punctual.sources.files import materialize

WeightFn = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 62


def word_count(text: Column) -> Column:
    """The number of runs of characters between ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Weigh sources by name, and those that are not named by ``default``."""

    def weigh(sources: DataFrame) -> DataFrame:
        named = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        table = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"), F.lit(list(named.values()))
        )
        weight = F.when(F.isnull("source"), F.lit(weights.get(None))).otherwise(
            F.try_element_at(table, "source")
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(default)))

    return weigh


def repeating_weights(pattern: Sequence[float]) -> WeightFn:
    """Deal the pattern out, again and again, to the sources in code point order with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = with_row_index(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "position",
        )
        weight = F.get(
            F.lit(list(pattern)), (F.col("position") % len(pattern)).cast("int")
        )
        return numbered.select(*sources.columns, weight.alias("weight"))

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """What to mix: ``scale`` times the corpus' words, with no source more than ``max_epochs`` times.

    ``weigh`` adds a ``weight`` to a table of ``source`` and ``source_size``. A source whose weight is
    null or not positive gets nothing.
    """

    weigh: WeightFn
    scale: float = 1.0
    max_epochs: float = 1.0
    seed: int = SEED


def allocate_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` in words. If the budget is more than all caps, every source is at its cap."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level, open_before = 0.0, None
    while True:
        is_open = weight * level < cap
        words, clamped_words, open_weight, open_now = sources.agg(
            total("source_size"),
            total(F.when(~is_open, cap)),
            total(F.when(is_open, weight)),
            F.count_if(is_open),
        ).first()
        if open_now == open_before or not open_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (scale * words - clamped_words) / open_weight)
        open_before = open_now


def _with_random_draw(docs: DataFrame, seed: int, *columns: Column | str) -> DataFrame:
    """Columns of the documents with their place in the seeded order, and their source as a key that is never null."""
    draw = F.shiftrightunsigned(
        seeded_hash("mix", seed, "doc_id", text_or_empty(docs)), 64 - _DRAW_BITS
    )
    return docs.select(
        F.struct(F.col("source").alias("source")).alias("origin"),
        draw.alias("draw"),
        *columns,
    )


def _find_draw_cutoffs(sized: DataFrame, shortfalls: DataFrame) -> DataFrame:
    """Per origin, the ``last_draw`` up to which its documents come nearest to its ``shortfall`` in words.

    Words are first added up over ranges of draws, and only the range in which the cut falls is sorted.
    """
    shift = _DRAW_BITS - target_chunk_count(sized.sparkSession).bit_length()
    pieces = sized.withColumn("piece", F.shiftright("draw", shift))
    words = F.col("words")
    before = F.col("before")
    shortfall = F.col("shortfall")
    all_words = F.sum("size").alias("words")

    def earlier(order: str) -> Column:
        return F.sum(words).over(Window.partitionBy("origin").orderBy(order)) - words

    sums = (
        pieces.groupBy("origin", "piece")
        .agg(all_words)
        .withColumn("before", earlier("piece"))
    )
    cut = (
        sums.join(shortfalls, "origin")
        .filter((before < shortfall) & (shortfall <= before + words))
        .drop("words")
    )
    draws = (
        pieces.join(materialize(cut), ["origin", "piece"])
        .groupBy(*cut.columns, "draw")
        .agg(all_words)
    )
    taken = before + earlier("draw") + words / 2 < shortfall
    reach = F.when(taken, F.col("draw")).otherwise(F.shiftleft("piece", shift) - 1)
    return (
        draws.select("origin", reach.alias("reach"))
        .groupBy("origin")
        .agg(F.max("reach").alias("last_draw"))
    )


def _build_sampling_plan(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per origin: ``source_size``, ``target``, the whole ``epochs`` and the ``last_draw`` of the fractional one."""
    with working_tables(sized.sparkSession) as keep:
        sources = materialize(
            sized.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
        )
        targets = allocate_targets(
            materialize(recipe.weigh(sources)), recipe.scale, recipe.max_epochs
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = targets.select(
            F.struct("source").alias("origin"),
            "source_size",
            "target",
            epochs.alias("epochs"),
        )
        shortfall = (F.col("target") - F.col("epochs") * F.col("source_size")).alias(
            "shortfall"
        )
        return keep(
            targets.join(
                _find_draw_cutoffs(sized, targets.select("origin", shortfall)),
                "origin",
                "left",
            )
        )


def _copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return materialize(
        _with_random_draw(
            docs, seed, "doc_id", word_count(text_or_empty(docs)).alias("size")
        )
    )


def count_copies(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """For every row: ``doc_id``, ``source``, its ``size`` in words, ``source_size``, ``target`` and its ``copies``.

    A source misses its target by at most half a document. A null text has size 0, and a source without
    words is not taken. Rows without a source are one source. Repeated rows each count, and are drawn
    together like one document. The result depends on the seed, and not on the order or partitioning of rows.
    A very long text is taken whole or not at all.
    """
    sized = _compute_doc_sizes(docs, recipe.seed)
    rows = sized.join(_build_sampling_plan(sized, recipe), "origin")
    return rows.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Every row, with all its columns, as often as ``count_copies`` says.

    The texts only meet a stored table with a row per source, so they are not shuffled while that is small.
    """
    plan = _build_sampling_plan(_compute_doc_sizes(docs, recipe.seed), recipe)
    rows = _with_random_draw(docs, recipe.seed, F.struct("*").alias("row")).join(
        plan, "origin"
    )
    return rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    ).select("row.*")
