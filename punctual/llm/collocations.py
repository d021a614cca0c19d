"""Find collocations: phrases whose parts occur together far more often than separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.numbers import integer_divide
from punctual.llm.corpus import UNDETERMINED
from punctual.llm.frequent_phrases import count_frequent_phrases
from punctual.operators.joins import join_summary
from punctual.operators.ordered import with_row_index
from punctual.sources.files import materialize

SCORE_SCALE = 1_000_000


def _exact(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(38, 0)")


def _subphrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", F.lit(start), length), " ")


def _drop_subsumed(candidates: DataFrame, subsumption_percent: int) -> DataFrame:
    """Drop candidates contained in a longer one that has at least ``subsumption_percent`` of their count."""
    n_words = F.size("words")
    subphrases = (
        candidates.filter(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), n_words - F.col("length") + 1))
        )
        .groupBy("lang", _subphrase(F.col("first"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    joined = candidates.join(subphrases, ["lang", "phrase"], "left")
    return joined.filter(
        F.isnull("longer")
        | (100 * _exact("longer") < subsumption_percent * _exact("a"))
    )


def _score_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's minimum ``score`` over all splits, with that split's part counts ``l`` and ``r``."""
    pos, size = F.col("cut"), F.size("words")
    splits = (
        candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
        .select(
            "lang",
            "phrase",
            "a",
            "cut",
            _subphrase(1, pos).alias("head"),
            _subphrase(pos + 1, size).alias("tail"),
        )
        .join(counts.toDF("lang", "head", "l"), ["lang", "head"])
        .join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
        .withColumn(
            "score",
            integer_divide(
                SCORE_SCALE * _exact("a") * _exact("a"), _exact("l") * _exact("r")
            ),
        )
    )
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    )
    return min_scores.select("lang", "phrase", "a", "weakest.*")


def rank_collocations(
    counts: DataFrame, top: int = 2000, subsumption_percent: int = 50
) -> DataFrame:
    """Score and rank the output of ``count_frequent_phrases``, as described in ``find_collocations``.

    Phrases may be heavily skewed towards one language, so ranking uses a distributed sort instead of a window.
    """
    phrases = counts.filter(F.col("phrase").contains(" ")).withColumnRenamed(
        "occurrences", "a"
    )
    candidates = phrases.withColumn("words", F.split("phrase", " "))
    scored = materialize(
        _score_weakest_split(_drop_subsumed(candidates, subsumption_percent), counts)
    )

    sort_keys = {"minus_score": -F.col("score"), "minus_a": -F.col("a")}
    indexed = with_row_index(
        scored.withColumns(sort_keys), [*sort_keys, "phrase"], "place", within=["lang"]
    )
    ranked = indexed.filter(F.col("place") < top).withColumn("rank", F.col("place") + 1)

    word_totals = counts.filter(F.col("phrase") == "").select(
        "lang", F.col("occurrences").alias("n")
    )
    with_totals = join_summary(ranked, word_totals, "lang", "inner")
    return with_totals.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2000,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` highest-scoring collocations for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates are ASCII-lowercased n-grams of 2 to ``max_words`` words that span no punctuation or line
    break and occur ``a`` >= ``min_count`` times among the language's ``n`` words. A split into two parts
    with counts ``l`` and ``r`` scores a * a / (l * r), in integer millionths. A phrase takes the score of its
    lowest-scoring split, using the earliest on ties. It is dropped if a longer candidate containing it has at
    least ``subsumption_percent`` of its count. Equal scores rank by descending ``a``, then by phrase bytes.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are counted and texts are not
    truncated. Ids and other columns are ignored. The result is empty if there are no rows or no candidates.
    """
    if max_words < 2 or min_count < 1 or top < 1:
        raise ValueError(
            "Phrases need at least two words, and min_count and top must be positive."
        )
    texts = docs.select(
        F.coalesce(docs["lang"], F.lit(UNDETERMINED)).alias("lang"), docs["text"]
    )
    return rank_collocations(
        count_frequent_phrases(texts, max_words, min_count), top, subsumption_percent
    )
