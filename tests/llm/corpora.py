"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "bytes",
    "start",
    "draw",
    "origin",
    "node",
    "digest",
    "labels",
    "bucket",
    "lines",
    "removed",
    "kept",
    "target",
    "copies",
    "good",
    "token_ids",
    "secrets",
    "shard",
    "site",
    "lost",
    "col",
    "count",
    "phrase",
    "words",
    "mass",
    "rank",
    "score",
    "a",
    "n",
    "gram",
    "tier",
    "lang_pred",
    "held_out",
    "id",
    "vector",
)


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(str(seed))
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "re",
        "ing",
        "ou",
        "st",
        "ly",
        "é",
        "ch",
        "ble",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_passage(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def generate_templated_pages(num_pages: int) -> list[str]:
    """Generate 150-word pages where only every tenth word varies, over four values. Most pairs are about 50% similar."""
    rng = random.Random(num_pages)
    words = generate_words("template", 150)
    return [
        " ".join(
            f"{word}{rng.randrange(4)}" if i % 10 == 5 else word
            for i, word in enumerate(words)
        )
        for _ in range(num_pages)
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    docs = spark.createDataFrame(table).repartition(partitions)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return docs.select(
        "doc_id", "text", F.lit(None).cast("string").alias("lang"), "source", n_chars
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, converting nested lists to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(to_hashable(row) for row in df.select(*columns or ["*"]).collect())


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "One", "b"),
    (5, "ONE", None),
    (
        6,
        "Ünï çödé 漢字 \U0001f600 x y\x1cz\x85 it's\x00 ΟΔΟΣ é \x01 <|endoftext|>\r\n\r\n  ",
        "",
    ),
    (7, generate_passage("twin", 120), "a"),
    (7, generate_passage("twin", 120), "a"),
    (7, generate_passage("namesake", 120), "b"),
    (None, generate_passage("nameless", 120), "b"),
    (None, generate_passage("shared", 120), "b"),
    (-8, generate_passage("shared", 120), "é"),
    (
        2**62 + 1,
        "\n".join(generate_passage(line, 50) + "." for line in range(800)),
        "Z",
    ),
    (2**62 + 2, "ab" * 20_000, "a"),
    (9, None, None),
]
EDGE_CASE_DOCS = [row[:2] for row in EDGE_CASE_ROWS]
