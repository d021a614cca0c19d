"""Jobs that run each operator on the full tables in a data directory, with settings suited to a real corpus."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.batches import map_rows
from punctual.llm.boilerplate import remove_boilerplate
from punctual.llm.bpe import encode_documents, load_vocabulary
from punctual.llm.collocations import find_collocations
from punctual.llm.corpus import read_documents, read_embeddings, read_labels
from punctual.llm.exact_dedup import find_exact_duplicates
from punctual.llm.hard_negatives import mine_hard_negatives
from punctual.llm.importance import resample_by_importance
from punctual.llm.language_id import identify_languages, fit_language_model
from punctual.llm.mixing import MixConfig, count_copies, repeating_weights
from punctual.llm.near_dedup import find_near_duplicates
from punctual.llm.repeats import remove_repeats
from punctual.llm.secret_scan import SHAPE_RULES, find_secrets
from punctual.llm.token_shards import read_token_shards, write_token_shards
from punctual.llm.tokenizing import load_tokenizer
from punctual.sources.workspace import Workspace

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
ANCHOR_INTERVAL = 50
DEFAULT_MIX_CONFIG = MixConfig(repeating_weights([3, 1, 2]), scale=1.5, max_epochs=2)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labelled good, and sample a training set."""
    return resample_by_importance(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    ).drop("key")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return the digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(spark, BYTE_VOCABULARY, tokenizer_dir)

    def compute_digests(token_ids: pa.ListArray) -> list:
        return [
            token_ids.value_lengths(),
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            [
                hashlib.sha256(decoded).hexdigest()
                for decoded in vocabulary().decode(token_ids).to_pylist()
            ],
        ]

    encoded = encode_documents(read_documents(spark, data_dir), vocabulary)
    return map_rows(
        encoded,
        ["token_ids"],
        compute_digests,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of those that match a known format."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in SHAPE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring ASCII case, and identify the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring, and return each document's removal stats and remaining ``text``.

    The remains of a partially removed character appear as U+FFFD in ``text``. The digest uses the raw bytes.
    """
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("has_repeats"),
        F.col("removed").alias("spans"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles, and identify the one to keep."""
    return find_near_duplicates(read_documents(spark, data_dir), shingle_words=4).drop(
        "key"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token shards, then read back each document's offset, token count and checksum."""
    shard_dir = Workspace(spark, out_dir).path("tokens")
    encoder = load_tokenizer(spark, WORD_VOCABULARY, tokenizer_dir, by_word=True)
    write_token_shards(
        read_documents(spark, data_dir), shard_dir, encoder, END_ID, id_bytes=2
    )
    stored = read_token_shards(spark, shard_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in ten or more sources."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines_removed")


def source_mix(
    spark: SparkSession, data_dir: str, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    copy_counts = count_copies(read_documents(spark, data_dir), config)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two or three words in each language."""
    return find_collocations(read_documents(spark, data_dir))


def mine_triples(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of five positives, using every fiftieth id as an anchor."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_INTERVAL == 0)


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) triples from the full ``embeddings`` table."""
    return mine_triples(read_embeddings(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    return identify_languages(
        docs,
        fit_language_model(docs.filter(~F.col("held_out"))),
        ["doc_id", "held_out"],
    )
