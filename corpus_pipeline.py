"""Convert raw documents to training token ids: filter, clean, deduplicate, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage reads the full output of the previous stage. All stages except the last preserve their input
columns, including any extra ones. Every stage accepts an empty table and processes texts without
truncation, even those of many megabytes.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.boilerplate import drop_boilerplate
from punctual.llm.bpe import encode_documents, load_vocabulary
from punctual.llm.corpus import read_documents, read_labels, working_tables
from punctual.llm.importance import select_resampled
from punctual.llm.jobs import BYTE_VOCABULARY, DEFAULT_MIX_CONFIG
from punctual.llm.mixing import mix_documents
from punctual.llm.near_dedup import drop_near_duplicates
from punctual.session import build_session
from punctual.sources.workspace import Workspace


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution.

    Null or empty texts get a neutral weight. Duplicate rows are kept or dropped together.
    A very long text gets the weight of its average passage.
    """
    return select_resampled(docs, read_labels(spark, sf_dir))


def clear_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources and drop documents that contain only such lines.

    If that many sources share an entire document, one copy is kept regardless of length. ``n_chars`` is
    recomputed. Texts that were already null or empty are preserved, as are duplicate rows.
    """
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest doc_id among documents sharing 80% of their five-word shingles.

    Texts without words are not clustered and are kept. Duplicate rows are reduced to one. Very long texts
    are compared in full.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the target source weights.

    Rows with a null source count as one source, and a null text has zero words. Long texts are not truncated.
    """
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its id, language, source, ``token_ids`` and ``n_tokens``.

    ``round_trip`` indicates whether decoding the ids reproduces the text. Null texts have no tokens, and
    long texts are not truncated.
    """
    vocabulary = load_vocabulary(spark, BYTE_VOCABULARY)
    encoded_df = encode_documents(
        docs, vocabulary, ["doc_id", "lang", "source"], verify=True
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality", select_quality),
    ("line_dedup", clear_boilerplate),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as a Parquet table that the next stage reads.

    With ``resume``, skip the stages that an interrupted run already completed in ``out_dir``.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        resume = resume and workspace.is_finished(name)
        with working_tables(spark):
            docs = (
                workspace.read(name)
                if resume
                else workspace.replace(name, stage(spark, docs, sf_dir))
            )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("out", help="folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an interrupted run finished",
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.out, args.resume)


if __name__ == "__main__":
    main()
