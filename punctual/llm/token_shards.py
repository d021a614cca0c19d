"""Store a tokenized corpus as seekable Zstandard shards that support random access by document.

Each shard holds one range of doc_ids in ascending order. The ``manifest`` table lists the shard files and is
written last. Every task attempt writes its own file, and only the attempt that Spark commits is listed, so failed
or speculative tasks cannot corrupt the output. Rewriting the directory adds new files and a new manifest version,
so the old corpus stays readable until the new one is complete. Files not listed in the current manifest can be
deleted under your own retention policy. Files are opened through ``pyarrow.fs``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.llm.arrays import concat_ranges
from punctual.llm.batches import SLICE_BYTES, map_rows
from punctual.llm.corpus import (
    choose_partition_count,
    range_partition_id,
    compute_range_starts,
)
from punctual.llm.seekable import NULL_ID, Frame, ShardReader, ShardWriter
from punctual.llm.tokenizing import Encoder
from punctual.sources import files
from punctual.sources.versions import get_current_version_path, new_version

# Writers and readers keep a shard's seek table in memory, so a larger corpus gets more shards, not larger ones.
SHARD_DOCUMENTS = 500_000

_MAX_IDS_PER_REQUEST = 500_000
_MANIFEST = "manifest"
_SHARD_SCHEMA = (
    "shard bigint, file string, first_id bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_frames(
    docs: DataFrame,
    get_encoder: Callable[[], Encoder],
    eos_id: int,
    id_bytes: int,
    compression_level: int,
) -> DataFrame:
    def encode_and_compress(texts: pa.Array) -> list:
        encoded = get_encoder().encode(texts)
        end_offsets = np.cumsum(encoded.value_lengths().to_numpy(), dtype=np.int64)
        token_ids = np.insert(encoded.flatten().to_numpy(), end_offsets, eos_id)
        if int(token_ids.max()) >> 8 * id_bytes:
            raise ValueError(
                f"Token id {token_ids.max()} does not fit in {id_bytes} bytes."
            )
        documents = np.split(
            token_ids.astype(f"<u{id_bytes}"),
            (end_offsets + np.arange(1, len(end_offsets) + 1))[:-1],
        )
        compressor = zstandard.ZstdCompressor(compression_level)
        return list(
            zip(*(Frame.of(document.tobytes(), compressor) for document in documents))
        )

    text_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_rows(
        text_df,
        ["text"],
        encode_and_compress,
        "compressed binary, size bigint, checksum bigint",
    )


def write_token_shards(
    docs: DataFrame,
    shard_dir: str,
    get_encoder: Callable[[], Encoder],
    eos_id: int,
    id_bytes: int = 4,
    num_shards: int | None = None,
    compression_level: int = 3,
    docs_per_shard: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Tokenize each document without truncation, append ``eos_id``, write the shards and return the manifest.

    Writes at most ``num_shards`` files: by default one per shuffle partition, or more if a shard would
    exceed ``docs_per_shard``. Only compressed frames are shuffled. Null or empty text produces only the
    EOS token. Rows with the same doc_id go to the same shard in a deterministic order. Null doc_ids sort
    first and are stored as the minimum bigint value.
    """
    spark = docs.sparkSession
    num_shards = num_shards or choose_partition_count(docs, docs_per_shard)
    uri = files.to_qualified_uri(spark, shard_dir)
    range_starts = compute_range_starts(docs, num_shards) or [NULL_ID]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = first_batch["shard"][0].as_py()
        filename = f"tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.zst"
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            writer = ShardWriter(stream, id_bytes)
            for batch in chain([first_batch], batches):
                for doc_id, *frame in zip(
                    *(
                        batch[column].to_pylist()
                        for column in ("doc_id", *Frame._fields)
                    )
                ):
                    writer.add(doc_id, Frame(*frame))
            writer.finish()
        counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "file": filename,
                    "first_id": range_starts[shard],
                    **counts,
                }
            ]
        )

    frames = _encode_frames(
        docs, get_encoder, eos_id, id_bytes, compression_level
    ).withColumn("shard", range_partition_id(F.col("doc_id"), range_starts))
    sorted_frames = frames.repartitionById(
        len(range_starts), "shard"
    ).sortWithinPartitions("doc_id", "compressed")
    # This unpartitioned window only processes one row per shard.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = sorted_frames.mapInArrow(write_partition, _SHARD_SCHEMA).withColumn(
        "start", token_offset
    )
    with new_version(spark, files.join_path(shard_dir, _MANIFEST)) as version_path:
        manifest.write.options(**files.UNMARKED).parquet(version_path)
    return read_manifest(spark, shard_dir)


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read the current manifest, which has one row per shard.

    The columns are ``shard``, ``file``, ``first_id``, ``n_documents``, ``n_tokens`` and ``start``, the
    shard's global token offset.
    """
    manifest_path = files.join_path(shard_dir, _MANIFEST)
    if not (version_path := get_current_version_path(spark, manifest_path)):
        raise files.MissingInputError(
            f"The token files are missing or unfinished: expected {manifest_path}"
        )
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(version_path)


def _read_shard(
    uri: str, filename: str, token_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(f"{path}/{filename}") as file:
        reader = ShardReader(file)
        frame_indices = np.arange(len(reader.doc_ids))
        if requested_ids is not None:
            match_starts = np.searchsorted(reader.doc_ids, requested_ids)
            frame_indices = concat_ranges(
                match_starts,
                np.searchsorted(reader.doc_ids, requested_ids, "right") - match_starts,
            )
        token_counts = np.diff(reader.token_offsets)
        for batch_indices in np.split(
            frame_indices,
            np.flatnonzero(
                np.diff(np.cumsum(token_counts[frame_indices]) // SLICE_BYTES)
            )
            + 1,
        ):
            doc_ids, tokens = reader.doc_ids[batch_indices], [
                reader.tokens(index).astype("<u4").tobytes() for index in batch_indices
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID),
                    "start": token_offset + reader.token_offsets[batch_indices],
                    "n_tokens": token_counts[batch_indices],
                    "token_bytes": pa.array(tokens, pa.binary()),
                }
            )


def _build_shard_requests(
    requested_ids: DataFrame, range_starts: list[int]
) -> DataFrame:
    """Group the distinct requested doc_ids into sorted ``ids`` arrays by ``shard``.

    The input may contain any number of unknown IDs, so the arrays are chunked to bound their size.
    """
    doc_ids = requested_ids.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    doc_ids = doc_ids.withColumn(
        "shard", range_partition_id(F.col("doc_id"), range_starts)
    )
    chunk_counts = doc_ids.groupBy("shard").agg(
        F.ceil(F.count("*") / _MAX_IDS_PER_REQUEST).alias("pieces")
    )
    chunks = doc_ids.join(chunk_counts, "shard").groupBy(
        "shard", F.pmod(F.xxhash64("doc_id"), "pieces").alias("piece")
    )
    return chunks.agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))


def read_token_shards(
    spark: SparkSession, shard_dir: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read tokenized documents as ``doc_id``, ``start``, ``n_tokens`` and ``token_bytes``.

    ``token_bytes`` holds the token IDs as little-endian unsigned 32-bit integers, and ``start`` is the
    document's global token offset. If ``requested_ids`` is given, only the frames for its doc_ids are read;
    null, duplicate and unknown IDs are ignored. A corrupt frame raises ``CorruptShardError``.
    """
    uri = files.to_qualified_uri(spark, shard_dir)
    manifest = read_manifest(spark, shard_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for filename, token_offset, doc_ids in zip(
                batch["file"].to_pylist(), batch["start"].to_pylist(), batch["ids"]
            ):
                yield from _read_shard(
                    uri,
                    filename,
                    token_offset,
                    doc_ids.values.to_numpy() if doc_ids.is_valid else None,
                )

    range_starts = sorted(manifest.select("first_id").toArrow()["first_id"].to_pylist())
    if requested_ids is None:
        requests = manifest.withColumn("ids", F.lit(None).cast("array<bigint>"))
        partition_id = F.col("shard")
    else:
        requests = manifest.join(
            _build_shard_requests(requested_ids, range_starts), "shard"
        )
        partition_id = F.col("shard") + F.col("piece")
    return requests.repartitionById(
        max(len(range_starts), 1), partition_id.cast("int")
    ).mapInArrow(read_partition, _DOCUMENT_SCHEMA)
