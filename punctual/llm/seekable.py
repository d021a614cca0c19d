"""Read and write token shards in the Zstandard seekable format, which any zstd tool can also decompress in full.

File layout:

    one frame per document   token ids as little-endian unsigned integers, compressed independently
    one skippable frame      bytes per token id (1 byte), then each document id (8 bytes) in ascending order
    seek table               per frame: compressed size, uncompressed size and low 32 bits of the content's XXH64
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from punctual.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"

NULL_ID = -(2**63)


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or a frame fails checksum validation."""


class Frame(NamedTuple):
    """A compressed frame, with the size and checksum of its uncompressed content."""

    compressed: bytes
    size: int
    checksum: int

    @classmethod
    def of(cls, content: bytes, compressor: zstandard.ZstdCompressor) -> Frame:
        """Compress one document."""
        return cls(compressor.compress(content), len(content), _checksum(content))


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class ShardWriter:
    """Streams frames to a file, buffering only 20 bytes per document."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._directory = bytearray([id_bytes])
        self._entries = bytearray()
        self.n_documents = self.n_tokens = 0

    def add(self, doc_id: int | None, frame: Frame) -> None:
        """Append a document. Ids must be in non-decreasing order, nulls first."""
        self._directory += struct.pack("<q", NULL_ID if doc_id is None else doc_id)
        self._write(frame)
        self.n_documents += 1
        self.n_tokens += frame.size // self._id_bytes

    def finish(self) -> None:
        """Append the document ids and the seek table."""
        self._write(
            Frame(
                _pack_skippable_frame(_SKIPPABLE_MAGIC, self._directory),
                0,
                _checksum(b""),
            )
        )
        footer = struct.pack(
            _FOOTER_FORMAT, self.n_documents + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write(self, frame: Frame) -> None:
        self._stream.write(frame.compressed)
        self._entries += struct.pack(
            _ENTRY_FORMAT, len(frame.compressed), frame.size, frame.checksum
        )


class ShardReader:
    """Loads a shard's trailing metadata eagerly and reads frames on demand.

    ``doc_ids`` holds each frame's document id, and ``token_offsets`` the number of tokens before each frame.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER_FORMAT, self._last(footer_size)
        )
        if (descriptor, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptShardError("The file does not end in a seek table.")
        table = np.frombuffer(
            self._last(n_frames * struct.calcsize(_ENTRY_FORMAT) + footer_size),
            "<u4",
            3 * n_frames,
        )
        compressed_sizes, self._sizes, self._checksums = table.reshape(-1, 3).T
        self._offsets = lengths_to_offsets(compressed_sizes)

        directory = self._stored(n_frames - 1)[
            struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
        ]
        self._id_bytes = directory[0]
        self.doc_ids = np.frombuffer(directory[1:], "<i8")
        self.token_offsets = lengths_to_offsets(self._sizes[:-1] // self._id_bytes)

    def tokens(self, frame_idx: int) -> np.ndarray:
        """Decompress one frame, verify its checksum and return its token ids."""
        try:
            content = self._decompressor.decompress(self._stored(frame_idx))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"The frame of document {self.doc_ids[frame_idx]} cannot be unpacked."
            ) from error
        if (len(content), _checksum(content)) != (
            self._sizes[frame_idx],
            self._checksums[frame_idx],
        ):
            raise CorruptShardError(
                f"The frame of document {self.doc_ids[frame_idx]} fails its checksum."
            )
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _stored(self, frame_idx: int) -> bytes:
        start, end = self._offsets[frame_idx : frame_idx + 2].tolist()
        return self._file.read_at(end - start, start)

    def _last(self, n_bytes: int) -> bytes:
        if n_bytes > self._file.size():
            raise CorruptShardError("The file is shorter than its seek table.")
        return self._file.read_at(n_bytes, self._file.size() - n_bytes)
