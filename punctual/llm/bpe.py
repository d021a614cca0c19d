"""Byte-level BPE encoding and decoding with a given vocabulary of merge ranks.

Texts are pre-tokenized into pieces with a regex. The distinct pieces in a batch slice are bucketed by length
into padded matrices of token ids. Each iteration merges the leftmost lowest-ranked pair in every row, looks up
only the two pairs adjacent to the merge, and shrinks the matrix by one column and any finished rows.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from punctual.kernels import cache_per_worker
from punctual.llm.arrays import (
    HashTable,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from punctual.llm.batches import map_rows
from punctual.llm.corpus import read_tokenizer_file

# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, which tiktoken does not classify as letters or numbers.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHAR_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
    )
    + "]"
)

_MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, *(1 << bits for bits in range(5, 14)))
_NO_RANK = HashTable.MISSING

# Larger than the default because each distinct piece is encoded only once per slice.
_SLICE_BYTES = 3 << 20


class ByteBpe:
    """Byte-level BPE tokenizer. Each token's id is its merge rank, and every single byte must be a token."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups.")
        self._padding = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._padding)],
            pa.large_binary(),
        )

        splits = (
            (ranks.get(token[:pos]), ranks.get(token[pos:]), rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
        )
        left, right, merged = (
            np.array([pair for pair in splits if None not in pair], np.int32)
            .reshape(-1, 3)
            .T
        )
        self._pairs = HashTable(2 * len(merged))
        self._pairs.insert(self._pair_keys(left, right), merged)

    @classmethod
    def parse(cls, contents: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Parse the contents of a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
        lines = (line.split() for line in contents.splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without special tokens. Nulls are treated as empty."""
        texts = texts.fill_null("")
        pieces = list(
            map(
                self._split,
                texts.to_pylist(),
                pc.match_substring_regex(texts, _NEWER_CHAR_CLASS).to_pylist(),
            )
        )
        dict_array = pa.array(
            list(chain.from_iterable(pieces)), pa.large_binary()
        ).dictionary_encode()
        ids, starts, counts = self._encode_pieces(dict_array.dictionary)
        indices = dict_array.indices.to_numpy()
        piece_offsets = lengths_to_offsets([len(text_pieces) for text_pieces in pieces])
        return to_list_array(
            ids[concat_ranges(starts[indices], counts[indices])],
            lengths_to_offsets(counts[indices])[piece_offsets],
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes. A null list gives empty bytes; a null or unknown id gives null."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        id_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        unknown = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        validity_bitmap = np.packbits(
            np.diff(np.searchsorted(unknown, id_offsets)) == 0, bitorder="little"
        )
        data, offsets = flatten_bytes(tokens)
        buffers = [
            pa.py_buffer(array)
            for array in (validity_bitmap, offsets[id_offsets], data)
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(token_ids), buffers)

    def _split(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self._pattern.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                regex.sub(_NEWER_CHAR_CLASS, "\ufffd", text)
            )
        ]

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << 32 | right.astype(np.uint64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get(self._pair_keys(left, right).ravel()).reshape(left.shape)

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat id array and each piece's start and token count. A piece's ids start at its byte offset."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pieces.to_pylist()], np.int32
        )
        in_vocab = piece_ranks != _NO_RANK
        ids[starts[in_vocab]], counts[in_vocab] = piece_ranks[in_vocab], 1

        buckets = np.where(counts > 1, np.searchsorted(_MATRIX_WIDTHS, counts), -1)
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(indices), width + 1), self._padding, np.int32)
            matrix[np.arange(width + 1) < counts[indices, None]] = ids[
                concat_ranges(starts[indices], counts[indices])
            ]
            matrix = self._merge_rows(matrix)
            token_mask = matrix != self._padding
            counts[indices] = token_mask.sum(axis=1)
            ids[concat_ranges(starts[indices], counts[indices])] = matrix[token_mask]
        for idx in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            merged = self._merge_long(pieces[idx].as_py())
            ids[starts[idx] : starts[idx] + len(merged)], counts[idx] = merged, len(
                merged
            )
        return ids, starts, counts

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all possible merges to each row. The last column is padding and acts as a sentinel for both ends."""
        result = np.full_like(ids, self._padding)
        rows = np.arange(len(ids))
        ranks = self._pair_ranks(ids, np.roll(ids, -1, axis=1))
        while len(rows):
            width = ids.shape[1]
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            active = merged != _NO_RANK
            result[rows[~active], :width] = ids[~active]

            keep_mask = (np.arange(width) != merge_pos[:, None] + 1) & active[:, None]
            rows, merge_pos, merged = rows[active], merge_pos[active], merged[active]
            ids, ranks = (
                matrix[keep_mask].reshape(len(rows), width - 1)
                for matrix in (ids, ranks)
            )
            row_idx = np.arange(len(rows))
            ids[row_idx, merge_pos] = merged
            ranks[row_idx, merge_pos] = self._pair_ranks(
                merged, ids[row_idx, merge_pos + 1]
            )
            ranks[row_idx, merge_pos - 1] = self._pair_ranks(
                ids[row_idx, merge_pos - 1], merged
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a long piece using a heap, avoiding the quadratic cost of ``_merge_rows``."""
        size = len(piece)
        end_of = list(range(1, size + 1))
        start_of = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (rank := self._ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_of[start] == middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, 0, start
                if start > 0:
                    push_candidate(start_of[start], start, end)
                if end < size:
                    push_candidate(start, end, end_of[end])
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(end_of) if end
        ]


def load_vocabulary(
    spark: SparkSession,
    name: str,
    folder: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> Callable[[], ByteBpe]:
    """Read a rank file once and return a getter for its tokenizer, cached per worker."""
    contents = read_tokenizer_file(spark, name, folder)
    return cache_per_worker(spark, lambda: ByteBpe.parse(contents, pattern))


def encode_documents(
    docs: DataFrame,
    get_tokenizer: Callable[[], ByteBpe],
    keep_cols: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation or a shuffle, returning ``keep_cols`` and ``token_ids``.

    With ``verify``, the ids are also decoded, and ``round_trip`` reports whether the result matches the text.
    Null or empty text yields an empty list. Rows are encoded independently, so duplicates are preserved.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = get_tokenizer().encode(texts)
        if not verify:
            return [ids]
        return [
            ids,
            pc.equal(
                get_tokenizer().decode(ids), texts.fill_null("").cast(pa.large_binary())
            ),
        ]

    schema = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )
    return map_rows(
        docs.select(*keep_cols, "text"), ["text"], encode, schema, _SLICE_BYTES
    )


def decode_documents(df: DataFrame, get_tokenizer: Callable[[], ByteBpe]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, overwriting any existing column of that name.

    A null list decodes to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    schema = "token_ids array<int>, decoded binary"
    return map_rows(
        df, ["token_ids"], lambda ids: [ids, get_tokenizer().decode(ids)], schema
    )
