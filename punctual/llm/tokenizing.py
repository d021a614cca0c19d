"""Encoders backed by ``tokenizers`` vocabulary files."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from punctual.kernels import cache_per_worker
from punctual.llm.arrays import (
    HashTable,
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from punctual.llm.corpus import read_tokenizer_file

CACHED_WORDS = 2_000_000

# Uncached words are batched into texts delimited by this rare word, which makes encoding three times as fast.
_SEPARATOR = "\x01"
_WORDS_PER_TEXT = 200


class Encoder(Protocol):
    """Interface for encoding text as token IDs."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without truncation. Nulls produce empty lists."""


class TextEncoder:
    """Encoder that passes each text directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without truncating or adding special tokens. Nulls produce empty lists."""
        encode = self._tokenizer.encode_batch_fast
        token_ids = [
            encode([text or ""], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))


class WordEncoder:
    """Encoder that caches token IDs per word and only tokenizes cache misses.

    The output matches the tokenizer's, provided it splits on whitespace and discards it. The cache is keyed
    by a 64-bit word hash and is cleared when it reaches about ``capacity`` words.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = CACHED_WORDS) -> None:
        self._whole = TextEncoder(tokenizer)
        self._capacity = capacity
        self._divider_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        self._clear(capacity)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without truncation. Nulls produce empty lists."""
        words = Words.of(texts)
        hashes = words.hashes()
        if (
            self._count + len(hashes) >= len(self._offsets)
            or self._offsets[self._count] > 8 * self._capacity
        ):
            self._clear(max(self._capacity, len(hashes)))
        entries = self._entries.get(hashes)
        cache_misses = np.flatnonzero(entries == HashTable.MISSING)
        new_hashes, first_indices, inverse_indices = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        entries[cache_misses] = self._count + inverse_indices
        data = words.data.tobytes()
        new_word_indices = cache_misses[first_indices]
        spans = zip(
            words.starts[new_word_indices].tolist(),
            words.ends[new_word_indices].tolist(),
        )
        self._remember(
            new_hashes, *self._ask([data[start:end] for start, end in spans])
        )

        starts = self._offsets[entries]
        token_counts = self._offsets[entries + 1] - starts
        return to_list_array(
            self._ids[concat_ranges(starts, token_counts)],
            lengths_to_offsets(token_counts)[words.offsets],
        )

    def _clear(self, capacity: int) -> None:
        self._entries, self._count = HashTable(capacity), 0
        self._offsets, self._ids = np.zeros(capacity + 1, np.int64), np.zeros(
            0, np.int32
        )

    def _ask(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``words`` and return the flattened token IDs and the token count per word."""
        separator = f" {_SEPARATOR} ".encode()
        batch_starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = [
            separator.join(words[start : start + _WORDS_PER_TEXT]) + separator
            for start in batch_starts
        ]
        token_ids = (
            self._whole.encode(pa.array(texts, pa.string())).flatten().to_numpy()
        )
        separator_indices = np.flatnonzero(np.isin(token_ids, self._divider_ids))
        if len(self._divider_ids) == 1 and len(separator_indices) == len(words):
            return (
                np.delete(token_ids, separator_indices),
                np.diff(separator_indices, prepend=-1) - 1,
            )
        encoded_words = self._whole.encode(pa.array(words, pa.string()))
        return (
            encoded_words.flatten().to_numpy(),
            encoded_words.value_lengths().to_numpy(),
        )

    def _remember(
        self, hashes: np.ndarray, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        first_entry = self._count
        token_offset = self._offsets[self._count]
        self._count += len(hashes)
        self._entries.insert(
            hashes, np.arange(first_entry, self._count, dtype=np.int32)
        )
        self._offsets[first_entry : self._count + 1] = (
            token_offset + lengths_to_offsets(token_counts)
        )
        if token_offset + len(token_ids) > len(self._ids):
            self._ids = np.pad(self._ids, (0, len(token_ids) + token_offset // 2))
        self._ids[token_offset : token_offset + len(token_ids)] = token_ids


def load_tokenizer(
    spark: SparkSession,
    name: str,
    tokenizer_dir: str | None = None,
    by_word: bool = False,
) -> Callable[[], Encoder]:
    """Read a ``tokenizers`` JSON file once and return a getter for its encoder, cached per worker.

    Truncation and padding are disabled, and special-token strings in the input are treated as plain text.
    Set ``by_word`` only if the tokenizer discards whitespace and its tokens never span whitespace.
    """
    tokenizer_json = read_tokenizer_file(spark, name, tokenizer_dir)

    def build_encoder() -> Encoder:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return WordEncoder(tokenizer) if by_word else TextEncoder(tokenizer)

    return cache_per_worker(spark, build_encoder)
