"""Per-byte code lengths under prediction by partial matching (Cleary and Witten 1984; method C of Moffat 1990).

In a context seen t times with d distinct next bytes, a byte seen c times has probability c / (t + d).
With the remaining probability d / (t + d), the model escapes to the context one byte shorter, where those d bytes
are excluded. The empty context falls back to a uniform distribution. The counts are static, so the escape cost,
including the exclusion correction, is precomputed once per context.

An n-gram of up to seven bytes is packed into an integer: a leading 1, then its bytes in big-endian order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punctual.llm.arrays import HashTable, flatten_bytes

MAX_ORDER = 6

_ALPHABET_SIZE = 256
_WINDOW = 1 << 21

# Pads the start of each text. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF


def _suffixes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Return the last ``length`` bytes of each n-gram."""
    sentinel_bit = np.uint64(1) << np.uint64(8) * np.asarray(length, np.uint64)
    return ngrams & (sentinel_bit - np.uint64(1)) | sentinel_bit


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each n-gram. The n-grams must be non-empty."""
    return _suffixes(
        ngrams, sum(ngrams >> 8 * length > 0 for length in range(2, MAX_ORDER + 2))
    )


def iter_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (n-grams, text offsets) per window. Each n-gram is a byte with its ``order`` preceding bytes."""
    padding = bytes([_START_BYTE]) * order
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            padding, texts.cast(pa.binary()).fill_null(b""), b""
        )
    )
    for start in range(order, len(data), _WINDOW):
        end = min(start + _WINDOW, len(data))
        ngrams = np.ones(end - start, np.uint64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : end - lag]
        text_positions = np.flatnonzero(data[start:end] != _START_BYTE)
        yield ngrams[text_positions], np.searchsorted(text_positions, offsets - start)


class ContextTree:
    """PPM model for one language, built from n-gram counts. Every n-gram's suffixes must also be present."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        contexts, context_indices, distinct_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        self._order = order
        self._grams = _build_key_index(ngrams)
        self._contexts = _build_key_index(contexts)
        totals = np.bincount(context_indices, counts) + distinct_counts
        self._byte_bits = np.log2(totals[context_indices] / counts)

        # The empty context sorts first. Its parent is the uniform model, with a count of 1 for every byte.
        parent_totals = np.concatenate(
            [
                [_ALPHABET_SIZE],
                totals[self._contexts.get(_drop_first_byte(contexts[1:]))],
            ]
        )
        parent_counts = np.ones(len(ngrams))
        has_context = context_indices > 0
        parent_counts[has_context] = counts[
            self._grams.get(_drop_first_byte(ngrams[has_context]))
        ]
        non_excluded_prob = (
            1 - np.bincount(context_indices, parent_counts) / parent_totals
        )
        self._escape_bits = np.log2(totals / distinct_counts * non_excluded_prob)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram from ``iter_ngrams``."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self._order + 1, 0, -1):
            suffixes = _suffixes(ngrams[pending], length)
            ngram_indices = self._grams.get(suffixes)
            is_match = ngram_indices != HashTable.MISSING
            bits[pending[is_match]] += self._byte_bits[ngram_indices[is_match]]
            pending = pending[~is_match]
            context_indices = self._contexts.get(suffixes[~is_match] >> 8)
            is_escape = context_indices != HashTable.MISSING
            bits[pending[is_escape]] += self._escape_bits[context_indices[is_escape]]
        bits[pending] += np.log2(_ALPHABET_SIZE)
        return bits


def _build_key_index(keys: np.ndarray) -> HashTable:
    table = HashTable(len(keys))
    table.insert(keys, np.arange(len(keys), dtype=np.int32))
    return table
