"""Kernels for hashing, sketching and exactly comparing sets of word shingles.

Text is split on ASCII whitespace, and A to Z are lowercased. A text's shingle set contains its distinct n-grams
of ``shingle_size`` words. A shorter text has a single shingle of all its words, and a text with no words has none.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from punctual.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


class ShingleSets(NamedTuple):
    """The sorted 64-bit hashes of each text's distinct shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build the hashed shingle set of each full text."""
        words = Words.of(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        # Zero padding separates consecutive texts and completes the shingle of a short text.
        starts = lengths_to_offsets(word_counts + shingle_size)
        padded = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        combined = np.zeros(starts[-1], np.uint64)
        for shift in range(shingle_size):
            combined = (combined ^ combined >> 29) * GOLDEN_RATIO_64 + padded[
                shift : shift + len(combined)
            ]

        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        hashes = mix64(combined[concat_ranges(starts[:-1], shingle_counts)])
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][shingle_counts > 0]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def minhashes(self, num_perm: int, seed: int) -> np.ndarray:
        """Return one MinHash signature row per set, using ``num_perm`` permutations. Empty sets get all zeros."""
        elements = self.hashes.astype(np.uint32) | 1
        non_empty = np.flatnonzero(self.sizes)
        starts = self.offsets[non_empty]
        permuted = np.empty_like(elements)
        multipliers = (
            mix64(
                np.arange(1, num_perm + 1, dtype=np.uint64) + (seed % 2**32 << 32)
            ).astype(np.uint32)
            | 1
        )
        signatures = np.zeros((num_perm, len(self.sizes)), np.uint32)
        for row, multiplier in zip(signatures, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        return signatures.T

    def parities(self, n_words: int) -> np.ndarray:
        """Return a parity bitmap of ``n_words`` 64-bit words per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the symmetric difference
        of their sets (Sandes et al. 2020).
        """
        n_bits = 64 * n_words
        bit_idx = np.repeat(np.arange(len(self.sizes)) * n_bits, self.sizes) + (
            self.hashes % n_bits
        ).view(np.int64)
        bitmaps = np.zeros(len(self.sizes) * n_words, np.int64)
        np.bitwise_xor.at(bitmaps, bit_idx >> 6, 1 << (bit_idx & 63))
        return bitmaps.reshape(-1, n_words)


def _exact_shingles(text: str, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))


def compute_overlap_sizes(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> tuple[list[int], list[int]]:
    """Return the shingle intersection and union sizes of each text pair, comparing words rather than hashes."""
    intersection_sizes = []
    union_sizes = []
    previous_text = None
    left_shingles = set()
    for left_text, right_text in zip(left.to_pylist(), right.to_pylist()):
        if left_text != previous_text:
            previous_text = left_text
            left_shingles = _exact_shingles(left_text, shingle_size)
        right_shingles = _exact_shingles(right_text, shingle_size)
        intersection_sizes.append(len(left_shingles & right_shingles))
        union_sizes.append(
            len(left_shingles) + len(right_shingles) - intersection_sizes[-1]
        )
    return intersection_sizes, union_sizes
