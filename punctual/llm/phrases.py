"""Vectorized kernels for phrases: word n-grams that do not cross punctuation or line breaks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punctual.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    flatten_bytes,
    lengths_to_offsets,
    mix64,
    find_true_runs,
)

# Phrase delimiters end a text segment; spaces and tabs only end a word.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"

_IN_WORD, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if byte in _PHRASE_DELIMITERS else _BLANK if byte in _BLANKS else _IN_WORD
    for byte in range(256)
)


class Phrases(NamedTuple):
    """ASCII-lowercased words of a text batch. ``continues`` marks words in the same segment as the previous word."""

    words: Words
    in_word: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Phrases:
        """Tokenize full texts, treating null as empty."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        starts, ends = find_true_runs(in_word := byte_classes == _IN_WORD, offsets)
        continues = np.ones(len(starts) + 1, bool)
        continues[
            np.searchsorted(
                starts,
                np.concatenate([offsets, np.flatnonzero(byte_classes == _BREAK)]),
            )
        ] = False
        return cls(
            Words(data, starts, ends, np.searchsorted(starts, offsets)),
            in_word,
            continues,
        )

    def by_length(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start word indices, 64-bit hashes) for phrases of each length from 1 to ``max_words``."""
        word_hashes = self.words.hashes()
        start_indices = np.arange(len(word_hashes))
        hashes = mix64(word_hashes)
        yield 1, start_indices, hashes
        for prefix_length in range(1, max_words):
            extendable = np.flatnonzero(self.continues[start_indices + prefix_length])
            start_indices = start_indices[extendable]
            hashes = mix64(
                hashes[extendable] * GOLDEN_RATIO_64
                + word_hashes[start_indices + prefix_length]
            )
            yield prefix_length + 1, start_indices, hashes

    def piece_hashes(self, max_words: int) -> np.ndarray:
        """Return the phrase hash of each segment, assuming segments have at most ``max_words`` words."""
        longest_hashes = np.zeros(len(self.words.starts), np.uint64)
        for _, start_indices, hashes in self.by_length(max_words):
            longest_hashes[start_indices] = hashes
        return longest_hashes[~self.continues[:-1]]

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = lengths_to_offsets(self.words.ends - self.words.starts).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.words.data[self.in_word]),
        ]
        return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def build_phrases(words: pa.Array, start_indices: np.ndarray, length: int) -> pa.Array:
    """Build a space-separated phrase of ``length`` words from each start index."""
    return pc.binary_join_element_wise(
        *(words.take(start_indices + offset) for offset in range(length)), " "
    )
