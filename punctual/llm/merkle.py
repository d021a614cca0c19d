"""Merkle tree document fingerprints: equal roots mean equal texts, and differing subtrees locate edits.

The tree has four levels: root, sections, paragraphs (lines) and sentences, so an edit can be located even in
a single-paragraph text. A section ends at a blank line or after a paragraph whose hash marks a boundary, and
very long sentences are also split by hash. With this content-defined chunking, an insertion leaves later
sections unchanged.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from functools import cache
from hashlib import blake2s
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.arrays import mix64
from punctual.llm.batches import map_rows

_DIGEST_BYTES = 16
_LEVELS = 4
_MEAN_SECTION_PARAGRAPHS = 4
_LONG_SENTENCE_LENGTH = 512
_MEAN_CLAUSE_LENGTH = 128

# Sentence-ending punctuation in the Latin, Arabic, Devanagari, Chinese and Japanese scripts.
_SENTENCE_TERMINATORS = ".!?؟।。！？"

# Matches a sentence with its terminators, trailing whitespace and newline. Matches cover the text without gaps.
_SENTENCE_PATTERN = re.compile(
    rf"(?s:(?=.))[^{_SENTENCE_TERMINATORS}\n]*[{_SENTENCE_TERMINATORS}]*[ \t\r]*\n?"
)

_FINGERPRINT_SCHEMA = "struct<root: string, tree: binary>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_COMPARISON_SCHEMA = f"struct<equal: boolean, likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>"

Span = tuple[int, int]


class Level(NamedTuple):
    """The nodes at one tree depth. Node ``i`` covers the code points from ``bounds[i]`` to ``bounds[i + 1]``."""

    digests: Sequence[bytes]
    bounds: Sequence[int]

    def parents(self, tag: bytes, split_indices: Sequence[int]) -> Level:
        """Build the parent level by splitting the nodes at ``split_indices`` and hashing each group."""
        boundaries = sorted({0, *split_indices, len(self.digests)})
        digests = [
            _digest(tag + b"".join(self.digests[start:end]))
            for start, end in pairwise(boundaries)
        ]
        return Level(digests, [self.bounds[i] for i in boundaries])

    def within(self, spans: Sequence[Span]) -> list[int]:
        """Return the indices of the nodes inside the given parent spans."""
        bounds = self.bounds
        return [
            node
            for start, end in spans
            for node in range(bisect_left(bounds, start), bisect_left(bounds, end))
        ]

    def unmatched(
        self, nodes: Sequence[int], digest_counts: Counter[bytes]
    ) -> list[Span]:
        """Return the spans of nodes with no match in ``digest_counts``, decrementing the count for each match."""
        unmatched_spans = []
        for node in nodes:
            if digest_counts.get(digest := self.digests[node]):
                digest_counts[digest] -= 1
            else:
                unmatched_spans.append((self.bounds[node], self.bounds[node + 1]))
        return unmatched_spans


class Comparison(NamedTuple):
    """The diff between an old and a new text. Spans are code point offsets with exclusive ends.

    ``likeness`` is the fraction of both texts covered by shared sentences. ``removed`` spans refer to the
    old text and ``added`` spans to the new one. Text that only moved appears in neither.
    """

    equal: bool
    likeness: float
    removed: list[Span]
    added: list[Span]


class MerkleTree(NamedTuple):
    """The Merkle tree of a text, stored as levels from the root down to the sentences."""

    levels: Sequence[Level]

    @classmethod
    def of(cls, text: str) -> MerkleTree:
        """Build the tree from the full text."""
        chunks = _SENTENCE_PATTERN.findall(text)
        if max(map(len, chunks), default=0) > _LONG_SENTENCE_LENGTH:
            chunks = [clause for chunk in chunks for clause in _split_clauses(chunk)]
        sentences = Level(
            [_digest(b"s" + chunk.encode()) for chunk in chunks],
            [0, *accumulate(map(len, chunks))],
        )
        paragraphs = sentences.parents(
            b"p", [i for i, chunk in enumerate(chunks, 1) if chunk[-1] == "\n"]
        )
        section_ends = [
            i
            for i, (digest, (start, end)) in enumerate(
                zip(paragraphs.digests, pairwise(paragraphs.bounds)), 1
            )
            if digest[0] % _MEAN_SECTION_PARAGRAPHS == 0 or text[start:end].isspace()
        ]
        sections = paragraphs.parents(b"c", section_ends)
        root = Level([_digest(b"r" + b"".join(sections.digests))], [0, len(text)])
        return cls([root, sections, paragraphs, sentences])

    @classmethod
    def from_bytes(cls, data: bytes) -> MerkleTree:
        """Deserialize a tree written by ``to_bytes``."""
        levels, offset = [], 4 * _LEVELS
        for count in struct.unpack_from(f"<{_LEVELS}I", data):
            bounds_offset = offset + count * _DIGEST_BYTES
            digests = [
                data[start : start + _DIGEST_BYTES]
                for start in range(offset, bounds_offset, _DIGEST_BYTES)
            ]
            levels.append(
                Level(
                    digests, struct.unpack_from(f"<{count + 1}I", data, bounds_offset)
                )
            )
            offset = bounds_offset + 4 * (count + 1)
        return cls(levels)

    def to_bytes(self) -> bytes:
        """Serialize the node count of each level, followed by each level's digests and bounds."""
        parts = [
            struct.pack(f"<{_LEVELS}I", *(len(level.digests) for level in self.levels))
        ]
        for digests, bounds in self.levels:
            parts += [*digests, struct.pack(f"<{len(bounds)}I", *bounds)]
        return b"".join(parts)

    @property
    def root(self) -> str:
        """The root digest as a hex string."""
        return self.levels[0].digests[0].hex()

    @property
    def length(self) -> int:
        """The text length in code points."""
        return self.levels[0].bounds[-1]

    def compare(self, other: MerkleTree) -> Comparison:
        """Diff this tree against the newer tree ``other``, descending only into unmatched subtrees."""
        removed, added = [(0, self.length)], [(0, other.length)]
        for old, new in zip(self.levels, other.levels):
            old_nodes, new_nodes = old.within(removed), new.within(added)
            removed = old.unmatched(
                old_nodes, Counter([new.digests[node] for node in new_nodes])
            )
            added = new.unmatched(
                new_nodes, Counter([old.digests[node] for node in old_nodes])
            )
        removed, added = _merge_adjacent_spans(removed), _merge_adjacent_spans(added)
        diff_size = sum(end - start for start, end in removed + added)
        return Comparison(
            self.root == other.root,
            1 - diff_size / max(self.length + other.length, 1),
            removed,
            added,
        )


def _split_clauses(sentence: str) -> list[str]:
    """Split a very long sentence at boundaries chosen by hashing a sliding window of six code points."""
    if len(sentence) <= _LONG_SENTENCE_LENGTH:
        return [sentence]
    code_points = np.frombuffer(sentence[:-1].encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    trigram_hashes = mix64(
        code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    )
    boundaries = (
        np.flatnonzero(
            (3 * trigram_hashes[:-3] + trigram_hashes[3:]) % _MEAN_CLAUSE_LENGTH == 1
        )
        + 6
    )
    return [
        sentence[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(sentence)])
    ]


def _digest(content: bytes) -> bytes:
    return blake2s(content).digest()[:_DIGEST_BYTES]


def _merge_adjacent_spans(spans: Sequence[Span]) -> list[Span]:
    starts = {start for start, _ in spans}
    ends = {end for _, end in spans}
    return list(zip(sorted(starts - ends), sorted(ends - starts)))


def fingerprint_texts(
    df: DataFrame,
    text_cols: Sequence[str] = ("text",),
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` and a ``<name>_fingerprint`` (``root``, serialized ``tree``) per text column.

    Null is treated as empty text, and long texts are not truncated. Rows are processed independently, so
    duplicates are preserved. Each distinct text is hashed once per batch.
    """

    def fingerprint_batch(*columns: pa.Array) -> list[list[tuple[str, bytes]]]:
        @cache
        def fingerprint(text: str) -> tuple[str, bytes]:
            tree = MerkleTree.of(text)
            return tree.root, tree.to_bytes()

        return [
            [fingerprint(text or "") for text in column.to_pylist()]
            for column in columns
        ]

    schema = ", ".join(
        f"`{name}_fingerprint` {_FINGERPRINT_SCHEMA}" for name in text_cols
    )
    return map_rows(
        df.select(*passthrough_cols, *text_cols), text_cols, fingerprint_batch, schema
    )


def compare_trees(df: DataFrame, base_col: str, other_cols: Sequence[str]) -> DataFrame:
    """Replace each serialized tree in ``other_cols`` with its ``Comparison`` to ``base_col``, which is dropped.

    The original text is not required. A null tree is treated as empty text.
    """

    def compare_batch(*columns: pa.Array) -> list[Sequence[Comparison]]:
        empty_tree, results = MerkleTree.of(""), []
        for row in zip(*(column.to_pylist() for column in columns)):
            base_tree, *other_trees = (
                MerkleTree.from_bytes(data) if data else empty_tree for data in row
            )
            results.append([base_tree.compare(tree) for tree in other_trees])
        return list(zip(*results))

    return map_rows(
        df,
        [base_col, *other_cols],
        compare_batch,
        ", ".join(f"`{name}` {_COMPARISON_SCHEMA}" for name in other_cols),
    )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``.

    Returns ``passthrough_cols``, the ``fingerprint`` of ``text`` and, for each other column, ``<name>_fingerprint``,
    the similarity ``near_<name>`` and ``<name>_differs_at``, the offset of the first span removed from ``text``.
    Nulls, long texts and duplicate rows are handled as in ``fingerprint_texts``.
    """
    text_cols = ["text", *other_cols]
    trees = {name: F.col(f"{name}_fingerprint").tree for name in text_cols}
    roots = {
        f"{name}_fingerprint": F.col(f"{name}_fingerprint").root for name in text_cols
    }
    return compare_trees(
        fingerprint_texts(df, text_cols, passthrough_cols).withColumns(trees | roots),
        "text",
        other_cols,
    ).select(
        *passthrough_cols,
        F.col("text_fingerprint").alias("fingerprint"),
        *[f"{name}_fingerprint" for name in other_cols],
        *[F.col(name).likeness.alias(f"near_{name}") for name in other_cols],
        *[
            F.get(F.col(name).removed, 0).start.alias(f"{name}_differs_at")
            for name in other_cols
        ],
    )
