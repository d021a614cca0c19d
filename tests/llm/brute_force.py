"""Brute-force reference implementations of the operators, for lists of (doc_id, text)."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

Docs = list[tuple[int | None, str | None]]

_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def read_vocabulary_file(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@cache
def tiktoken_encoding(name: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, read_vocabulary_file(name).splitlines())
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(read_vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = library_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def remove_duplicate_spans(docs: Docs, width: int) -> list[tuple]:
    """Return (doc_id, n_bytes, removed spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, masked in zip(text, duplicate_mask) if not masked),
            )
        )
    return results


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def find_near_duplicates(
    docs: Docs, shingle_size: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) for each row, comparing every pair that shares a shingle."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    edges = []
    for row, (_, text) in enumerate(docs):
        words = words_of(text)
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for other, overlap in Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        ).items():
            if 100 * overlap >= min_jaccard_pct * (
                len(shingles) + len(shingle_sets[other]) - overlap
            ):
                edges.append((row, other))
        shingle_sets.append(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(row)
    roots = find_connected_components(len(docs), edges)
    ids_by_root = defaultdict(list)
    for root, (doc_id, _) in zip(roots, docs):
        ids_by_root[root] += [] if doc_id is None else [doc_id]
    component_ids = {
        root: min(members, default=None) for root, members in ids_by_root.items()
    }
    return [
        (doc_id, len(shingles), component_ids[root], doc_id == component_ids[root])
        for (doc_id, _), shingles, root in zip(docs, shingle_sets, roots)
    ]


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    """Count each (lang, n-gram) in rows of (lang, text). The empty n-gram is counted once per word."""
    counts = Counter()
    for lang, text in rows:
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            spans = [
                (i, i + length)
                for i in range(len(words))
                for length in range(max_words + 1)
            ]
            counts.update(
                ("und" if lang is None else lang, tuple(words[start:end]))
                for start, end in spans
                if end <= len(words)
            )
    return counts


def collocations(
    rows: list[tuple], max_words: int = 3, min_count: int = 10, top: int = 2000
) -> list[tuple]:
    counts = count_ngrams(rows, max_words)
    phrases_by_lang = defaultdict(list)
    candidates = {
        (lang, words): count
        for (lang, words), count in counts.items()
        if len(words) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[i : i + length])
        for (lang, words), count in candidates.items()
        for length in range(2, len(words))
        for i in range(len(words) - length + 1)
        if 2 * count >= counts[lang, words[i : i + length]]
    }
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        scores = [
            10**6 * count * count // (left * right) for left, right in split_counts
        ]
        phrases_by_lang[lang].append(
            (
                " ".join(words),
                count,
                *split_counts[scores.index(min(scores))],
                counts[lang, ()],
                min(scores),
            )
        )
    return [
        (lang, rank, *row)
        for lang, phrases in phrases_by_lang.items()
        for rank, row in enumerate(
            sorted(phrases, key=lambda row: (-row[-1], -row[1], row[0].encode()))[:top],
            1,
        )
    ]


def hard_negatives(rows: list[tuple], anchor_interval: int) -> list[tuple]:
    """Mine hard-negative triples from rows of (vec_id, embedding, label) by scoring every pair."""
    valid_rows = {
        vec_id: ([math.floor(256 * value) for value in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    triples = []
    for anchor, (anchor_vector, anchor_label) in valid_rows.items():
        if anchor % anchor_interval == 0:
            scores = {
                row: sum(map(math.prod, zip(anchor_vector, vector)))
                for row, (vector, _) in valid_rows.items()
            }
            ranked = sorted(
                valid_rows.keys() - {anchor}, key=lambda row: (-scores[row], row)
            )
            for positive in [
                row for row in ranked if valid_rows[row][1] == anchor_label
            ][:5]:
                candidates = [
                    row
                    for row in ranked
                    if 50 * scores[positive]
                    <= 100 * scores[row]
                    <= 95 * scores[positive]
                ]
                negatives = [
                    row for row in candidates if valid_rows[row][1] != anchor_label
                ][:3]
                triples += [
                    (anchor, positive, rank, row, scores[positive], scores[row])
                    for rank, row in enumerate(negatives, 1)
                ]
    return triples


def count_byte_contexts(texts: list[str], order: int) -> dict[bytes, Counter]:
    context_counts = defaultdict(Counter)
    for data in (b"\xff" * order + text.encode() for text in texts):
        for i in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[i - length : i]][data[i]] += 1
    return dict(context_counts)


def compute_ppm_bits(
    context_counts: dict[bytes, Counter], text: str, order: int
) -> float:
    """Return a text's code length in bits under PPM method C with exclusion, summed over each byte and escape."""
    data, bits = b"\xff" * order + text.encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for byte_counts in filter(
            None,
            (
                context_counts.get(data[i - length : i])
                for length in range(order, -1, -1)
            ),
        ):
            total = len(byte_counts) + sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            )
            bits += math.log2(total / byte_counts.get(data[i], len(byte_counts)))
            if data[i] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def find_exact_duplicates(docs: Docs) -> list[tuple]:
    """Return (doc_id, keep_id, group_size, kept, digest) for each row."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(text).hexdigest())
        for text, ids in groups.items()
        for keep_id in [max(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]


def without_boilerplate(rows: list[tuple], min_sites: int) -> list[tuple]:
    """Return (doc_id, cleaned text, number of lines removed) for each row of (doc_id, text, source)."""
    sites_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in filter(
            None, (line.strip(" \t\r") for line in (text or "").split("\n"))
        ):
            sites_by_line[line].add(source)
    results = []
    for doc_id, text, _ in rows:
        content_lines = [
            line
            for line in (text or "").split("\n")
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(content_lines),
                (text or "").count("\n") + 1 - len(content_lines),
            )
        )
    return results


def compute_mix_targets(
    rows: list[tuple], scale: float = 1.5, max_epochs: int = 2
) -> dict:
    """Return each source's target word count by iterative water-filling with the repeating weights 3, 1, 2."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, [3, 1, 2] * len(sources)))
    targets = dict.fromkeys(sources, 0.0)
    excess = scale * sizes.total()
    while excess > 0 and weights:
        words_per_weight = excess / sum(weights.values())
        excess = 0
        for source in list(weights):
            targets[source] += words_per_weight * weights[source]
            if targets[source] > (cap := max_epochs * sizes[source]):
                excess, targets[source] = excess + targets[source] - cap, cap
                del weights[source]
    return targets


def _get_word_shape(word: bytes, before: bytes | None) -> tuple:
    char_classes = re.sub(
        b"[0-9]", b"0", re.sub(b"[A-Z]", b"A", re.sub(b"[a-z\x80-\xff]", b"a", word))
    )
    return word == before, char_classes[0], char_classes[-2:][0], char_classes[-1]


def compute_importance_weights(
    docs: Docs, target_ids: set[int], passage_words: int = 128
) -> list[float]:
    """Return each row's log importance weight from unhashed n-grams, so there are no hash collisions."""
    doc_ngrams = []
    for _, text in docs:
        words = (text or "").encode().split()
        shapes = list(map(_get_word_shape, words, [None, *words]))
        # The first word has no predecessor, so its bigram falls back to the unigram.
        doc_ngrams.append(
            [*words, *words[:1], *zip(words, words[1:]), *zip([None, *shapes], shapes)]
        )
    raw_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    target_counts = Counter(
        ngram
        for (doc_id, _), ngrams in zip(docs, doc_ngrams)
        if doc_id in target_ids
        for ngram in ngrams
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratio_sums = [
        sum(
            math.log(
                (target_counts[ngram] + 10) / (raw_counts[ngram] * target_fraction + 10)
            )
            for ngram in ngrams
        )
        for ngrams in doc_ngrams
    ]
    return [
        total * passage_words / max(len(ngrams) / 3, passage_words)
        for total, ngrams in zip(log_ratio_sums, doc_ngrams)
    ]


def likeness(text_a: str, text_b: str) -> float:
    """Return the length-weighted Dice similarity of two texts' sentences. Assumes short sentences."""
    sentence_counts = [
        Counter(re.findall(r"[^.!?\n]*[.!?]*[ \t\r]*\n?", text))
        for text in (text_a, text_b)
    ]
    shared_chars = sum(map(len, (sentence_counts[0] & sentence_counts[1]).elements()))
    return 2 * shared_chars / (len(text_a) + len(text_b)) if text_a or text_b else 1.0
