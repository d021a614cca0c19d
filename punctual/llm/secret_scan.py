"""Detect credentials in text.

An Aho-Corasick automaton finds the keywords of all rules in one pass. A rule's regex is evaluated only at its
keyword hits, anchored at each hit. For formats that embed a checksum, a match is reported only if it validates.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from punctual.kernels import cache_per_worker
from punctual.llm.batches import map_rows

# Byte translation tables that normalize text before the keyword search. The first makes it case-insensitive.
# The second maps each hex digit to "#", so that formats without a prefix can also have a keyword.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_MASK_TABLE = bytes(
    ord("#") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256)
)

# Standard encoding alphabets and the Bech32 checksum generator (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    Every match that passes ``accepts`` must start with one of ``keywords`` after translation by ``view``.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    accepts: Callable[[re.Match], bool]
    view: bytes = LOWERCASE_TABLE


def _number(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _number(match["checksum"], _BASE62)


def _has_base58_checksum(match: re.Match) -> bool:
    value = _number(match[0], _BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _has_bech32_checksum(match: re.Match) -> bool:
    prefix, _, digits = match[0].lower().rpartition("1")
    codes, residue = prefix.encode(), 1
    for value in [
        *(code >> 5 for code in codes),
        0,
        *(code & 31 for code in codes),
        *map(_BECH32.index, digits),
    ]:
        overflow = residue >> 25
        residue = (residue & 0x1FFFFFF) << 5 | value
        for bit, term in enumerate(_BECH32_GENERATOR):
            residue ^= term * (overflow >> bit & 1)
    return residue == 1


def _has_luhn_digit(match: re.Match) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(match[0]))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


SHAPE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    Rule(
        "hex",
        ("#" * 16,),
        r"[0-9a-f]+",
        lambda match: len(match[0]) >= 16,
        HEX_MASK_TABLE,
    ),
)

CHECKSUM_RULES = (
    Rule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b",
        _has_crc32,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE58}]{{107}}\b",
        _has_base58_checksum,
    ),
    Rule(
        "age_key",
        ("age-secret-key-1",),
        rf"\bAGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}\b",
        _has_bech32_checksum,
    ),
    Rule(
        "card",
        ("#" * 15,),
        r"\b(?:3[47][0-9]{13}|[2456][0-9]{15})\b",
        _has_luhn_digit,
        HEX_MASK_TABLE,
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES


class Scanner:
    """Secret scanner that compiles its rules into one automaton per translation table."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (len(keyword), rule_idx)]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, sorted by start offset and then by rule order."""
        ascii_bytes = text.encode("ascii", "replace")
        hits = sorted(
            (end_idx + 1 - length, rule_idx)
            for table, automaton in self._automata.items()
            for end_idx, keywords in automaton.iter(
                ascii_bytes.translate(table).decode("ascii")
            )
            for length, rule_idx in keywords
        )
        secrets = []
        last_match_end = [0] * len(self._rules)
        for start, rule_idx in hits:
            if start >= last_match_end[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                last_match_end[rule_idx] = match.end()
                if self._rules[rule_idx].accepts(match):
                    secrets.append((self._rules[rule_idx].kind, start, match.end()))
        return secrets


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each row's full text and return ``passthrough_cols`` plus a ``secrets`` column, without a shuffle.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Matches of one kind
    are leftmost and never overlap, even with a match that failed validation; different kinds may overlap.
    Null or empty text has no secrets. Rows are processed independently, so duplicate rows are preserved.
    """
    get_scanner = cache_per_worker(docs.sparkSession, lambda: Scanner(rules))

    def scan_batch(texts: pa.Array) -> list[list]:
        return [[get_scanner().scan(text or "") for text in texts.to_pylist()]]

    return map_rows(
        docs.select(*passthrough_cols, "text"),
        ["text"],
        scan_batch,
        f"secrets {_SECRETS_SCHEMA}",
    )
