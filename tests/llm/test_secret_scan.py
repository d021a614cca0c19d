"""Test that the secret scanner agrees with plain regexes and validates checksums. All credentials here are fake."""

import hashlib
import string
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punctual.llm.corpus import read_documents
from punctual.llm.jobs import secret_report
from punctual.llm.secret_scan import CHECKSUM_RULES, SHAPE_RULES, Scanner, find_secrets
from tests.llm.brute_force import find_secrets_by_pattern
from tests.llm.corpora import EDGE_CASE_DOCS, to_multiset

FRAGMENTS = [
    "token",
    "PassWord",
    "passwd",
    "SECRET",
    "api_key",
    "ApiKey",
    "toKen",
    "ſecret",
    "AKIA",
    "akia",
    "=",
    ":",
    "= ",
    '"',
    "'",
    " ",
    "\n",
    "0123abcd",
    "ef",
    "ABCD1234",
    "x/y.z",
    "é",
    "\U0001f600",
    "#",
]


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(length))
    )


def service_token():
    body = "MadeUp" * 5
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), base62, 6)}"


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    key_bytes = payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    base58 = [
        char
        for char in string.digits + string.ascii_uppercase + string.ascii_lowercase
        if char not in "0OIl"
    ]
    return encode_base_n(int.from_bytes(key_bytes, "big"), base58, 111)


CHECKSUMMED_SECRETS = {
    "service_token": service_token(),
    "wallet_key": wallet_key(),
    # Not a real key: the Bech32 encoding of 32 bytes of 0x42.
    "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    "card": "4111111111111111",
}


@settings(deadline=None, derandomize=True, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert Scanner(SHAPE_RULES).scan(text) == find_secrets_by_pattern(text)


def test_spans_use_code_point_offsets_and_may_overlap_across_kinds():
    text = "\U0001f600 Token: '0123456789abcdef' AKIA" + "A1" * 7
    assert Scanner().scan(text) == [
        ("assign", 2, 26),
        ("hex", 10, 26),
        ("access", 28, 46),
    ]


def test_rejected_match_still_consumes_input():
    assert Scanner().scan("token=secret:GHIJKLMNOPQRS") == []


@pytest.mark.parametrize("kind", CHECKSUMMED_SECRETS)
def test_match_requires_valid_checksum(kind):
    secret = CHECKSUMMED_SECRETS[kind]
    scanner = Scanner(CHECKSUM_RULES)
    assert scanner.scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert scanner.scan(f"é {secret[:-9]}7{secret[-8:]}.") == []


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert to_multiset(find_secrets(odd_docs)) == Counter(
        (doc_id, tuple(find_secrets_by_pattern(text)))
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert not to_multiset(find_secrets(no_docs))


def test_secret_report_job_matches_reference(spark, small_dir):
    docs = sorted(read_documents(spark, small_dir).select("doc_id", "text").collect())
    report_rows = sorted(secret_report(spark, small_dir).collect())
    assert any(row.n_assign for row in report_rows)
    for row, (doc_id, text) in zip(report_rows, docs, strict=True):
        matches = find_secrets_by_pattern(text)
        expected_spans = [":".join(map(str, secret)) for secret in matches]
        counts = Counter(kind for kind, _, _ in matches)
        digest = hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert row[:5] == (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
        )
        assert set(expected_spans) <= set(row.spans.split(","))
