"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import re
import string
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm import queries
from meterloom.llm.secret_rules import RULES, has_bech32_checksum
from meterloom.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_ROWS, documents

SCANNER = SecretScanner(RULES)
FRAGMENTS = [
    "token",
    "PASSWORD",
    "passwd",
    "Api_Key",
    "apikey",
    "secret",
    "AKIA",
    "=",
    ":",
    " ",
]
FRAGMENTS += [
    '"',
    "\n",
    "é",
    "🙂",
    "deadbeef",
    "DEADBEEF",
    "01234567",
    "4111",
    "1111",
    "-",
    "x",
]
FRAGMENTS += ["\N{LATIN SMALL LETTER LONG S}ecret", "to\N{KELVIN SIGN}en"]


def scan_without_prefilter(text):
    spans = [
        (rule.kind, *hit.span())
        for rule in RULES
        for hit in rule.pattern.finditer(text)
        if rule.accepts(hit)
    ]
    return sorted(spans, key=lambda span: span[1])


def registry_token(body):
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return (
        "npm_"
        + body
        + "".join(
            alphabet[zlib.crc32(body.encode()) // 62**power % 62]
            for power in range(5, -1, -1)
        )
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_prefilter_does_not_change_results(text):
    assert SCANNER.spans(text) == scan_without_prefilter(text)


@pytest.mark.parametrize(
    "text, spans",
    [
        ("🙂 Token = '0123456789abcdef'", [("assign", 2, 27), ("hex", 11, 27)]),
        ("secret=token: not-twelve", []),
        ("secret=token: swallowed-by-the-short-match", []),
        ("AKIA" + "X" * 13 + " AKIA" + "X" * 14, [("access", 18, 36)]),
        ("pay 4111 1111 1111 1111 not 4111 1111 1111 1112", [("card", 4, 23)]),
        (registry_token("Madeup" * 5), [("registry_token", 0, 40)]),
        (registry_token("Madeup" * 5).replace("M", "N", 1), []),
        (
            "-----BEGIN PRIVATE KEY-----\n"
            + "madeup" * 11
            + "\n-----END PRIVATE KEY-----",
            [("private_key", 0, 120)],
        ),
    ],
)
def test_scanner_returns_expected_spans(text, spans):
    assert SCANNER.spans(text) == spans


def test_bech32_checksum_validates_shortest_spec_example():
    assert has_bech32_checksum(re.match(".*", "A12UEL5L"))
    assert not has_bech32_checksum(re.match(".*", "A12UEL5M"))


def test_sample_matches_scan_without_prefilter(spark, sample_tables):
    texts = dict(
        queries.read_table(spark, sample_tables).select("doc_id", "text").collect()
    )
    report = queries.secret_spans(spark, sample_tables).collect()
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for row in report:
        spans = [
            ":".join(map(str, span))
            for span in scan_without_prefilter(texts[row.doc_id])
        ]
        generic_spans = ",".join(
            span for span in spans if span.startswith(("assign", "access", "hex"))
        )
        assert (row.spans, row.base_sha256) == (
            ",".join(spans),
            hashlib.sha256(generic_spans.encode()).hexdigest(),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            generic_spans.count(kind) for kind in ("assign", "access", "hex")
        ]


def test_redacts_secret_at_end_of_long_text_and_preserves_edge_case_rows(spark):
    filler = "word " * 200_000
    redacted_df = redact_secrets(
        documents(spark, [*EDGE_CASE_ROWS, (99, filler + "token=0123456789abcdef!")])
    )
    expected = [
        *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS),
        (99, filler + "[assign]!"),
    ]
    assert Counter((row.doc_id, row.text) for row in redacted_df.collect()) == Counter(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert [row.secrets for row in find_secrets(odd_docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert find_secrets(no_docs).isEmpty()
