"""Test secret detection for known patterns and novel strings. All credentials here are fake."""

import pytest

from strata.llm.secrets import build_identifier_dictionary, scan_secrets
from tests.llm.corpus import make_documents, generate_prose

RANDOM_TOKEN = "q7Zk2VxP9mLw4RtY8uHb3NcE"
HEX_TOKEN = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


@pytest.fixture
def scan(spark):
    def scan_lines(*lines):
        texts = [
            f"{generate_prose(n, 100)} 😀\n{line}\n{generate_prose(n + 9, 9)}"
            for n, line in enumerate(lines)
        ]
        docs = make_documents(spark, texts)
        result = scan_secrets(docs, build_identifier_dictionary(docs)).collect()
        return [
            (s.kind, texts[row.doc_id][s.start : s.end])
            for row in result
            for s in row.secrets
        ]

    return scan_lines


def test_detects_known_patterns_regardless_of_compressibility(scan):
    assert scan(
        f'API_Key" : "{HEX_TOKEN}"', "xAKIAAAAAAAAAAAAA", "PASSWD=aaaaaaaa"
    ) == [
        ("assign", f'API_Key" : "{HEX_TOKEN}'),
        ("hex", HEX_TOKEN),
        ("access", "AKIAAAAAAAAAAAAA"),
        ("assign", "PASSWD=aaaaaaaa"),
    ]


def test_discards_short_matches_without_rescanning_consumed_text(scan):
    short_matches = (
        "token=1234567",
        "AKIA12345678901",
        HEX_TOKEN[1:],
        "secret=token: aaaaaaaa",
    )
    assert scan(*short_matches, "toKen=aaaaaaaa") == []


def test_detects_high_entropy_strings_in_sensitive_contexts(scan):
    lines = [
        f"Authorization: Bearer {RANDOM_TOKEN}",
        f"signing_key := '{RANDOM_TOKEN}' # was {RANDOM_TOKEN}",
        f"postgres://admin:{RANDOM_TOKEN}@db.example.com/shop",
        f"aws_secret_access_key = {RANDOM_TOKEN}",
    ]
    assert scan(*lines, f"ghp_{RANDOM_TOKEN}") == [("novel", RANDOM_TOKEN)] * 4 + [
        ("novel", f"ghp_{RANDOM_TOKEN}")
    ]


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(scan):
    assert not scan(
        "auth = default_authentication_provider",
        "signing_key = 'xxxxxxxxxxxxxxxxxxxxxxxx'",
        "Authorization: Bearer YOUR_ACCESS_TOKEN_HERE",
        "def frobnicate_quuxly(): pass\nsort_key = frobnicate_quuxly_v2",
        f"commit {RANDOM_TOKEN}",
    )


def test_frequent_corpus_terms_are_not_flagged_as_novel(scan):
    line = "cache_key = Zwyxkjvqhfpd_Gbmcltrnsuoe"
    assert scan(line) and not scan(line, *["Gbmcltrnsuoe Zwyxkjvqhfpd"] * 3)


def test_finds_no_secrets_in_edge_case_rows(odd, nothing):
    result = scan_secrets(odd, build_identifier_dictionary(odd)).collect()
    assert [row.secrets for row in result] == [[]] * odd.count()
    assert scan_secrets(nothing, build_identifier_dictionary(nothing)).isEmpty()
