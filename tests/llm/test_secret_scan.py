"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from wickline.llm import queries, secret_scan
from wickline.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
ATOMS = st.sampled_from(
    ["a", "B", "é", "abc", "[ab]", "[^a]", "[a-z]", ".", r"\b", "(?=a)", "(?i:ab)"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.tuples(inner, inner).map(lambda alternatives: f"(?:{'|'.join(alternatives)})")
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"]),
    ),
    max_leaves=6,
)


def candidates(pattern, texts):
    query = build_trigram_query(re.compile(pattern, re.ASCII))
    return TrigramIndex(pa.array(texts), query.trigrams()).candidates(query).tolist()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(PATTERNS, st.randoms(use_true_random=True))
def test_trigram_index_has_no_false_negatives(pattern, rng):
    texts = [
        "".join(rng.choices(["a", "b", "B", "é", "abc", " "], k=rng.randint(0, 7)))
        for _ in range(150)
    ]
    matching_indices = {
        index for index, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_only_texts_with_required_trigrams_are_candidates():
    texts = ["an API_KEY", "apikey", "api", "key", "a tok", "en", "token", ""]
    assert candidates(r"(?i)(token|api_?key)\s*=", texts) == [0, 1, 6]
    assert [
        rule.kind
        for rule in secret_scan.RULES
        if build_trigram_query(rule.compiled) == MATCH_ALL
    ] == ["hex"]


def test_sample_spans_match_full_regex_scan(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for doc in stored_rows(sample_dir, "documents"):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        ]
        formatted_spans = [
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        ]
        row = rows_by_id.pop(doc["doc_id"])
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not rows_by_id


def test_finds_secrets_in_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        (None, []),
        ("", []),
        ("😀 PassWord: 'abcdef'", [("assign", 2, 19)]),
        ("😀 PassWord: 'abcdef'", [("assign", 2, 19)]),
        ("token=token: abcdefg toKen=abcdefg " + "f" * 23 + " AKIA" + "X" * 15, []),
        ("secret=" + "0" * 24, [("assign", 0, 31), ("hex", 7, 31)]),
        (
            "ftp://me:sesame@host ghp_" + "Z" * 36,
            [("url_password", 3, 16), ("github_token", 21, 61)],
        ),
        (
            long_text + "AKIA" + "X" * 16,
            [("access", len(long_text), len(long_text) + 20)],
        ),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text, _ in cases])
    )
    assert [row.secrets for row in secret_scan.find_secrets(docs).collect()] == [
        spans for _, spans in cases
    ]
    assert secret_scan.find_secrets(make_documents(spark, [])).collect() == []


def test_detects_each_credential_format():
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghs_" + "Z" * 36,
        "slack_token": "xoxb-" + "Z" * 12,
        "google_key": "AIza" + "Z" * 35,
        "stripe_key": "sk_live_" + "Z" * 20,
        "web_token": "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ",
        "bearer": "Authorization: Bearer " + "Z" * 20,
    }
    actual = secret_scan.Scanner(secret_scan.RULES).scan(
        pa.array([f"x {text} y" for text in examples.values()])
    )
    assert actual == [[(kind, 2, 2 + len(text))] for kind, text in examples.items()]


def test_redacts_overlapping_secrets_as_one_span(spark):
    docs = make_documents(
        spark, [(1, f"secret={'0' * 24} and {'1' * 30}."), (2, None), (3, "clean")]
    )
    assert [row.redacted for row in secret_scan.redact(docs).collect()] == [
        "[SECRET] and [SECRET].",
        "",
        "clean",
    ]
