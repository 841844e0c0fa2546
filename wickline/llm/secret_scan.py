"""Detect and redact credentials in text.

For each batch in a partition, an inverted index is built over the trigrams the rules require. A rule's regex runs
only on texts matching its trigram query, or on all texts if it has no required trigrams. The index is partitioned
by document, so there is no shuffle and frequent trigrams cannot become hot keys.

Null text is treated as empty. Rows are processed independently, so duplicates are preserved.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.texts import valid_utf8_or_empty, with_computed_columns
from wickline.llm.trigrams import TrigramIndex, build_trigram_query

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """Detection rule for leftmost non-overlapping matches of `pattern` whose `group` is at least `min_length` long.

    Character classes, word boundaries and case-insensitive matching use ASCII semantics.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[Span]:
        matches = self.compiled.finditer(text)
        return (
            (self.kind, *match.span())
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_PEM_LABEL_PATTERN = r" [A-Z ]{0,20}PRIVATE KEY-----"

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, min_length=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        rf"-----BEGIN{_PEM_LABEL_PATTERN}(?:[A-Za-z0-9+/=\s]*-----END{_PEM_LABEL_PATTERN})?",
    ),
    Rule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)
RULES = BASE_RULES + FORMAT_RULES


class Scanner:
    """Secret scanner that prefilters texts with each rule's trigram query."""

    def __init__(self, rules: Sequence[Rule]):
        self.queries = [(rule, build_trigram_query(rule.compiled)) for rule in rules]
        self.trigrams = set().union(*(query.trigrams() for _, query in self.queries))

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(texts, self.trigrams)
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in strings]
        for rule, query in self.queries:
            for row_index in index.candidates(query).tolist():
                spans_by_row[row_index] += rule.spans(strings[row_index])
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, text: str = "text"
) -> DataFrame:
    """Add a `secrets` array of half-open (kind, start, end) code point spans, sorted by start, then rule order."""
    scanner = Scanner(rules)
    output_schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return with_computed_columns(
        docs,
        valid_utf8_or_empty(text),
        lambda texts: [scanner.scan(texts)],
        output_schema,
    )


def redact(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    placeholder: str = "[SECRET]",
    *,
    text: str = "text",
) -> DataFrame:
    """Add a `redacted` column that replaces each secret, or group of overlapping secrets, with one `placeholder`."""
    scanner = Scanner(rules)

    def redact_batch(texts: pa.Array) -> list[list[str]]:
        return [
            [
                placeholder.join(_iter_text_outside_spans(*pair))
                for pair in zip(texts.to_pylist(), scanner.scan(texts), strict=True)
            ]
        ]

    return with_computed_columns(
        docs, valid_utf8_or_empty(text), redact_batch, "redacted string"
    )


def _iter_text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
