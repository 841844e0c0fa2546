"""Prefiltering for regular expression search using an inverted trigram index (Cox, 2012).

Trigrams are extracted from UTF-8 bytes with A-Z lowercased, so one index serves both case-sensitive and
case-insensitive rules. Queries never produce false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.texts import utf8_bytes

_MAX_CLASS, _MAX_SPELLINGS = 8, 64


@dataclass(frozen=True)
class Query:
    """A boolean query over `terms`: AND if `needs_all`, otherwise OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every matching text satisfies, or return `MATCH_ALL` if no trigram is required.

    The pattern must be compiled with `re.ASCII`; otherwise case-insensitive matching extends beyond A-Z.
    """
    if not pattern.flags & re.ASCII:
        raise ValueError("the pattern must be compiled with re.ASCII")
    return _as_query(_analyze_sequence(syntax.parse(pattern.pattern, pattern.flags)))


class TrigramIndex:
    """An inverted index mapping each of the given `trigrams` to the sorted indices of the texts containing it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        data, offsets = utf8_bytes(pc.ascii_lower(texts))
        codes = (
            data[:-2].astype(np.int32) << 16
            | data[1:-1].astype(np.int32) << 8
            | data[2:]
        )
        trigram_codes = {trigram: int.from_bytes(trigram) for trigram in trigrams}
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[list(trigram_codes.values())] = True

        positions = np.flatnonzero(is_indexed[codes])
        rows = offsets.searchsorted(positions, side="right") - 1
        entries = np.unique(
            (codes[positions].astype(np.int64) << 32 | rows)[
                positions + 3 <= offsets[rows + 1]
            ]
        )
        entry_codes = entries >> 32
        entry_rows = entries & 0xFFFFFFFF
        self.size = len(texts)
        self.postings = {
            trigram: entry_rows[slice(*entry_codes.searchsorted([code, code + 1]))]
            for trigram, code in trigram_codes.items()
        }

    def candidates(self, query: Query | bytes) -> np.ndarray:
        if isinstance(query, bytes):
            return self.postings[query]
        if query == MATCH_ALL:
            return np.arange(self.size)
        postings_by_length = sorted(map(self.candidates, query.terms), key=len)
        return reduce(
            np.intersect1d if query.needs_all else np.union1d, postings_by_length
        )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the set of literals the sequence can match if it is small, otherwise a query.

    Small literal sets from adjacent nodes are concatenated as a Cartesian product.
    """
    required, literals = [], {b""}
    for part in (part for node in nodes for part in _parts(*node)):
        if isinstance(part, Query):
            required += [literals, part]
            literals = {b""}
        elif len(literals) * len(part) > _MAX_SPELLINGS:
            required.append(literals)
            literals = part
        else:
            literals = {prefix + suffix for prefix in literals for suffix in part}
    return (
        _combine_queries(True, map(_as_query, [*required, literals]))
        if required
        else literals
    )


def _parts(opcode: int, value) -> Iterator[set[bytes] | Query]:
    """Yield the literal sets or queries for one node of the regex syntax tree."""
    if opcode is syntax.LITERAL:
        yield {chr(value).encode().lower()}
    elif opcode is syntax.IN:
        yield _expand_char_class(value)
    elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        yield {b""}
    elif opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        yield _analyze_sequence(value[-1])
    elif opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        all_literal = all(isinstance(branch, set) for branch in branches)
        yield (
            set().union(*branches)
            if all_literal
            else _combine_queries(False, map(_as_query, branches))
        )
    elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats = value[0]
        max_repeats = value[1]
        body = _analyze_sequence(value[2])
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body, set):
            yield body | {b""}
        else:
            yield from [body] * min(min_repeats, 3)
            if max_repeats > min(min_repeats, 3):
                yield MATCH_ALL
    else:
        yield MATCH_ALL


def _expand_char_class(items: list[tuple]) -> set[bytes] | Query:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in items):
        return MATCH_ALL
    ranges = [
        range(value[0], value[1] + 1) if opcode is syntax.RANGE else [value]
        for opcode, value in items
    ]
    if sum(map(len, ranges)) > _MAX_CLASS:
        return MATCH_ALL
    return {chr(code).encode().lower() for codes in ranges for code in codes}


def _as_query(part: set[bytes] | Query) -> Query:
    if isinstance(part, Query):
        return part
    return _combine_queries(
        False,
        (
            Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in part
        ),
    )


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms and not needs_all:
        return MATCH_ALL
    terms -= {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else Query(needs_all, terms)
