"""Byte-pair encoding (BPE) and decoding with a vocabulary in the `tokenizers` JSON format.

Each partition is processed in blocks of bounded size. Merges are applied to a block's distinct words through a shared
index of pair occurrences, and each text is then assembled from its words' tokens. `tokenizers` is only used to
normalize and pre-tokenize distinct segments that are not a single Latin word, since that requires its Unicode tables.

There is no shuffle, truncation or padding. Special tokens are never added, but any that appear in the text map to
their ids. Null text is treated as empty and yields no tokens. Rows are independent, so duplicates are preserved.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from wickline.llm.pair_index import MergeTable, apply_merges
from wickline.llm.texts import (
    dictionary_encode_words,
    lengths_to_offsets,
    valid_utf8_or_empty,
    utf8_bytes,
    with_computed_columns,
)

_BLOCK_TOKENS = 1 << 21

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)

_LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)

# The last byte of each whitespace character in UTF-8.
_WHITESPACE_FINAL_BYTES = [
    *range(0x09, 0x0E),
    0x20,
    *range(0x80, 0x8B),
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]


@dataclass(frozen=True)
class Vocabulary:
    """A parsed tokenizer file. `byte_ids` holds token ids for non-final bytes in row 0 and word-final bytes in row 1."""

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    special_ids: dict[str, int]
    special: re.Pattern
    byte_ids: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE file, with or without an end-of-word suffix. Only the driver needs the file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        token_to_id = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(special_ids, key=len, reverse=True)
        alphabet = sorted(
            map(chr, [*_PRINTABLE_BYTES, *_CODEPOINT_TO_BYTE]), key=_token_to_bytes
        )
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        vocabulary = cls(
            normalizer=tokenizer.normalizer,
            pre_tokenizer=tokenizer.pre_tokenizer,
            special_ids=special_ids,
            special=re.compile(
                f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
            ),
            byte_ids=np.array(
                [
                    [token_to_id[char + suffix] for char in alphabet]
                    for suffix in ("", word_suffix)
                ],
                np.int32,
            ),
            merges=MergeTable.of(
                [
                    (token_to_id[left], token_to_id[right], token_to_id[left + right])
                    for left, right in merge_pairs
                ]
            ),
            spellings=_build_decode_table(
                token_to_id, special_ids, as_bytes=bool(spec["decoder"])
            ),
            separator=b"" if spec["decoder"] else b" ",
        )
        vocabulary._check_shortcuts()
        return vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = _split_at_word_boundaries(texts)
        segments = segments.dictionary_encode()
        is_word = pc.match_substring_regex(
            segments.dictionary, f"^ ?[{_LATIN_LETTERS}]+$"
        )
        return _concatenate_lists(
            self._tokens(segments.dictionary, is_word), segments.indices, text_offsets
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode token ids to text. If the file defines no decoder, join the raw token strings with spaces."""
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.spellings.take(ids.flatten())),
            self.separator,
        )
        return [text.as_py().decode(errors="replace") for text in joined]

    def _tokens(self, segments: pa.Array, is_word: pa.BooleanArray) -> pa.ListArray:
        """Tokenize each segment. Single Latin words take a fast path, needing at most lowercasing and space trimming."""
        latin_words, (probe_word,) = segments.filter(is_word), self._words(" A")
        latin_words = (
            pc.utf8_lower(latin_words) if probe_word.islower() else latin_words
        )
        latin_words = (
            latin_words
            if probe_word.startswith(b" ")
            else pc.utf8_ltrim(latin_words, " ")
        ).dictionary_encode()
        other_words = dictionary_encode_words(
            map(self._words, segments.filter(pc.invert(is_word)).to_pylist())
        )

        other_bytes = pa.array(
            [
                word if isinstance(word, bytes) else b"?"
                for word in other_words.distinct
            ],
            pa.large_binary(),
        )
        data, offsets = utf8_bytes(
            pa.concat_arrays(
                [other_bytes, latin_words.dictionary.cast(other_bytes.type)]
            )
        )
        symbols = self.byte_ids[0, data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self.byte_ids[1, data[word_ends]]
        for special_id in set(self.special_ids.values()).intersection(
            other_words.distinct
        ):
            symbols[offsets[other_words.distinct.index(special_id)]] = special_id
        tokens, offsets = apply_merges(symbols, offsets, self.merges)

        word_tokens = pa.ListArray.from_arrays(offsets, tokens)
        parts = _concatenate_lists(
            word_tokens, other_words.numbers, other_words.offsets
        ), word_tokens[len(other_bytes) :].take(latin_words.indices)
        return pa.concat_arrays(parts).take(pc.sort_indices(pc.sort_indices(is_word)))

    def _words(self, text: str) -> list[bytes | int]:
        """Pre-tokenize `text` into normalized words, interleaved with the ids of any special tokens."""
        words = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                words.append(self.special_ids[part])
            else:
                normalized = (
                    self.normalizer.normalize_str(part)
                    if self.normalizer is not None
                    else part
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _check_shortcuts(self) -> None:
        """Check that the tokenizer agrees with `_split_at_word_boundaries` and the Latin fast path in `_tokens`."""
        probe = pa.array(
            [
                " ".join(
                    [
                        "It's 12 o'clock, ÉTÉ  a.\nB ... (x) \t 語",
                        *self.special_ids,
                        _LATIN_LETTERS,
                    ]
                )
            ]
        )
        if len(self._words(" A")) != 1 or self.encode(probe) != self._tokens(
            probe, pa.array([False])
        ):
            raise ValueError(
                "unsupported normalizer or pre-tokenizer: words must end at spaces and keep their letters"
            )


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Add an `ids` column with the token ids of the full text."""
    return with_computed_columns(
        docs,
        valid_utf8_or_empty(text),
        lambda texts: [vocabulary.encode(texts)],
        "ids array<int>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids") -> DataFrame:
    """Add a `decoded` column. Null arrays decode to an empty string; null and out-of-vocabulary ids are skipped."""
    valid_ids = F.filter(
        ids, lambda token_id: token_id.between(0, len(vocabulary.spellings) - 1)
    )
    valid_ids = F.coalesce(valid_ids, F.array()).cast("array<int>")
    return with_computed_columns(
        df,
        valid_ids,
        lambda id_lists: [vocabulary.decode(id_lists)],
        "decoded string",
        _BLOCK_TOKENS,
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass."""

    def encode_and_decode(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return with_computed_columns(
        docs,
        valid_utf8_or_empty(text),
        encode_and_decode,
        "ids array<int>, decoded string",
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries. Return the segments and each text's offset into them.

    Splits occur before a space not preceded by whitespace, before a comma or period preceded by an ASCII letter,
    and between a single newline and an ASCII letter.
    """
    data, offsets = utf8_bytes(texts)
    may_end_whitespace = np.isin(np.arange(256), _WHITESPACE_FINAL_BYTES)[data]
    may_end_whitespace[1:] &= data[:-1] <= 0xC2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    boundaries = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    boundaries[1:-1] = (next_bytes == ord(" ")) & ~may_end_whitespace[:-1]
    boundaries[1:-1] |= (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    ) & is_letter[:-1]
    boundaries[2:-1] |= (
        ~may_end_whitespace[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, boundaries.searchsorted(offsets)


def _concatenate_lists(
    lists: pa.ListArray, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build each output list `i` by concatenating the lists at `indices[offsets[i]:offsets[i + 1]]`."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def _token_to_bytes(letters: str) -> bytes:
    return letters.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _build_decode_table(
    token_to_id: dict[str, int], special_ids: dict[str, int], as_bytes: bool
) -> pa.Array:
    """Map each id to its UTF-8 token string, or to the raw bytes the token represents if `as_bytes` is set."""
    id_to_bytes = {
        token_id: _token_to_bytes(token) if as_bytes else token.encode()
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return pa.array(
        [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))], pa.binary()
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    if (
        model["type"] != "BPE"
        or decoder["type"] != "ByteLevel"
        or "ByteLevel" not in str(spec["pre_tokenizer"])
    ):
        raise ValueError("not a byte-level BPE vocabulary")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    match_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    unsupported += [
        name
        for token in spec["added_tokens"]
        for name in match_flags
        if token.get(name)
    ]
    if unsupported:
        raise ValueError(f"unsupported options: {sorted(set(unsupported))}")
