"""Word-level language identification with support for mixed-language text.

A conditional random field (CRF) labels each word using its prefixes, suffixes, character n-grams, lexicon
membership and neighbouring words. Training labels are per document, so the CRF learns transitions from synthetic
sequences built by concatenating word spans from different documents.

The predicted language has the largest expected fraction of a text's words, with ties broken by code point order.
Null texts and texts without letters get `und` with score 0, as do all texts if the model learned no languages.
Rows are scored independently, so duplicates are preserved and no shuffle is needed.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.crf import LinearChainCRF, Features, Trainer
from wickline.llm.sampling import collect_stratified_sample
from wickline.llm.texts import (
    EncodedWords,
    letter_words,
    dictionary_encode_words,
    lengths_to_offsets,
    valid_utf8_or_empty,
    with_computed_columns,
)

UNDETERMINED = "und"

_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAM_LETTERS, _AFFIX_LETTERS = 3, 4
_LEXICON_MIN_COUNT = 4
_RUN_WORDS = 16
_RUNS_PER_CHAIN = 4
_CHAINS_PER_STEP = 48
_LABEL_BYTES_BUDGET = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. One random passage of `passage_chars` is sampled from each of `documents_per_language`
    documents. With `max_languages`, this bounds the data collected to the driver. Model size is 1 MB per language.
    """

    documents_per_language: int = 1000
    passage_chars: int = 1000
    max_languages: int = 128
    lexicon_words: int = 2000
    steps_per_language: int = 50
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model. `lexicon` maps a word to the indices of the languages where it is frequent."""

    languages: list[str]
    lexicon: dict[str, list[int]]
    field: LinearChainCRF

    def posteriors(self, words: EncodedWords) -> np.ndarray:
        """Return the posterior probability of each language for every word."""
        if not words.distinct or not self.languages:
            return np.zeros((len(words.numbers), len(self.languages)), np.float32)
        odds = self.field.odds(extract_word_features(words.distinct, self.lexicon))
        return self.field.forward_backward(
            odds.take(words.numbers, axis=0), words.offsets
        )[0]

    def best(self, probabilities: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return each row's most likely language and its probability, using `und` for all-zero rows."""
        padded = np.pad(probabilities, [(0, 0), (1, 0)]).astype(np.float64)
        return pa.array([UNDETERMINED, *self.languages]).take(
            padded.argmax(axis=1)
        ), padded.max(axis=1).clip(0, 1)

    @property
    def block_bytes(self) -> int:
        return _LABEL_BYTES_BUDGET // max(4, len(self.languages))


def train(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded sample of rows with non-null text and language. Training is deterministic."""
    sample = _sample_passages(docs, config, text, lang)
    passages = [
        (language, passage_words)
        for language, passage in sample
        if (passage_words := letter_words(passage))
    ]
    languages = sorted({language for language, _ in passages})
    labels = np.searchsorted(languages, [language for language, _ in passages])
    words = dictionary_encode_words(passage_words for _, passage_words in passages)

    counts_by_label = [Counter() for _ in languages]
    lexicon = {}
    for label, (_, passage_words) in zip(labels, passages, strict=True):
        counts_by_label[label].update(passage_words)
    for label, word_counts in enumerate(counts_by_label):
        for word, count in word_counts.most_common(config.lexicon_words):
            if count >= _LEXICON_MIN_COUNT:
                lexicon.setdefault(word, []).append(label)

    trainer = Trainer(len(languages), (1 << _HASH_BITS) + len(languages))
    features = extract_word_features(words.distinct, lexicon)
    rng = np.random.default_rng(config.seed)
    for _ in range(config.steps_per_language * len(languages)):
        word_indices, sequence_labels, offsets = _build_mixed_language_sequences(
            words.offsets, labels, rng
        )
        trainer.learn(
            features.take(words.numbers[word_indices]), sequence_labels, offsets
        )
    return LanguageModel(languages, lexicon, trainer.field)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the expected fraction of all words in the text that are in that language."""

    def predict_batch(texts: pa.Array) -> tuple:
        words = dictionary_encode_words(map(letter_words, texts.to_pylist()))
        lengths = np.diff(words.offsets)
        fractions = np.zeros((len(texts), len(model.languages)))
        nonempty_rows = np.flatnonzero(lengths)
        totals = np.add.reduceat(
            model.posteriors(words), words.offsets[nonempty_rows], dtype=np.float64
        )
        fractions[nonempty_rows] = totals / lengths[nonempty_rows, None]
        return model.best(fractions.round(6))

    return with_computed_columns(
        docs,
        valid_utf8_or_empty(text),
        predict_batch,
        "lang_pred string, score double",
        model.block_bytes,
    )


def label_words(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add a `words` array containing each lowercased word with its most likely `lang` and `probability`."""

    def label_batch(texts: pa.Array) -> list[pa.Array]:
        words = dictionary_encode_words(map(letter_words, texts.to_pylist()))
        columns = [
            pa.array(words.distinct, pa.string()).take(words.numbers),
            *model.best(model.posteriors(words)),
        ]
        labelled_words = pa.StructArray.from_arrays(
            columns, ["word", "lang", "probability"]
        )
        return [pa.ListArray.from_arrays(words.offsets, labelled_words)]

    output_schema = (
        "words array<struct<word: string, lang: string, probability: double>>"
    )
    return with_computed_columns(
        docs, valid_utf8_or_empty(text), label_batch, output_schema, model.block_bytes
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, *, text: str = "text"
) -> DataFrame:
    """Keep rows where a known language scores at least `min_score`, leaving their columns unchanged."""
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), model
    )
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def extract_word_features(words: list[str], lexicon: dict[str, list[int]]) -> Features:
    """Extract hashed n-gram and affix features, plus one feature per language lexicon containing the word.

    Words are padded with a space on each side, so an affix is an n-gram that starts or ends with a space.
    """
    code_points = np.frombuffer(
        "".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32
    )
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    offsets = lengths_to_offsets(lengths)
    max_ngram_size = max(_GRAM_LETTERS, _AFFIX_LETTERS + 1)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
    is_word_start = remaining == np.repeat(lengths, lengths)

    ngram_ids = np.empty((len(code_points), max_ngram_size), np.int32)
    mask = np.empty((len(code_points), max_ngram_size), bool)
    hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, max_ngram_size + 1):
        hashes = (hashes + np.roll(code_points, 1 - size)) * _HASH_MULTIPLIER
        ngram_ids[:, size - 1] = hashes >> np.uint64(64 - _HASH_BITS)
        mask[:, size - 1] = (remaining >= size) & (
            (size <= _GRAM_LETTERS) | is_word_start | (remaining == size)
        )
    selected_indices = np.flatnonzero(mask)
    ngram_offsets = selected_indices.searchsorted(offsets * max_ngram_size)

    lexicon_matches = [
        (i, label) for i, word in enumerate(words) for label in lexicon.get(word, ())
    ]
    word_indices, labels = np.array(lexicon_matches, np.int64).reshape(-1, 2).T
    feature_ids = np.insert(
        ngram_ids.ravel()[selected_indices],
        ngram_offsets[word_indices + 1],
        (1 << _HASH_BITS) + labels,
    )
    return Features(
        feature_ids,
        ngram_offsets
        + lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
    )


def _sample_passages(
    docs: DataFrame, config: TrainingConfig, text: str, lang: str
) -> list[tuple[str, str]]:
    key = F.xxhash64(F.lit(config.seed), text)
    start = F.pmod(
        key, F.greatest(F.length(text) - config.passage_chars, F.lit(0)) + 1
    ).cast("int")
    labelled_df = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"),
        key.alias("key"),
        F.make_valid_utf8(F.substring(text, start + 1, config.passage_chars)).alias(
            "passage"
        ),
    )
    sample = collect_stratified_sample(
        labelled_df, "lang", "key", config.documents_per_language, config.max_languages
    )
    return [(row.lang, row.passage) for row in sample]


def _build_mixed_language_sequences(
    offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Concatenate short random spans, sampling languages uniformly. Return (word indices, labels, sequence offsets)."""
    sampling_weights = 1 / np.bincount(labels)[labels]
    passage_indices = rng.choice(
        len(labels),
        _CHAINS_PER_STEP * _RUNS_PER_CHAIN,
        p=sampling_weights / sampling_weights.sum(),
    )
    passage_lengths = np.diff(offsets)[passage_indices]
    span_lengths = np.minimum(
        passage_lengths, rng.integers(1, _RUN_WORDS + 1, len(passage_indices))
    )
    starts = offsets[passage_indices] + rng.integers(
        0, passage_lengths - span_lengths + 1
    )
    span_offsets = lengths_to_offsets(span_lengths)
    word_indices = np.arange(span_offsets[-1]) + np.repeat(
        starts - span_offsets[:-1], span_lengths
    )
    return (
        word_indices,
        np.repeat(labels[passage_indices], span_lengths),
        span_offsets[::_RUNS_PER_CHAIN],
    )
