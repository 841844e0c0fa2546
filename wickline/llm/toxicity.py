"""Toxicity scoring using ordinal regression on binary bag-of-words features.

Each feature indicates whether a word occurs anywhere in the text, and all weights are non-negative. Abuse therefore
counts the same regardless of text length, and surrounding it with non-toxic text cannot lower the score.

Null texts and texts with no in-vocabulary words get the minimum severity. Rows are scored independently, so
duplicates are preserved and no shuffle is needed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import ordinal
from wickline.llm.sampling import collect_stratified_sample
from wickline.llm.texts import letter_words, valid_utf8_or_empty, with_computed_columns
from wickline.scratch import materialize
from wickline.session import create_local_dataframe

_MAX_GRADES = 16
_MAX_WORD_LENGTH = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and fitting parameters for the toxicity model.

    The stratified sample holds up to `documents_per_grade` full texts per grade, so rare grades are well represented.
    The features are the `max_words` words most strongly associated with toxic texts, with a G statistic of at least
    `min_evidence`. The two size limits bound the data collected to the driver for fitting.

    Binary labels can be refined: a toxic text's grade increases by one for each threshold in `steps_at_words` that
    its count of distinct abusive words reaches. An initial fit identifies those words.
    """

    documents_per_grade: int = 10_000
    max_words: int = 10_000
    min_evidence: float = 11.0
    penalty: float = 0.1
    steps_at_words: tuple[int, ...] = ()
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the training `grades` in ascending order, and a threshold between each pair of adjacent grades."""

    weights: dict[str, float]
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        known_words = (
            self.weights.keys() & letter_words(text) for text in texts.to_pylist()
        )
        scores = np.array(
            [math.fsum(map(self.weights.get, words)) for words in known_words]
        )
        exceedance = ordinal.exceedance_probabilities(
            scores, np.append(-np.inf, self.thresholds)
        )
        probs = -np.diff(exceedance, append=0)
        toxic_prob = probs[:, self.grades > 0].sum(axis=1)
        return [
            probs @ self.grades,
            self.grades[(exceedance > 0.5).sum(axis=1) - 1],
            toxic_prob,
            toxic_prob > 0.5,
        ]


def train(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
) -> ToxicityModel:
    """Fit a model on the documents with an integer grade in `labels` (0 is non-toxic). Training is deterministic.

    Labels with a null id or grade are ignored, and the highest grade is used if an id has several. Examples are
    deduplicated by text and grade. With a single grade the model always predicts it; with no labels it predicts 0.
    """
    valid_labels = labels.select(
        F.col(doc_id).alias("doc_id"), F.col(grade).cast("int").alias("grade")
    ).dropna()
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), valid_utf8_or_empty(text).alias("text")
    )
    word_sets = _sample_word_sets(texts, valid_labels, config)
    examples = word_sets.select("example", "grade").toArrow().sort_by("example")
    label_grades = examples["grade"].to_numpy()
    if len(np.unique(label_grades)) < 2:
        return ToxicityModel({}, np.append(label_grades, 0)[:1], np.empty(0))

    occurrences = word_sets.select("example", F.explode("words").alias("word"))
    entries = occurrences.join(
        F.broadcast(_select_feature_words(word_sets, config)), "word", "left_semi"
    ).toArrow()
    entries = entries.sort_by([("word", "ascending"), ("example", "ascending")])
    words = entries["word"].combine_chunks().dictionary_encode()
    rows = examples["example"].to_numpy().searchsorted(entries["example"].to_numpy())
    columns = words.indices.to_numpy()

    def fit_ordinal(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grades, ranks = np.unique(targets, return_inverse=True)
        return grades, *ordinal.fit(
            ordinal.SparseExamples(rows, columns, ranks),
            len(words.dictionary),
            config.penalty,
        )

    grades, weights, thresholds = fit_ordinal(label_grades)
    if config.steps_at_words:
        abusive_word_counts = np.bincount(rows, weights[columns] > 0, len(label_grades))
        grade_increments = np.searchsorted(
            sorted(config.steps_at_words), abusive_word_counts, side="right"
        )
        grades, weights, thresholds = fit_ordinal(
            label_grades + (label_grades > 0) * grade_increments
        )
    nonzero_weights = {
        word: weight
        for word, weight in zip(
            words.dictionary.to_pylist(), weights.tolist(), strict=True
        )
        if weight
    }
    return ToxicityModel(nonzero_weights, grades, thresholds)


def score(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """Add the model's prediction columns.

    `severity` is the expected grade and `grade` the median. `toxic_probability` is the probability of a grade
    above 0, and `toxic` is true when it exceeds 0.5.
    """
    schema_ddl = "severity double, grade int, toxic_probability double, toxic boolean"
    return with_computed_columns(
        docs, valid_utf8_or_empty(text), model.predict, schema_ddl
    )


def _sample_word_sets(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a stratified sample as (example, grade, words). Sampling the labels first bounds the broadcast size."""

    def extract_distinct_words(block: pa.Array) -> list[list[list[str]]]:
        return [[list(dict.fromkeys(letter_words(text))) for text in block.to_pylist()]]

    sample_key = F.xxhash64(F.lit(config.seed), "doc_id").alias("key")
    labels = labels.groupBy("doc_id").agg(F.max("grade").alias("grade"), sample_key)
    sample = collect_stratified_sample(
        labels, "grade", "key", config.documents_per_grade, _MAX_GRADES
    )
    sample = create_local_dataframe(labels.sparkSession, sample, labels.schema)
    examples = texts.join(F.broadcast(sample), "doc_id").withColumn(
        "example", F.xxhash64("text", "grade")
    )
    word_sets = with_computed_columns(
        examples.dropDuplicates(["example"]),
        F.col("text"),
        extract_distinct_words,
        "words array<string>",
    )
    return materialize(word_sets.select("example", "grade", "words"))


def _select_feature_words(word_sets: DataFrame, config: TrainingConfig) -> DataFrame:
    """Select the words whose toxic rate most significantly exceeds the base rate across all words, using a G-test."""
    is_toxic = F.col("grade") > 0
    num_words = F.size("words")
    base_rate = (
        word_sets.agg(
            F.try_divide(F.sum(num_words * is_toxic.cast("int")), F.sum(num_words))
        ).first()[0]
        or 0.0
    )
    occurrences = word_sets.select("grade", F.explode("words").alias("word")).filter(
        F.length("word") <= _MAX_WORD_LENGTH
    )
    counts = occurrences.groupBy("word").agg(
        F.count_if(is_toxic).alias("toxic"), F.count("*").alias("texts")
    )
    num_toxic = F.col("toxic")
    num_texts = F.col("texts")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            observed * F.log(F.try_divide(observed, num_texts * expected_rate)),
            F.lit(0.0),
        )

    g_statistic = 2 * (
        g_test_term(num_toxic, base_rate)
        + g_test_term(num_texts - num_toxic, 1 - base_rate)
    )
    significant_words = counts.filter(
        (num_toxic > num_texts * base_rate) & (g_statistic >= config.min_evidence)
    )
    return (
        significant_words.orderBy(g_statistic.desc(), "word")
        .limit(config.max_words)
        .select("word")
    )
