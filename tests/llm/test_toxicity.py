"""Tests for toxicity training and scoring. The small corpora use synthetic toxic terms."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from wickline.llm import ordinal, queries, toxicity

LABEL_SCHEMA = "doc_id long, grade int"


def test_ordinal_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0.0, 1.0, 2.5])
    thresholds = np.array([0.5, 1.5, 3.0])
    features = rng.random((6000, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = ordinal.fit(
        ordinal.SparseExamples(*np.nonzero(features), grades),
        3,
        penalty=0.01,
        steps=200,
    )
    np.testing.assert_allclose(
        np.concatenate(fitted_params), np.concatenate([weights, thresholds]), atol=0.15
    )


def test_model_has_high_recall_and_low_false_positive_rate_on_holdout(
    spark, large_sample_dir
):
    docs, labels = (
        queries.read_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    model = toxicity.train(
        docs, labels.filter("doc_id % 4 > 0"), queries.TOXICITY_CONFIG, grade="toxic"
    )
    holdout_df = docs.join(
        labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    confusion_matrix = Counter(
        map(tuple, toxicity.score(holdout_df, model).select("truth", "toxic").collect())
    )
    assert list(model.grades) == [0, 1, 2, 3] and np.all(np.diff(model.thresholds) > 0)
    assert confusion_matrix[True, True] >= 0.85 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[False, True] <= 0.005 * confusion_matrix[False, False]


def test_grades_every_sample_document(spark, sample_dir):
    rows = queries.toxicity_grades(spark, sample_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == queries.read_table(spark, sample_dir, "documents").count()
    )
    assert all(
        0 <= row.toxic_probability <= row.severity <= 3 and row.toxic == (row.grade > 0)
        for row in rows
    )


def test_learns_custom_grades_and_scores_edge_case_rows(spark):
    suffix_by_grade = {0: "", 2: " grok", 5: " grok snarf"}
    grades = [(n, [0, 0, 2, 5][n % 4]) for n in range(200)]
    rows = [
        (n, generate_text(n, 20) + suffix_by_grade[grade]) for n, grade in grades
    ] + [(200, None), (None, "grok")]
    labels = table(
        spark, LABEL_SCHEMA, [*grades, (3, 0), (200, 0), (None, 5), (7, None), (999, 2)]
    )
    model = toxicity.train(
        with_conflicting_columns(make_documents(spark, rows * 2)), labels
    )

    texts = [
        None,
        "",
        "123",
        generate_text(0, 50),
        "GROK!",
        generate_text(1, 100_000) + " grok",
        "snarf, grok",
        "snarf, grok",
    ]
    scored = toxicity.score(
        with_conflicting_columns(make_documents(spark, enumerate(texts))), model
    ).collect()
    assert [row.grade for row in scored] == [0, 0, 0, 0, 2, 2, 5, 5]
    assert [row.severity for row in scored] == pytest.approx(
        [row.grade for row in scored], abs=0.3
    )


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0), ([(1, 2), (2, 2)], 2), ([(1, 0), (2, 1)], 0.5)]
)
def test_falls_back_to_label_prior_without_informative_features(
    spark, labels, severity
):
    docs = make_documents(spark, [(1, "one"), (2, None)])
    model = toxicity.train(
        docs, table(spark, LABEL_SCHEMA, labels), queries.TOXICITY_CONFIG
    )
    assert [
        row.severity for row in toxicity.score(docs, model).collect()
    ] == pytest.approx([severity] * 2)
    assert toxicity.score(make_documents(spark, []), model).collect() == []
