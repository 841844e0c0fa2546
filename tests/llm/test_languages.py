import itertools
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from wickline.llm import languages, queries
from wickline.llm.crf import LinearChainCRF
from wickline.llm.sampling import collect_stratified_sample

# Three synthetic languages. The word "la" is shared by two of them.
SYLLABLES = {
    "aa": ("th", "er", "ing", "la"),
    "bb": ("eau", "oi", "ç", "la"),
    "cc": ("жи", "ко", "ру"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    edge_case_rows = [
        (None, None, "dd"),
        (90, "123", "ee"),
        (91, "ther", None),
        rows[0],
    ]
    return languages.train(
        with_conflicting_columns(make_documents(spark, rows + edge_case_rows))
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    emissions = rng.random((11, 3))
    crf = LinearChainCRF(np.empty(0), rng.normal(size=(3, 3)))
    posteriors = np.zeros((11, 3))
    transitions = np.zeros((3, 3))
    for start, stop in itertools.pairwise(np.unique(offsets)):
        paths = np.array(list(itertools.product(range(3), repeat=stop - start)))
        word_indices = np.arange(start, stop)
        weights = emissions[word_indices, paths].prod(axis=1) * np.exp(
            crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            posteriors[word_indices, path] += probability
            np.add.at(transitions, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(emissions, offsets)
    np.testing.assert_allclose(actual[0], posteriors)
    np.testing.assert_allclose(actual[1], transitions)


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in stored_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_labels_code_switched_text_and_resolves_ambiguous_words_from_context(
    spark, model
):
    docs = make_documents(spark, [(1, "Ther la thing, inger! Eauoi la oiç; жико ру")])
    words = languages.label_words(docs, model).first().words
    assert [word.lang for word in words] == ["aa"] * 4 + ["bb"] * 3 + ["cc"] * 2
    assert model.languages == ["aa", "bb", "cc"] and model.lexicon["la"] == [0, 1]
    assert list(model.field.transitions.argmax(axis=1)) == [0, 1, 2]


def test_classifies_and_filters_edge_case_rows_using_full_text(spark, model):
    majority_bb_text = (
        generate_text(1, 10_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 30_000, SYLLABLES["bb"])
    )
    mixed_text = " ".join(
        generate_text(3, count, SYLLABLES[lang])
        for lang, count in zip(SYLLABLES, (30, 30, 40), strict=True)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ́ ½ _"),
        (None, "THING"),
        (None, "THING"),
        (5, majority_bb_text),
        (6, mixed_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    predictions = languages.identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
        "cc",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 1, 0.75, 0.4], abs=0.03
    )
    filtered_df = languages.filter_by_language_score(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and [row[:2] for row in filtered_df.collect()] == rows[3:6]
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_model = languages.train(make_documents(spark, []))
    assert languages.identify_languages(
        make_documents(spark, [(1, "words")]), empty_model
    ).first()[-2:] == ("und", 0.0)
    assert (
        languages.identify_languages(make_documents(spark, []), empty_model).collect()
        == []
    )


def test_stratified_sample_keeps_smallest_distinct_keys_per_stratum(spark):
    df = spark.range(9000).selectExpr(
        "id < 5 AS rare", "xxhash64(least(id, 1000)) AS key"
    )
    distinct_rows = sorted(set(df.collect()))
    assert (
        collect_stratified_sample(df, "rare", "key", 40, 2)
        == distinct_rows[:40] + distinct_rows[-5:]
    )
    with pytest.raises(ValueError, match="more than 1"):
        collect_stratified_sample(df, "rare", "key", 40, 1)
