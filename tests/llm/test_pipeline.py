from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from wickline.llm import queries
from wickline.scratch import materialize


def words(rows):
    return sum(len((row.text or "").split()) for row in rows)


def test_each_stage_transforms_edge_case_rows(spark):
    long_text = generate_text(0, 20_000)
    rows = [
        (n, generate_text(n, 300), "en", [None, "a", "b"][n % 3]) for n in range(30)
    ]
    rows += [
        (30, None),
        (31, "1 2 3"),
        (32, rows[1][1]),
        (33, long_text, None),
        (34, long_text + " ther"),
    ]
    rows += [rows[2], (None, "thing")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        results.append(docs.collect())

    id_counts = [Counter(row.doc_id for row in result) for result in results]
    assert Counter(row[0] for row in rows) - id_counts[0] == {30: 1, 31: 1}
    assert id_counts[0] - id_counts[1] == {1: 1, 2: 1}
    assert id_counts[1] - id_counts[2] == {34: 1}
    assert (
        words(results[3]) == pytest.approx(1.5 * words(results[2]), abs=2)
        and max(id_counts[3].values()) == 2
    )
    assert all(row.n_chars == len(row.text) for row in results[3])
    tokens = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert Counter(row.doc_id for row in tokens) == id_counts[3] and all(
        row.n_tokens == len(row.ids) > 0 for row in tokens
    )


@pytest.mark.parametrize(("place", "rows_left"), list(enumerate([0, 1, 1, 0, 2])))
def test_each_stage_handles_empty_input_and_all_null_rows(spark, place, rows_left):
    _, stage = corpus_pipeline.STAGES[place]
    assert stage(spark, make_documents(spark, []), "").collect() == []
    assert (
        len(stage(spark, make_documents(spark, [(None,) * 4] * 2), "").collect())
        == rows_left
    )


def test_invalid_utf8_bytes_are_read_as_replacement_characters(spark):
    # Deliberately corrupt the text by appending an invalid UTF-8 byte.
    docs = make_documents(spark, [(1, "thing ")]).withColumn(
        "text", F.concat("text", F.unhex(F.lit("FF")).cast("string"))
    )
    tokens = corpus_pipeline.tokenize(
        spark, corpus_pipeline.keep_known_languages(spark, docs, ""), ""
    )
    expected = corpus_pipeline.tokenize(
        spark, make_documents(spark, [(1, "thing \ufffd")]), ""
    )
    assert tokens.first().ids == expected.first().ids


def test_pipeline_deduplicates_and_tokenizes_sample(spark, sample_dir):
    tokens = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )
    deduplicated_ids = {
        row.doc_id
        for row in queries.exact_copy_groups(spark, sample_dir).filter("kept").collect()
    }
    assert {row.doc_id for row in tokens} <= deduplicated_ids and len(tokens) > len(
        deduplicated_ids
    )
    assert min(row.n_tokens for row in tokens) > 0
