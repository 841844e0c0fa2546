import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from wickline.llm import bloom, exact_copies, queries

LONG_TEXT = generate_text(1, 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (3, "a"),
    (None, "a"),
    (4, "A"),
    (5, "a "),
    (None, "b"),
    (6, LONG_TEXT),
    (7, LONG_TEXT),
]


def test_sample_duplicate_groups_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_copy_groups(spark, sample_dir),
        run_sql("exact_copy_groups", sample_dir),
    )


@pytest.mark.parametrize("max_filter_words", [bloom.MAX_BROADCAST_WORDS, 1])
def test_deduplicates_edge_case_rows_regardless_of_bloom_filter_size(
    spark, max_filter_words
):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    expected_groups = [
        (2, 2, False),
        (2, 2, True),
        (3, 3, True),
        (3, 3, True),
        (3, 3, False),
        (4, 1, True),
        (5, 1, True),
    ]
    expected_groups += [(None, 1, True), (7, 2, False), (7, 2, True)]
    expected = Counter(
        (doc_id, *group, hashlib.sha256((text or "").encode()).hexdigest())
        for (doc_id, text), group in zip(EDGE_CASE_ROWS, expected_groups, strict=True)
    )
    assert (
        Counter(
            map(
                tuple,
                exact_copies.group_duplicates(
                    docs, max_filter_words=max_filter_words
                ).collect(),
            )
        )
        == expected
    )

    deduplicated_df = exact_copies.drop_duplicates(
        docs, max_filter_words=max_filter_words
    )
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 3, 4, 5, None, 7]
    )


def test_bloom_filter_flags_all_duplicates_and_most_unique_rows_skip_shuffle(spark):
    value = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 29_700)
    df = spark.range(30_000, numPartitions=5).select(
        value.alias("value"), F.xxhash64(value).alias("hash")
    )
    unique_df, candidates_df = bloom.build_duplicate_filter(df).split(df)
    counts, candidate_counts = (
        Counter(frame.toArrow()["value"].to_pylist()) for frame in (df, candidates_df)
    )
    duplicates = {value for value, count in counts.items() if count > 1}
    assert duplicates <= set(candidate_counts) and len(candidate_counts) - len(
        duplicates
    ) < 0.005 * len(counts)
    assert unique_df.count() == 30_000 - candidate_counts.total()
    assert (
        "hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_copies.group_duplicates(make_documents(spark, [])).isEmpty()
