import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import run_sql, table, with_conflicting_columns
from wickline.llm import queries, top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidates, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (sum(map(math.prod, zip(query, vector))), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        top_scores = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return sorted(results)


def test_sample_results_match_reference_sql(spark, large_sample_dir):
    result_df = queries.best_inner_products(spark, large_sample_dir)
    assert_same_rows(result_df, run_sql("best_inner_products", large_sample_dir))


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_search_matches_brute_force_with_ties_across_shards_and_blocks(spark, k):
    rows = list(enumerate(np.random.default_rng(k).integers(-2, 3, (300, 3)).tolist()))
    rows += [
        (300, [0, 0, 0]),
        (301, []),
        (302, [1]),
        (303, [1, 1, 1, 9]),
        rows[0],
        rows[0],
    ]
    query_rows = rows[280:-1]
    invalid_rows = [(None, [9, 9, 9]), (400, None), (401, [9, None, 9])]
    input_dfs = (
        with_conflicting_columns(table(spark, VECTOR_SCHEMA, valid_rows + invalid_rows))
        for valid_rows in (query_rows * 2, rows)
    )
    result_df = top_k.search(
        *input_dfs, k, exclude_own_id=True, shard_values=400, block_queries=10
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_rows, rows, k
    )


def test_search_stops_early_when_upper_bound_cannot_beat_kth_score():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    query = np.array([3, -2])
    _, scores, depth = top_k.SortedLists(np.arange(20_000), vectors).top(query, 5)
    assert list(scores) == sorted(vectors @ query, reverse=True)[:5] and depth < 1000


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    vectors = [[-0.0001, 0.5], None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    quantized_df = table(spark, "embedding array<float>", zip(vectors)).select(
        top_k.quantize("embedding", 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [-1, 512],
        None,
        None,
        None,
        None,
    ]


def test_large_scores_are_exact_and_clamped_on_overflow(spark):
    queries_df = table(spark, VECTOR_SCHEMA, [(0, [2**40, 2**40, 1])])
    candidates_df = table(
        spark,
        VECTOR_SCHEMA,
        [(1, [2**40, -(2**40), 3]), (2, [2**40, 0, 0]), (3, [2**20, 0, 1])],
    )
    actual = sorted(top_k.search(queries_df, candidates_df, 3).collect())
    assert [row[2:] for row in actual] == [(2, 2**63 - 1), (3, 2**60 + 1), (1, 3)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = table(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        top_k.search(non_empty_df, empty_df, 3).collect()
        == top_k.search(empty_df, non_empty_df, 3).collect()
        == []
    )
