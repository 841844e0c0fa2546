"""Exact top-k search by inner product, using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and every block is
searched against every shard. Each shard sorts its vectors by every dimension. A query scans these lists in the
direction given by the sign of each component and scores every vector it encounters. The values at the current depth
give an upper bound on the score of all unseen vectors, so the scan stops once that bound falls below the k-th best
score. The per-shard results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

SHARD_VALUES = 1 << 21
QUERY_BLOCK_SIZE = 4096

_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: float) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    values = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "vector",
    exclude_own_id: bool = False,
    shard_values: int = SHARD_VALUES,
    block_queries: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return up to `k` top candidates per query as (query_id, rank, vec_id, score), breaking ties by smaller id.

    Ids and components are integers. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded. Duplicate candidate rows count separately; queries are deduplicated by id, keeping the smallest
    vector. Scores are clamped to the int64 range. Each shard holds at most about `shard_values` components.
    """
    if k < 1:
        raise ValueError("k must be positive")
    candidates = _filter_valid_vectors(candidates, vec_id, vector)
    queries = (
        _filter_valid_vectors(queries, vec_id, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_values = candidates.agg(F.count("*") * F.max(F.size("vector"))).first()[0] or 0
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    partition_counts = {
        "block": num_blocks,
        "shard": max(
            math.ceil(num_values / shard_values), math.ceil(num_cores / num_blocks)
        ),
    }

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        replica_ids = F.explode(
            F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))
        )
        df = df.withColumn(
            partition_col,
            F.pmod(F.hash("id", "vector"), F.lit(partition_counts[partition_col])),
        )
        return df.withColumn(replica_col, replica_ids).groupBy("shard", "block")

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, exclude_own_id)

    cogrouped = partition_and_replicate(queries, "block", "shard").cogroup(
        partition_and_replicate(candidates, "shard", "block")
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class SortedLists:
    """Vectors and their ids, with row indices sorted by each dimension in descending and ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self.lists = np.vstack([ascending[:, ::-1], ascending])

    def top(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids, their scores, and the depth to which the lists were scanned.

        The search continues when the upper bound equals the k-th score, since a tied vector may have a smaller id.
        """
        dimensions = np.arange(len(query))
        list_indices = dimensions + len(query) * (query < 0)
        unseen = self.ids != excluded_id
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        depth = 0
        while unseen.any():
            chunk = self.lists[list_indices, depth : 2 * depth + k]
            depth += chunk.shape[1]
            in_chunk = np.zeros_like(unseen)
            in_chunk[chunk] = True
            rows = np.flatnonzero(in_chunk & unseen)
            unseen[rows] = False

            ids = np.append(ids, self.ids[rows])
            scores = np.append(scores, _clip_to_int64(self.vectors[rows] @ query))
            ids, scores = _select_top_k(ids, scores, k)
            upper_bound = _clip_to_int64(
                self.vectors[chunk[:, -1], dimensions][None] @ query
            )[0]
            if len(ids) == k and upper_bound < scores[-1]:
                break
        return ids, scores, depth


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_block.num_rows and shard.num_rows:
        queries, vectors = _to_padded_matrices(
            query_block["vector"].combine_chunks(), shard["vector"].combine_chunks()
        )
        index = SortedLists(shard["id"].to_numpy(), vectors)
        for query_id, query in zip(query_block["id"].to_pylist(), queries, strict=True):
            ids, scores, _ = index.top(query, k, query_id if exclude_own_id else None)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_padded_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert list arrays to zero-padded matrices of equal width, using Python integers if a score could overflow."""
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = []
    for vectors, row_lengths in zip(arrays, lengths, strict=True):
        matrices.append(np.zeros((len(vectors), width), np.int64))
        matrices[-1][
            np.arange(width) < row_lengths[:, None]
        ] = vectors.flatten().to_numpy()
    max_abs_score = width * math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    return (
        matrices
        if max_abs_score <= _INT64_INFO.max
        else [matrix.astype(object) for matrix in matrices]
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, ~scores))[:k]
    return ids[order], scores[order]


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
