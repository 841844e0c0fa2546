"""Hamming-distance self-join for 64-bit fingerprints: bucket by Golay key, then verify the candidate pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm import golay
from wickline.operators.joins import lookup_join
from wickline.scratch import materialize

SLICE_ROWS = 1024

_SAMPLES_PER_SLICE = 32
_KEY_BATCH_SIZE = 2048
_VERIFIED_AT_ONCE = 1 << 18


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return (node, other) edges that connect distinct `fingerprint` values into the same components as all close pairs.

    To handle skew, buckets over roughly `slice_rows` rows are split into slices, with one tile per pair of slices.
    This spreads large near-duplicate clusters across tasks without missing pairs. Tasks emit spanning forests, not pairs.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys cover distances from 0 to {golay.MAX_DISTANCE}, not {max_distance}"
        )
    sample_interval = max(1, slice_rows // _SAMPLES_PER_SLICE)
    sampled_df = _explode_bucket_keys(
        fingerprints.filter(
            F.pmod(F.xxhash64("fingerprint"), F.lit(sample_interval)) == 0
        )
    )
    skewed_keys_df = (
        sampled_df.groupBy("key")
        .agg(F.ceil(F.count("*") * sample_interval / slice_rows).alias("slices"))
        .filter("slices > 1")
    )
    entries_df = lookup_join(
        _explode_bucket_keys(fingerprints),
        materialize(skewed_keys_df),
        "key",
        "left",
        skewed_like=sampled_df,
    )

    num_slices = F.coalesce("slices", F.lit(1))
    row_slice = F.pmod(F.hash("fingerprint"), num_slices)
    partner_slice = F.col("partner")
    tiles_df = entries_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_slices - 1))
    ).select(
        "key",
        (
            F.least(row_slice, partner_slice) * num_slices
            + F.greatest(row_slice, partner_slice)
        ).alias("tile"),
        "fingerprint",
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            edges = np.empty((2, 0), np.int64)
            for pairs in _find_close_pairs(*rows, max_distance):
                edges = to_star_edges(np.hstack([edges, pairs]))
            yield pa.record_batch(list(edges), ["node", "other"])

    partitioned_df = tiles_df.repartition("key", "tile").sortWithinPartitions(
        "key", "tile"
    )
    return partitioned_df.mapInArrow(verify_candidates, "node long, other long")


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
    star_edges = np.stack([nodes, nodes[root]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def _explode_bucket_keys(fingerprints: DataFrame) -> DataFrame:
    """Explode fingerprints into (key, fingerprint) rows, repartitioning first because the row count grows about 100x."""

    def expand_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _KEY_BATCH_SIZE):
                entries = golay.bucket_keys(
                    batch["fingerprint"].slice(start, _KEY_BATCH_SIZE).to_numpy()
                )
                yield pa.record_batch(list(entries), ["key", "fingerprint"])

    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    return partitioned_df.mapInArrow(expand_keys, "key long, fingerprint long")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (key, tile, fingerprint) rows into 3 x n arrays without splitting a tile across batches."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in buffer) >= _VERIFIED_AT_ONCE:
            rows = np.hstack(buffer)
            last_tile_start = np.argmax((rows[:2] == rows[:2, -1:]).all(axis=0))
            buffer = [rows[:, last_tile_start:]]
            yield rows[:, :last_tile_start]
    if buffer:
        yield np.hstack(buffer)


def _find_close_pairs(
    key: np.ndarray, tile: np.ndarray, fingerprint: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs within `max_distance` by comparing each tile's rows at increasing offsets, vectorized across tiles."""
    group_ids = np.cumsum(
        (np.diff(key, prepend=-1) != 0) | (np.diff(tile, prepend=-1) != 0)
    )
    remaining_rows = (
        np.cumsum(np.bincount(group_ids))[group_ids] - np.arange(len(group_ids)) - 1
    )
    bits = fingerprint.view(np.uint64)
    active_rows = np.flatnonzero(remaining_rows)
    offset = 1
    buffer, num_buffered = [], 0
    while len(active_rows):
        matches = active_rows[
            np.bitwise_count(bits[active_rows] ^ bits[active_rows + offset])
            <= max_distance
        ]
        buffer.append(np.stack([matches, matches + offset]))
        active_rows = active_rows[remaining_rows[active_rows] > offset]
        offset = offset + 1
        num_buffered = num_buffered + len(matches)
        if num_buffered >= _VERIFIED_AT_ONCE or not len(active_rows):
            pair_indices = np.hstack(buffer)
            pairs = fingerprint[pair_indices]
            yield pairs[:, golay.canonical_bucket_key(*pairs) == key[pair_indices[0]]]
            buffer, num_buffered = [], 0
