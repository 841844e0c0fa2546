"""Detection of co-moving symbols using locality-sensitive hashing (LSH) to avoid an all-pairs comparison.

Random hyperplanes map each return series to a sketch of sign bits, and two series agree on a bit with
probability 1 - angle / pi (Charikar, "Similarity estimation techniques from rounding algorithms",
2002). A pair becomes a candidate only if it matches on a whole band of bits and nearly matches on a
longer fingerprint. Each candidate is then verified exactly, so there are no false positives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.models.series import (
    build_calendar,
    filter_informative_series,
    build_return_series,
    to_matrix,
)
from wickline.operators.joins import lookup_join
from wickline.scratch import checkpoint

_FINGERPRINT_WORDS = 8
_FINGERPRINT_BITS = 64 * _FINGERPRINT_WORDS
_SKETCH_ROWS = 1_024
_PAIRS_PER_CELL = 8_192


def find_comoving_pairs(
    candles: DataFrame,
    threshold: float = 0.9,
    min_returns: int = 120,
    miss_rate: float = 0.002,
    tile_size: int = 512,
) -> DataFrame:
    """Return (symbol_a, symbol_b, similarity) where clipped log returns have cosine similarity >= `threshold`.

    A pair exactly at the threshold is missed with probability `miss_rate`, and more similar pairs far less often.
    The number of bits per band grows with the number of symbols to keep random collisions rare.
    """
    series = checkpoint(
        filter_informative_series(build_return_series(candles), min_returns)
    )
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    band_bits = max(10, series.count().bit_length() + 2)
    num_bands = math.ceil(-math.log(miss_rate) / bit_match_prob**band_bits)
    candidates = _find_candidate_pairs(
        checkpoint(_compute_sketches(series, num_bands, band_bits)),
        bit_match_prob,
        tile_size,
    )
    return _with_cosine_similarity(checkpoint(candidates), series).filter(
        F.col("similarity") >= threshold
    )


def _compute_sketches(series: DataFrame, num_bands: int, band_bits: int) -> DataFrame:
    """Return (symbol, fingerprint, buckets). Hyperplane components are seeded by date for consistency across tasks."""
    num_bits = _FINGERPRINT_BITS + num_bands * band_bits

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calendar = build_calendar(batch)
            hyperplanes = np.stack(
                [
                    np.random.default_rng(int(day) % 2**32).standard_normal(
                        num_bits, "f"
                    )
                    for day in calendar
                ]
            )
            for start in range(0, batch.num_rows, _SKETCH_ROWS):
                chunk = batch.slice(start, _SKETCH_ROWS)
                signs = to_matrix(chunk, calendar).astype("f") @ hyperplanes > 0
                fingerprints = np.packbits(signs[:, :_FINGERPRINT_BITS], axis=1).view(
                    np.int64
                )
                band_hashes = signs[:, _FINGERPRINT_BITS:].reshape(
                    -1, num_bands, band_bits
                ) @ (1 << np.arange(band_bits))
                buckets = band_hashes + (np.arange(num_bands) << band_bits)
                yield pa.record_batch(
                    {
                        "symbol": chunk["symbol"],
                        "fingerprint": list(fingerprints),
                        "buckets": list(buckets),
                    }
                )

    return series.mapInArrow(
        sketch_batches, "symbol string, fingerprint array<long>, buckets array<long>"
    )


def _find_candidate_pairs(
    sketches: DataFrame, bit_match_prob: float, tile_size: int
) -> DataFrame:
    """Return the distinct pairs that share a bucket and whose fingerprints are close in Hamming distance.

    Many near-duplicates can skew one bucket. Large buckets are split into tiles of about `tile_size` members,
    and each pair of tiles has its own join key, so no task processes the whole bucket. Pairs that already
    collided in the previous band are skipped, so duplicates are emitted once rather than once per band.
    """
    members = sketches.select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    ).select(
        "symbol",
        "fingerprint",
        "bucket",
        F.get("buckets", F.col("band") - 1).alias("bucket_before"),
    )
    tile_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    members = lookup_join(
        members, checkpoint(tile_counts.filter("tiles > 1")), "bucket", "left"
    ).fillna({"tiles": 1})
    members = members.withColumn("own", F.pmod(F.xxhash64("symbol"), "tiles"))
    members = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )

    def build_join_side(suffix: str, tile_a: str, tile_b: str) -> DataFrame:
        projected = members.select(
            "bucket", tile_a, tile_b, "symbol", "bucket_before", "fingerprint"
        )
        return projected.toDF(
            "bucket", "tile_a", "tile_b", f"symbol_{suffix}", f"before_{suffix}", suffix
        )

    def hamming_distance(word_index: int) -> Column:
        return F.bit_count(F.col("a")[word_index].bitwiseXOR(F.col("b")[word_index]))

    expected_distance = _FINGERPRINT_BITS * (1 - bit_match_prob)
    is_similar = sum(
        map(hamming_distance, range(_FINGERPRINT_WORDS))
    ) <= expected_distance + 4 * math.sqrt(expected_distance * bit_match_prob)
    collisions = build_join_side("a", "own", "other").join(
        build_join_side("b", "other", "own").hint("merge"),
        ["bucket", "tile_a", "tile_b"],
    )
    new_collisions = collisions.filter(
        "(before_a IS NULL OR before_a != before_b) AND symbol_a < symbol_b"
    )
    return new_collisions.filter(is_similar).select("symbol_a", "symbol_b").distinct()


def _with_cosine_similarity(candidates: DataFrame, series: DataFrame) -> DataFrame:
    """Add the exact cosine `similarity` of each candidate pair.

    Pairs are hash-partitioned into a square grid by their two symbols. Each series is sent once to each cell that
    needs it, so a series in a large cluster is replicated a few times in the shuffle rather than once per pair.
    """
    grid_width = math.isqrt(candidates.count() // _PAIRS_PER_CELL) + 1
    row, column = (
        F.pmod(F.xxhash64(name), F.lit(grid_width)) for name in ("symbol_a", "symbol_b")
    )
    cell = row * grid_width + column
    pairs = candidates.withColumn("cell", cell)
    cell_symbols = candidates.select(
        cell.alias("cell"), F.explode(F.array("symbol_a", "symbol_b")).alias("symbol")
    )
    cogrouped = pairs.groupBy("cell").cogroup(
        cell_symbols.distinct().join(series, "symbol").groupBy("cell")
    )
    return cogrouped.applyInArrow(
        _compute_cosines, "symbol_a string, symbol_b string, similarity double"
    )


def _compute_cosines(pairs: pa.Table, series: pa.Table) -> pa.Table:
    returns = to_matrix(series, build_calendar(series))
    squared_norms = np.vecdot(returns, returns)
    a, b = (
        pc.index_in(pairs[name], series["symbol"]).to_numpy()
        for name in ("symbol_a", "symbol_b")
    )
    cosines = np.vecdot(returns[a], returns[b]) / np.sqrt(
        squared_norms[a] * squared_norms[b]
    )
    return pairs.select(["symbol_a", "symbol_b"]).append_column(
        "similarity", pa.array(cosines)
    )
