"""A Bloom filter for detecting potentially duplicate hashes.

Each hash sets four bits in a single 64-bit word, one per 16-bit lane. The filter tracks two bitmaps: bits set at
least once and bits set at least twice. Filters are merged word by word, and bits present in both count as set twice.
Every bit of a duplicate hash ends up set twice, so there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.scratch import materialize

MAX_BROADCAST_WORDS = 1 << 21

_PROBES, _PROBE_BITS = 4, 4
_ROWS_PER_WORD = 2
_MAX_SHARD_WORDS = 1 << 19
_LAYERS = ("word", "once", "twice")


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """The set-twice bitmap of a filter with `size` words, compacted into a table of at most `slots` rows."""

    words: DataFrame
    size: int
    slots: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by `hash` into (definitely unique, duplicate candidates) without a shuffle."""
        probed_df = df.join(
            F.broadcast(self.words),
            _word_index(self.size) % self.slots == F.col("slot"),
            "left",
        )
        is_candidate = F.col("twice").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
        return probed_df.filter(~is_candidate).select(*df.columns), probed_df.filter(
            is_candidate
        ).select(*df.columns)


def build_duplicate_filter(
    df: DataFrame, max_words: int = MAX_BROADCAST_WORDS
) -> DuplicateBloomFilter:
    """Build a filter from the non-null 64-bit `hash` column.

    The filter is sized at 32 bits per row and is never collected in full: each task shuffles the words it updated
    to the shard that merges them. Only words that can indicate a duplicate are kept. Word indices wrap modulo
    `max_words`, which caps the broadcast size at the cost of more false positives.
    """
    num_words = max(1, df.count() // _ROWS_PER_WORD)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words_per_shard = min(_MAX_SHARD_WORDS, num_words // num_partitions + 1)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = (column.to_numpy() for column in batch.columns)
            layers = merge_words(word_indices, masks, np.zeros_like(masks))
            shards, starts = np.unique(layers[0] // words_per_shard, return_index=True)
            shard_arrays = [
                pa.ListArray.from_arrays(np.append(starts, len(layer)), layer)
                for layer in layers
            ]
            yield pa.record_batch([shards, *shard_arrays], ["shard", *_LAYERS])

    def merge_shard(partials: pa.Table) -> pa.Table:
        word_indices, _, twice = merge_words(
            *(partials[name].combine_chunks().flatten().to_numpy() for name in _LAYERS)
        )
        may_have_duplicate = np.bitwise_count(twice.view(np.uint64)) >= _PROBES
        return pa.table(
            {
                "slot": word_indices[may_have_duplicate] % max_words,
                "twice": twice[may_have_duplicate],
            }
        )

    partials_df = df.select(
        _word_index(num_words).alias("word"), _bit_mask().alias("bits")
    ).mapInArrow(
        build_partial_filters,
        "shard long, word array<long>, once array<long>, twice array<long>",
    )
    merged_df = partials_df.groupBy("shard").applyInArrow(
        merge_shard, "slot long, twice long"
    )
    return DuplicateBloomFilter(
        materialize(merged_df.groupBy("slot").agg(F.bit_or("twice").alias("twice"))),
        num_words,
        max_words,
    )


def merge_words(
    word_indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries pairwise until one remains per word index. The result is sorted by word index."""
    order = np.argsort(word_indices)
    word_indices, once, twice = word_indices[order], once[order], twice[order]
    while True:
        right = np.flatnonzero(
            (np.arange(len(word_indices)) - np.searchsorted(word_indices, word_indices))
            % 2
        )
        if not len(right):
            return word_indices, once, twice
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        word_indices, once, twice = (
            np.delete(layer, right) for layer in (word_indices, once, twice)
        )


def _word_index(num_words: int) -> Column:
    return F.shiftrightunsigned("hash", _PROBES * _PROBE_BITS) % num_words


def _bit_mask() -> Column:
    lane_width = 1 << _PROBE_BITS
    positions = (
        f"{probe * lane_width} + int(hash >> {probe * _PROBE_BITS} & {lane_width - 1})"
        for probe in range(_PROBES)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
