"""Pruning of a stored candle table to the symbols and time slices that a batch can affect."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.calendar import SLICE_DAYS, slice_start, time_slice
from wickline.operators.joins import fits_broadcast, lookup_join
from wickline.scratch import checkpoint

# Conservative size of a (symbol, slice) pair, excluding the symbol string; also covers approx_count_distinct error.
_PAIR_BYTES = 48
_SLICE_BYTES = 4
_MAX_PUSHED_RANGES = 16

# When there are too many symbols to broadcast, they are hashed into this many buckets of four numbers each.
_SYMBOL_GROUPS = 2**20

# Spark overflows when it pushes an extreme timestamp bound down to Parquet.
_MAX_PUSHED_SLICE = 1_000_000


@dataclass(frozen=True)
class Footprint:
    """The time slices in which a batch has rows, by symbol (`per_symbol`) and across all symbols (`slices`).

    Only `slices` is collected to the driver, and its size is bounded by the date range. `margins` is the number of
    padding slices before and after each slice. `per_group` returns a coarser table of bounded size, with one
    bitmask per symbol hash bucket, indexed by slice modulo 64.
    """

    per_symbol: DataFrame | None
    per_group: Callable[[], DataFrame]
    slices: frozenset[int]
    size_in_bytes: int
    margins: tuple[int, int] = (0, 0)

    @classmethod
    def of(cls, batch: DataFrame) -> "Footprint":
        """Build the footprint of `batch`. The batch is read now and on each use, so checkpoint it if it is expensive."""
        sliced = batch.select("symbol", "ts", time_slice("ts").alias("slice")).dropna()
        estimated_bytes = F.approx_count_distinct("symbol") * (
            F.max(F.octet_length("symbol")) + _PAIR_BYTES
        )
        bytes_per_slice = dict(sliced.groupBy("slice").agg(estimated_bytes).collect())
        span = F.min("ts").alias("span_start"), F.max("ts").alias("span_end")
        per_symbol = sliced.groupBy("symbol").agg(
            F.collect_set("slice").alias("_slices"), *span
        )

        def build_bucket_bitmasks() -> DataFrame:
            slice_bits = F.expr("bit_or(shiftleft(1L, pmod(slice, 64))) AS _slice_bits")
            return checkpoint(
                sliced.groupBy(_symbol_group().alias("_group")).agg(slice_bits, *span)
            )

        return cls(
            per_symbol,
            cache(build_bucket_bitmasks),
            frozenset(bytes_per_slice),
            sum(bytes_per_slice.values()),
        )

    def widened(self, days_before: int = 0, days_after: int = 0) -> "Footprint":
        return replace(
            self, margins=(-(-days_before // SLICE_DAYS), -(-days_after // SLICE_DAYS))
        )

    def in_any_symbol(self) -> "Footprint":
        """Return a footprint that filters on time only, for reads whose symbols are matched later."""
        return replace(self, per_symbol=None)

    def reached_slices(self) -> list[int]:
        before, after = self.margins
        return sorted(
            {
                slice_id + offset
                for slice_id in self.slices
                for offset in range(-before, after + 1)
            }
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to a superset of the rows in the footprint, ahead of a join by key. Does not shuffle.

        The time ranges are pushed down to the Parquet scan. If there are too many symbols to broadcast, they are
        matched by hash bucket.
        """
        if self.per_symbol is None:
            return df.filter(self._in_time_ranges())
        return self.near(df).select(*df.columns)

    def near(self, df: DataFrame) -> DataFrame:
        """Approximate `attach` without a shuffle. May keep extra whole slices of a symbol and return wider spans."""
        if fits_broadcast(df.sparkSession, self._widened_size()):
            return self.attach(df)
        before, after = self.margins
        rotated = "shiftleft(_slice_bits, pmod(step, 64)) | shiftrightunsigned(_slice_bits, pmod(-step, 64))"
        padded_bits = F.expr(
            f"aggregate(sequence({-before}, {after}), 0L, (bits, step) -> bits | {rotated})"
        )
        buckets = F.broadcast(self.per_group().withColumn("_slice_bits", padded_bits))
        matched = df.filter(self._in_time_ranges()).join(
            buckets, _symbol_group() == F.col("_group")
        )
        is_bit_set = F.getbit("_slice_bits", F.pmod(time_slice("ts"), F.lit(64))) == 1
        return matched.filter(is_bit_set).drop("_group", "_slice_bits")

    def attach(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows in the footprint, adding each symbol's batch time range: `span_start`, `span_end`."""
        before, after = self.margins
        padded_slices = F.array_distinct(
            F.flatten(
                F.transform(
                    "_slices",
                    lambda slice_id: F.sequence(slice_id - before, slice_id + after),
                )
            )
        )
        symbols = self.per_symbol.withColumn("_slices", padded_slices)
        matched = lookup_join(
            df.filter(self._in_time_ranges()),
            symbols,
            "symbol",
            size=self._widened_size(),
        )
        return matched.filter(F.array_contains("_slices", time_slice("ts"))).drop(
            "_slices"
        )

    def _widened_size(self) -> int:
        return (
            self.size_in_bytes
            + self.size_in_bytes * _SLICE_BYTES * sum(self.margins) // _PAIR_BYTES
        )

    def _in_time_ranges(self) -> Column:
        """Build a predicate covering the slices with at most `_MAX_PUSHED_RANGES` ranges, split at the widest gaps."""
        slices = self.reached_slices()
        gaps = [
            (left, right) for left, right in zip(slices, slices[1:]) if right > left + 1
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : _MAX_PUSHED_RANGES - 1
        ]
        bounds = sorted(
            [
                *slices[:1],
                *slices[-1:],
                *(bound for gap in widest_gaps for bound in gap),
            ]
        )
        return reduce(or_, map(_in_slices, bounds[::2], bounds[1::2]), F.lit(False))


def _symbol_group() -> Column:
    return F.when(
        F.isnotnull("symbol"), F.pmod(F.xxhash64("symbol"), F.lit(_SYMBOL_GROUPS))
    )


def _in_slices(first: int, last: int) -> Column:
    if max(-first, last) > _MAX_PUSHED_SLICE:
        return time_slice("ts").between(first, last)
    return (F.col("ts") >= slice_start(first)) & (F.col("ts") < slice_start(last + 1))
