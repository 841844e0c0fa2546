"""Per-row rolling median over a trailing time window."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.calendar import DAY_MICROS, SLICE_DAYS, time_slice

SUMMARY_POINTS = 512

_POINTS_PER_BATCH = 1 << 15


def trailing_median(
    df: DataFrame,
    value_col: str,
    window_days: int,
    *,
    summary_points: int = SUMMARY_POINTS
) -> DataFrame:
    """Return (symbol, ts, observations, median) over the non-null values from `ts` minus `window_days` to `ts`.

    Each symbol's history is split into time slices. A slice's group holds its own rows and those of the slice where
    its windows start. Each slice in between is reduced to a quantile summary: the minimum and row count of each of
    `summary_points` equal-frequency buckets. The median's rank error is less than 1 / `summary_points` of the
    window, and zero if no slice has more than `summary_points` rows. `observations` is always exact.
    """
    slice_days = math.gcd(SLICE_DAYS, window_days)
    slices_per_window = window_days // slice_days
    slice_micros = slice_days * DAY_MICROS
    points = df.select(
        "symbol",
        "ts",
        time_slice("ts", slice_days).alias("slice"),
        F.col(value_col).cast("double"),
    )

    # `place` is the sort key within a group: the replicated window-start slice, the summaries, then the slice itself.
    step = F.col("step")
    offset = F.pmod(F.unix_micros("ts"), F.lit(slice_micros))
    raw_points = points.withColumn(
        "step", F.explode(F.lit([0, slices_per_window]))
    ).select(
        "symbol",
        (F.col("slice") + step).alias("slice"),
        F.when(step == 0, offset + slice_micros + 1).otherwise(offset).alias("place"),
        F.when(step == 0, F.unix_micros("ts")).alias("at"),
        F.array(value_col).alias("values"),
        F.array(F.isnotnull(value_col).cast("long")).alias("weights"),
    )
    bucket = F.ntile(summary_points).over(
        Window.partitionBy("symbol", "slice").orderBy(value_col)
    )
    buckets = (
        points.dropna(subset=[value_col])
        .withColumn("share", bucket)
        .groupBy("symbol", "slice", "share")
    )
    summaries = (
        buckets.agg(
            F.struct(
                F.min(value_col).alias("values"), F.count("*").alias("weights")
            ).alias("point")
        )
        .groupBy("symbol", "slice")
        .agg(F.collect_list("point").alias("points"))
        .withColumn(
            "step",
            F.explode(F.lit(list(range(1, slices_per_window))).cast("array<int>")),
        )
        .select(
            "symbol",
            F.col("slice") + step,
            F.lit(slice_micros),
            F.lit(None),
            "points.values",
            "points.weights",
        )
    )

    def compute_partition_medians(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_group(batches):
            yield from _compute_window_medians(groups, slice_micros).to_batches()

    sorted_df = (
        raw_points.union(summaries)
        .repartition("symbol", "slice")
        .sortWithinPartitions("symbol", "slice", "place")
    )
    medians = sorted_df.mapInArrow(
        compute_partition_medians,
        "symbol string, at long, observations long, median double",
    )
    return medians.select(
        "symbol", F.timestamp_micros("at").alias("ts"), "observations", "median"
    )


def _is_group_start(table: pa.Table) -> np.ndarray:
    key_changed = pc.or_(
        *(
            pc.not_equal(table[name][1:], table[name][:-1])
            for name in ("symbol", "slice")
        )
    )
    return np.append(True, key_changed.to_numpy())


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables of about `_POINTS_PER_BATCH` points without splitting a group."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        group_starts = np.flatnonzero(_is_group_start(table))[1:]
        point_offsets = batch["values"].offsets.to_numpy()[group_starts]
        start = 0
        for stop in group_starts[
            np.diff(point_offsets // _POINTS_PER_BATCH, prepend=-1) > 0
        ]:
            yield pa.concat_tables([*pending, table[start:stop]])
            pending, start = [], stop
        pending.append(table[start:])
    if pending:
        yield pa.concat_tables(pending)


def _compute_window_medians(groups: pa.Table, slice_micros: int) -> pa.Table:
    """Compute window medians by mapping all groups onto one sorted axis, where each window is a contiguous range."""
    values, weights = (groups[name].combine_chunks() for name in ("values", "weights"))
    axis = (
        np.cumsum(_is_group_start(groups)) * (2 * slice_micros + 1)
        + groups["place"].to_numpy()
    )
    point_offsets = np.append(0, np.cumsum(values.value_lengths().to_numpy()))
    query_indices = np.flatnonzero(groups["at"].is_valid().to_numpy())
    start = point_offsets[axis.searchsorted(axis[query_indices] - slice_micros - 1)]
    stop = point_offsets[query_indices + 1]
    weight, median = _range_medians(
        *(array.flatten().to_numpy(False) for array in (values, weights)), start, stop
    )
    result_cols = {"observations": weight, "median": pa.array(median, mask=weight == 0)}
    return pa.table(
        {name: groups[name].take(query_indices) for name in ("symbol", "at")}
        | result_cols
    )


def _range_medians(
    values: np.ndarray, weights: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and the lower weighted median of each range `values[start:stop]`.

    Traverses a wavelet matrix for all ranges at once, resolving one bit of each median's rank per level.
    """
    sort_order = np.argsort(values, kind="stable")
    ranks = np.argsort(sort_order)
    cumulative_weight = np.concatenate(([0], np.cumsum(weights)))
    range_weight = cumulative_weight[stop] - cumulative_weight[start]
    target_weight = (range_weight + 1) // 2
    median_ranks = np.zeros(len(start), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        is_low = (ranks >> bit) & 1 == 0
        low_count = np.concatenate(([0], np.cumsum(is_low)))
        low_weight = np.concatenate(([0], np.cumsum(weights * is_low)))
        range_low_weight = low_weight[stop] - low_weight[start]
        in_high_half = target_weight > range_low_weight
        target_weight -= range_low_weight * in_high_half
        median_ranks += in_high_half * (1 << bit)
        start = np.where(
            in_high_half, low_count[-1] + start - low_count[start], low_count[start]
        )
        stop = np.where(
            in_high_half, low_count[-1] + stop - low_count[stop], low_count[stop]
        )
        partition_order = np.argsort(~is_low, kind="stable")
        ranks = ranks[partition_order]
        weights = weights[partition_order]
    return range_weight, values[sort_order[median_ranks]]
