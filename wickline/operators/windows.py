"""Skew-resistant trailing and running aggregates per symbol.

`Window.partitionBy("symbol")` has two problems at scale: a hot symbol is sorted by a single task,
and a sliding frame is recomputed for every row, which is quadratic in the window size.
These operators split each symbol's history into time slices instead. Rows are aggregated only within
their own slice, using expanding frames with constant cost per row. The contribution of other slices is computed
from a table with one summary per slice, and is prepended to each slice as an extra row: the carry row.

The input is read again for the summaries and counted to size the tasks, so checkpoint it if it is expensive.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.calendar import DAY_MICROS, SLICE_DAYS, YEAR_DAYS, time_slice
from wickline.functions.values import first_non_null, last_non_null
from wickline.operators.partitions import repartition_by_size, rows_per_task

# A symbol's slices are assigned round-robin to this many lanes (shuffle buckets), so slices 52 weeks apart share one.
_LANES = YEAR_DAYS // SLICE_DAYS
_LANE_SLICE_KEY = ["symbol", "_lane", "_slice"]

# A symbol is hot if it exceeds this fraction of a task's rows, or the size of an average shuffle partition.
_HOT_SYMBOL_SHARE = 0.25


@dataclass(frozen=True)
class WindowAggregate:
    """An `aggregate` of `value` that ignores nulls, with a function to `combine` two partial results.

    For windows longer than a slice, `aggregate` must also be valid on partial results. An order-dependent
    aggregate needs a `summary`: an equivalent expression that does not depend on row order.
    """

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    summary: Column | None = None

    def summarize(self) -> Column:
        return self.aggregate(self.value) if self.summary is None else self.summary


WindowAggregates = Mapping[str, WindowAggregate]


def max_of(value: Column) -> WindowAggregate:
    return WindowAggregate(value, F.max, F.greatest)


def min_of(value: Column) -> WindowAggregate:
    return WindowAggregate(value, F.min, F.least)


def total(value: Column) -> WindowAggregate:
    return WindowAggregate(value.cast("double"), F.sum, _add)


def count_where(condition: Column) -> WindowAggregate:
    return WindowAggregate(condition.cast("long"), F.sum, _add)


def previous(value: Column, order: str = "ts") -> WindowAggregate:
    """Return an aggregate for the previous non-null value; pass it in `before` to `with_running_aggregates`."""
    return WindowAggregate(
        value,
        partial(F.last, ignorenulls=True),
        F.coalesce,
        last_non_null(value, order),
    )


def next_non_null(value: Column, order: str = "ts") -> WindowAggregate:
    """Return an aggregate for the next non-null value; pass it in `after` to `with_running_aggregates`."""
    return WindowAggregate(
        value,
        partial(F.last, ignorenulls=True),
        F.coalesce,
        first_non_null(value, order),
    )


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def trailing(
    rows: DataFrame,
    windows: Mapping[int, WindowAggregates],
    *,
    include_current: bool = True,
    between: tuple[Column, Column] | None = None,
    slice_days: int = SLICE_DAYS,
    row_count: int | None = None,
    skewed_like: DataFrame | None = None,
    by_symbol: bool = False,
    lanes: bool = True,
) -> DataFrame:
    """Add aggregates per `symbol` over trailing windows, from `ts` minus a number of days up to `ts`.

    `windows` maps each width in days to its aggregates, keyed by output column. The window start is always
    inclusive; the end is inclusive unless `include_current` is false. (symbol, ts) must be unique.

    Every width is a whole number of slices, so a window has three parts: the tail of its oldest slice,
    the full slices summarized by the carry row, and the head of the current slice. Partial results are only
    combined, never subtracted, so rounding errors do not accumulate.

    `between` restricts the output to a start and end time, each constant within a symbol. Slices that are
    neither the head nor the tail of an output row's window are then shuffled only as summaries.

    A symbol with more rows than fit in a task would overload its lanes, so it is partitioned by slice. If all
    windows are longer than a slice, it uses one-day slices, which hold at most 86,400 candles. The names of
    these hot symbols are collected to the driver; there is at most one per task.

    Pass an approximate `row_count` to skip the count, and a cheaper DataFrame with the same hot symbols as
    `skewed_like` for skew detection. Set `by_symbol` to skip repartitioning input already partitioned by symbol.
    With `lanes` disabled, rows are replicated before the shuffle, so slices do not have to be co-located.
    """
    slice_days = math.gcd(slice_days, *windows)
    aggregate = partial(
        _aggregate_slices,
        windows=windows,
        include_current=include_current,
        between=between,
    )
    if by_symbol:
        return aggregate(rows, None, slice_days, lanes=lanes)

    row_count = rows.count() if row_count is None else row_count
    max_rows = rows_per_task(rows.sparkSession)
    hot_symbols = (
        _find_hot_symbols(rows if skewed_like is None else skewed_like, max_rows)
        if row_count > max_rows
        else {}
    )
    if not hot_symbols:
        return aggregate(rows, row_count, slice_days, lanes=lanes)
    is_hot = _symbol_in(hot_symbols)
    hot_row_count = sum(hot_symbols.values())
    regular_result = aggregate(
        rows.filter(~is_hot), row_count - hot_row_count, slice_days, lanes=lanes
    )
    replicated_count = 2 * hot_row_count
    hot_slice_days = 1 if min(windows) > slice_days else slice_days
    return regular_result.union(
        aggregate(rows.filter(is_hot), replicated_count, hot_slice_days, lanes=False)
    )


def _aggregate_slices(
    rows: DataFrame,
    row_count: int | None,
    slice_days: int,
    *,
    windows: Mapping[int, WindowAggregates],
    include_current: bool,
    between: tuple[Column, Column] | None,
    lanes: bool,
) -> DataFrame:
    """Compute `trailing` for one slice length, sizing tasks for `row_count` rows. If None, skip repartitioning."""
    aggs = {
        name: agg
        for window_aggs in windows.values()
        for name, agg in window_aggs.items()
    }
    lookbacks = {
        name: days // slice_days
        for days, window_aggs in windows.items()
        for name in window_aggs
    }
    symbol_window = Window.partitionBy("symbol").orderBy("_slice")
    carry_frames = {
        name: symbol_window.rangeBetween(1 - lookback, -1)
        for name, lookback in lookbacks.items()
        if lookback > 1
    }
    sliced, values = _with_carries(
        rows.withColumn("_slice", time_slice("ts", slice_days)), aggs, carry_frames
    )

    is_output = F.isnull("_carry")
    if between:
        first_slice, last_slice = (time_slice(bound, slice_days) for bound in between)
        slice_filters = (
            (F.col("_slice") + offset).between(first_slice, last_slice)
            for offset in {0, *lookbacks.values()}
        )
        sliced = sliced.filter(reduce(or_, slice_filters, ~is_output))
        is_output = F.col("ts").between(*between)

    head_window = _expanding_window(
        _LANE_SLICE_KEY, [F.asc_nulls_first("ts")], include_current
    )
    heads = {
        f"_head_{name}": agg.aggregate(values[name]).over(head_window)
        for name, agg in aggs.items()
    }

    def repartition(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df
            if row_count is None
            else repartition_by_size(df, row_count * len(windows), *keys)
        )

    partials = _with_heads_and_tails(
        sliced, heads, aggs, lookbacks, slice_days, repartition, lanes
    ).filter(is_output)
    results = (
        agg.combine(F.col(f"_head_{name}"), F.col(f"_tail_{name}")).alias(name)
        for name, agg in aggs.items()
    )
    return partials.select(*rows.columns, *results)


def wide_trailing(
    rows: DataFrame, windows: Mapping[int, WindowAggregates]
) -> DataFrame:
    """Compute `trailing` for many or compound aggregates, too large for one task per input split or hot symbol's lane.

    Most symbols are shuffled once, by symbol, before any sorting or replication. Hot symbols are partitioned by
    slice. Their names are collected to the driver; there are at most four per task, or one per partition.
    """
    spark, row_count = rows.sparkSession, rows.count()
    max_rows = min(
        _HOT_SYMBOL_SHARE * rows_per_task(spark),
        row_count / int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_symbols = _find_hot_symbols(rows, max_rows)
    is_hot = _symbol_in(hot_symbols)
    regular_rows = repartition_by_size(
        rows.filter(~is_hot), row_count * len(windows), "symbol"
    )
    regular_result = trailing(regular_rows, windows, by_symbol=True, lanes=False)
    if not hot_symbols:
        return regular_result
    hot_rows = rows.filter(is_hot)
    replicated_count = 2 * sum(hot_symbols.values())
    hot_slices = repartition_by_size(
        hot_rows, replicated_count, "symbol", time_slice("ts")
    )
    return regular_result.union(
        trailing(
            hot_slices,
            windows,
            row_count=replicated_count,
            skewed_like=hot_rows,
            lanes=False,
        )
    )


def with_running_aggregates(
    rows: DataFrame,
    *,
    before: WindowAggregates | None = None,
    after: WindowAggregates | None = None,
    include_current: bool = True,
    order: Sequence[str] = ("ts",),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add running aggregates over all preceding (`before`) or following (`after`) rows of the same `symbol`.

    `order` must be non-null and unique within a symbol. Its first column must be a timestamp, unless `slice_by`
    provides a slice expression that is non-decreasing in that order.
    """
    before, after = before or {}, after or {}
    aggs = {**before, **after}
    directions = {
        name: F.asc_nulls_first if name in before else F.desc_nulls_first
        for name in aggs
    }
    carry_frames = {
        name: _expanding_window(
            ["symbol"], [directions[name]("_slice")], include_current=False
        )
        for name in aggs
    }
    sliced = rows.withColumn(
        "_slice", time_slice(order[0]) if slice_by is None else slice_by
    )
    sliced, values = _with_carries(sliced, aggs, carry_frames)
    sliced = repartition_by_size(sliced, rows.count(), "symbol", "_slice")

    results = {}
    for name, agg in aggs.items():
        slice_window = _expanding_window(
            ["symbol", "_slice"], map(directions[name], order), include_current
        )
        results[name] = agg.aggregate(values[name]).over(slice_window)
    return (
        sliced.withColumns(results)
        .filter(F.isnull("_carry"))
        .select(*rows.columns, *aggs)
    )


def with_neighbours(rows: DataFrame, **values: Column) -> DataFrame:
    """Add `previous_<name>` and `next_<name>`: the symbol's nearest non-null value before and after each `ts`."""
    before = {f"previous_{name}": previous(value) for name, value in values.items()}
    after = {f"next_{name}": next_non_null(value) for name, value in values.items()}
    return with_running_aggregates(
        rows, before=before, after=after, include_current=False
    )


def _find_hot_symbols(rows: DataFrame, max_rows: float) -> dict[str, int]:
    """Return the row count of each symbol that has more than `max_rows` rows."""
    return dict(
        rows.groupBy("symbol")
        .count()
        .filter(F.col("count") > max_rows)
        .dropna()
        .collect()
    )


def _symbol_in(symbols: Iterable[str]) -> Column:
    return F.isnotnull("symbol") & F.col("symbol").isin(list(symbols))


def _expanding_window(
    partition_cols: Sequence[str], order: Iterable[Column], include_current: bool
) -> WindowSpec:
    frame_end = Window.currentRow if include_current else -1
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _with_carries(
    sliced: DataFrame, aggs: WindowAggregates, frames: Mapping[str, WindowSpec]
) -> tuple[DataFrame, dict[str, Column]]:
    """Add a carry row per slice: `_carry` holds each aggregate over the slices in its frame; data columns are null.

    Also returns each aggregate's input expression: the value for a data row, or the partial result for a carry row.
    """
    values = {name: F.when(F.isnull("_carry"), agg.value) for name, agg in aggs.items()}
    if not frames:
        return sliced.withColumn("_carry", F.lit(None)), values
    values |= {name: values[name].otherwise(F.col("_carry")[name]) for name in frames}
    summaries = sliced.groupBy("symbol", "_slice").agg(
        *(aggs[name].summarize().alias(name) for name in frames)
    )
    carry = F.struct(
        *(
            aggs[name].aggregate(name).over(frame).alias(name)
            for name, frame in frames.items()
        )
    )
    carry_rows = summaries.select("symbol", "_slice", carry.alias("_carry"))
    return sliced.unionByName(carry_rows, allowMissingColumns=True), values


def _with_heads_and_tails(
    sliced: DataFrame,
    heads: dict[str, Column],
    aggs: WindowAggregates,
    lookbacks: Mapping[str, int],
    slice_days: int,
    repartition: Callable[..., DataFrame],
    lanes: bool,
) -> DataFrame:
    """Add the `heads` and `_tail_<name>`: each aggregate over the window's part of the slice `lookback` slices earlier.

    Tails are computed from copies of the rows shifted forward by the window width. Copies of the rows in a window's
    tail land in the current row's slice, at or after its position. Rows are partitioned by lane, so copies
    that stay in the same lane are only created after the original rows have been shuffled and sorted.
    """
    offset = F.col("_step")
    position = F.pmod(F.unix_micros("ts"), F.lit(slice_days * DAY_MICROS))
    tail_window = _expanding_window(
        _LANE_SLICE_KEY, [position.desc(), offset.desc()], include_current=True
    )

    def with_tails(replicated: DataFrame, offsets: set[int]) -> DataFrame:
        tails = {
            f"_tail_{name}": aggs[name]
            .aggregate(F.when(offset == lookback, aggs[name].value))
            .over(tail_window)
            for name, lookback in lookbacks.items()
            if lookback in offsets
        }
        return (
            replicated.withColumns(tails).filter(offset == 0) if offsets else replicated
        )

    same_lane_offsets = {
        lookback for lookback in lookbacks.values() if lanes and lookback % _LANES == 0
    }
    cross_lane_offsets = set(lookbacks.values()) - same_lane_offsets
    with_lane = _with_shifted_copies(sliced, cross_lane_offsets).withColumn(
        "_lane", F.pmod("_slice", F.lit(_LANES))
    )
    shuffled = (
        repartition(with_lane, "symbol", "_lane")
        if same_lane_offsets
        else repartition(with_lane, *_LANE_SLICE_KEY)
    )
    with_heads = with_tails(shuffled, cross_lane_offsets).withColumns(heads)
    return with_tails(
        _with_shifted_copies(with_heads, same_lane_offsets), same_lane_offsets
    )


def _with_shifted_copies(sliced: DataFrame, offsets: set[int]) -> DataFrame:
    """Add one copy of each data row per offset, shifted forward by that many slices; the originals have `_step` 0."""
    if not offsets:
        return sliced
    row_offsets = F.when(F.isnull("_carry"), F.lit([0, *sorted(offsets)])).otherwise(
        F.lit([0])
    )
    return sliced.withColumn("_step", F.explode(row_offsets)).withColumn(
        "_slice", F.col("_slice") + F.col("_step")
    )
