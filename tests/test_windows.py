"""Tests comparing the sliced window operators with brute-force results."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tests.rows import make_candle, day, make_dataframe, collect_sorted_rows
from wickline.analytics import queries
from wickline.operators.sliding_median import trailing_median
from wickline.operators.smoothing import with_exponential_averages
from wickline.operators.windows import (
    max_of,
    min_of,
    with_running_aggregates,
    count_where,
    total,
    trailing,
    with_neighbours,
)
from wickline.schemas import CANDLES

DAY_SECONDS = 86_400


@pytest.fixture(scope="module")
def history():
    """Generate sparse and bursty candles, with many timestamps on or one second from a window boundary."""
    rng = random.Random(1)
    offsets_by_symbol = {
        "SPARSE": {(rng.randrange(900), rng.choice([-1, 0, 1])) for _ in range(250)},
        "BURSTS": {
            (rng.choice([0, 1, 13, 200, 364, 365]), rng.randrange(0, DAY_SECONDS, 600))
            for _ in range(900)
        },
        "ALONE": {(3, 0)},
    }
    return [
        make_candle(
            symbol,
            day(*offset),
            rng.choice([None, -2.0, 0.0, *(float(rng.randrange(500)),) * 9]),
        )
        for symbol, offsets in offsets_by_symbol.items()
        for offset in sorted(offsets)
    ]


def get_window_closes(history, row, start_offset, end_offset):
    """Return the symbol's non-null closes between two inclusive offsets from the row, in seconds."""
    return [
        other["close"]
        for other in history
        if other["symbol"] == row["symbol"]
        and other["close"] is not None
        and start_offset <= (other["ts"] - row["ts"]).total_seconds() <= end_offset
    ]


def make_window_aggregates(suffix):
    close = F.col("close")
    aggregates = {
        "max": max_of(close),
        "min": min_of(close),
        "sum": total(close),
        "count": count_where(close.isNotNull()),
    }
    return {f"{name}_{suffix}": aggregate for name, aggregate in aggregates.items()}


def assert_window_aggregates(result, suffix, history, start_offset, end_offset):
    actual = {
        (symbol, ts): rest
        for symbol, ts, *rest in collect_sorted_rows(
            result, "symbol", "ts", *make_window_aggregates(suffix)
        )
    }
    assert len(actual) == len(history)
    for row in history:
        values = get_window_closes(history, row, start_offset, end_offset)
        *max_min_sum, count = actual[row["symbol"], row["ts"]]
        assert max_min_sum == (
            [max(values), min(values), sum(values)] if values else [None] * 3
        )
        assert (count or 0) == len(values)


@pytest.mark.parametrize("widths", [(364,), (14,), (1, 5), (7, 28, 91)])
@pytest.mark.parametrize("include_current", [True, False])
def test_trailing_aggregates_match_brute_force(spark, history, widths, include_current):
    windows = {days: make_window_aggregates(days) for days in widths}
    result = trailing(
        make_dataframe(spark, CANDLES, history),
        windows,
        include_current=include_current,
    )
    for days in widths:
        assert_window_aggregates(
            result, days, history, -days * DAY_SECONDS, 0 if include_current else -1
        )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_brute_force(spark, history, include_current):
    candles = make_dataframe(spark, CANDLES, history)
    result = with_running_aggregates(
        candles,
        before=make_window_aggregates("before"),
        after=make_window_aggregates("after"),
        include_current=include_current,
    )
    min_offset = 0 if include_current else 1
    assert_window_aggregates(result, "before", history, float("-inf"), -min_offset)
    assert_window_aggregates(result, "after", history, min_offset, float("inf"))


@pytest.mark.parametrize(
    ("first", "last"),
    [(day(364), day(365, 1)), (day(500), day(720)), (day(-9), day(3))],
)
def test_time_bounded_aggregates_match_full_history(spark, history, first, last):
    candles = make_dataframe(spark, CANDLES, history)
    bounds = (F.lit(first), F.lit(last))
    expected = collect_sorted_rows(
        trailing(candles, {364: make_window_aggregates(364)}).filter(
            F.col("ts").between(*bounds)
        )
    )
    assert (
        expected
        and collect_sorted_rows(
            trailing(candles, {364: make_window_aggregates(364)}, between=bounds)
        )
        == expected
    )


def test_neighbours_skip_nulls_and_empty_slices(spark, history):
    result = with_neighbours(
        make_dataframe(spark, CANDLES, history), close=F.col("close")
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            result, "symbol", "ts", "previous_close", "next_close"
        )
    }
    assert len(actual) == len(history)
    for row in history:
        earlier = get_window_closes(history, row, float("-inf"), -1)
        later = get_window_closes(history, row, 1, float("inf"))
        assert actual[row["symbol"], row["ts"]] == (
            [None, *earlier][-1],
            [*later, None][0],
        )


def test_trailing_median_is_exact_for_ordinary_symbols(spark, history):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            trailing_median(make_dataframe(spark, CANDLES, history), "close", 364)
        )
    }
    for row in history:
        values = get_window_closes(history, row, -364 * DAY_SECONDS, 0)
        assert actual[row["symbol"], row["ts"]] == (
            len(values),
            statistics.median_low(values) if values else None,
        )


@pytest.mark.parametrize("days", [364, 14])
def test_trailing_median_rank_error_is_within_one_percent_for_skewed_symbol(
    spark, history, days
):
    result = trailing_median(
        make_dataframe(spark, CANDLES, history), "close", days, summary_points=100
    )
    actual = {row[:2]: row[2:] for row in collect_sorted_rows(result)}
    assert len(actual) == len(history)
    for row in history:
        values = get_window_closes(history, row, -days * DAY_SECONDS, 0)
        count, median = actual[row["symbol"], row["ts"]]
        assert count == len(values) and (median is None) == (count == 0)
        assert sum(value < median for value in values) <= 0.51 * count
        assert sum(value > median for value in values) <= 0.51 * count


def test_exponential_averages_carry_state_across_slices_and_batches(spark, history):
    non_null_rows = [row for row in history if row["close"] is not None]
    weights = {"quick": 0.5, "slow": 0.001}
    result = with_exponential_averages(
        make_dataframe(spark, CANDLES, non_null_rows), "close", weights
    )
    state = {}
    for symbol, _, close, *averages in collect_sorted_rows(
        result, "symbol", "ts", "close", *weights
    ):
        previous_emas = state.get(symbol, [close, close])
        state[symbol] = [
            ema + weight * (close - ema)
            for ema, weight in zip(previous_emas, weights.values(), strict=True)
        ]
        assert averages == pytest.approx(state[symbol], rel=1e-11, abs=1e-11)


def test_median_close_is_within_error_bound_for_summarised_slices(
    spark, large_sample_dir
):
    skewed_candles = run_sql(
        """SELECT symbol, epoch(ts) AS second, close FROM stage_candles
           WHERE symbol = (SELECT mode(symbol) FROM stage_candles) ORDER BY ts""",
        large_sample_dir,
    )
    result = queries.approx_median_close_52wk(spark, large_sample_dir)
    result = (
        result.filter(result.symbol == skewed_candles["symbol"][0].as_py())
        .toArrow()
        .sort_by("ts")
    )
    seconds = skewed_candles["second"].to_numpy()
    closes = skewed_candles["close"].to_numpy()
    actual = (result[name].to_numpy() for name in ("closes", "median_close"))
    for row_index, (start, count, median) in enumerate(
        zip(seconds.searchsorted(seconds - 364 * 86400), *actual, strict=True)
    ):
        window = closes[start : row_index + 1]
        assert count == np.count_nonzero(~np.isnan(window))
        assert (
            max(np.count_nonzero(window < median), np.count_nonzero(window > median))
            <= 0.502 * count
        )
