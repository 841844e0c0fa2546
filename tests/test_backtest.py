from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.rows import make_candle, day, make_dataframe, collect_sorted_rows
from wickline.analytics import backtest, queries
from wickline.schemas import CANDLES


def reference_trades(symbol, closes):
    days, trades, position = sorted(closes), [], None
    for current_day in days:
        close = closes[current_day]
        if position and close < 0.8 * position[5]:
            position[3:5], position = (current_day, close), None
        elif position:
            position[5] = max(position[5], close)
        elif (current_day - days[0]).days >= 364:
            lookback_closes = [
                closes[prior_day]
                for prior_day in days
                if 0 < (current_day - prior_day).days <= 364
            ]
            if lookback_closes and close > max(lookback_closes):
                trades.append(
                    position := [symbol, current_day, close, None, None, close]
                )
    return [(*trade, (trade[4] or closes[days[-1]]) / trade[2]) for trade in trades]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_trades_match_iterative_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    closes = defaultdict(dict)
    for row in (
        pq.read_table(f"{data_dir}/stage_candles.parquet").sort_by("ts").to_pylist()
    ):
        if (row["close"] or 0) > 0:
            closes[row["symbol"]][row["ts"].date()] = row["close"]
    expected = [
        trade
        for symbol in sorted(closes)
        for trade in reference_trades(symbol, closes[symbol])
    ]
    assert (
        expected
        and collect_sorted_rows(queries.backtest_52wk_breakout(spark, data_dir))
        == expected
    )


def test_close_equal_to_stop_or_prior_high_triggers_no_trade(spark):
    closes = {
        0: 1.0,
        363: 2.0,
        364: 3.0,
        365: 8.0,
        366: 4.0,
        367: 3.0,
        368: 8.0,
        369: 10.0,
        370: 5.0,
    }
    trades = backtest.backtest_breakouts(
        make_dataframe(
            spark, CANDLES, [make_candle("A", day(n), closes[n]) for n in closes]
        ),
        0.5,
    )
    assert collect_sorted_rows(trades) == [
        ("A", day(364).date(), 3.0, day(367).date(), 3.0, 8.0, 1.0),
        ("A", day(369).date(), 10.0, None, None, 10.0, 0.5),
    ]
