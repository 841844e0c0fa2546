"""Backtest a breakout strategy on daily closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.daily import (
    daily_window,
    daily_closes,
    with_trailing_year_aggregates,
)
from wickline.functions.calendar import YEAR_DAYS
from wickline.functions.values import as_double
from wickline.operators.windows import max_of

_TRADE_TYPE = "struct<entry_day: date, entry_close: float, exit_day: date, exit_close: float, peak_close: float>"


def backtest_breakouts(candles: DataFrame, stop: float) -> DataFrame:
    """Backtest buying at a new 52-week closing high and selling below `stop` times the peak since entry.

    No signals are generated in a symbol's first 52 weeks. Each symbol has at most one open position, with no
    re-entry on an exit day. `growth` is the gross return at exit, or at the last close for an open position.
    Each trade depends on the previous one, so a symbol's days are collected into an array and processed in
    order. The array is bounded at one element per calendar day.
    """
    daily = with_trailing_year_aggregates(
        daily_closes(candles), {"level": max_of(F.col("close"))}, include_today=False
    )
    has_full_lookback = (
        F.datediff("day", F.first("day").over(daily_window())) >= YEAR_DAYS
    )
    daily = daily.withColumn(
        "signal", has_full_lookback & (F.col("close") > F.col("level"))
    )
    series = daily.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("day", "close", "signal"))).alias("days")
    )

    def make_state(closed_trades: Column, position: Column | None) -> Column:
        return F.struct(
            closed_trades.cast(f"array<{_TRADE_TYPE}>").alias("sold"),
            F.lit(position).cast(_TRADE_TYPE).alias("held"),
        )

    def update_state(state: Column, bar: Column) -> Column:
        closed_trades = state["sold"]
        position = state["held"]
        close = bar["close"]
        new_position = F.when(
            bar["signal"],
            F.struct(bar["day"], close, F.lit(None), F.lit(None), close).cast(
                _TRADE_TYPE
            ),
        )
        exited_trade = position.withField("exit_day", bar["day"]).withField(
            "exit_close", close
        )
        is_stopped_out = close.cast("double") < stop * position["peak_close"].cast(
            "double"
        )
        return (
            F.when(position.isNull(), make_state(closed_trades, new_position))
            .when(
                is_stopped_out,
                make_state(F.array_append(closed_trades, exited_trade), None),
            )
            .otherwise(
                make_state(
                    closed_trades,
                    position.withField(
                        "peak_close", F.greatest(position["peak_close"], close)
                    ),
                )
            )
        )

    def extract_trades(state: Column) -> Column:
        return F.array_compact(F.array_append(state["sold"], state["held"]))

    trade_array = F.aggregate(
        "days", make_state(F.array(), None), update_state, extract_trades
    )
    trades = series.select(
        "symbol",
        F.element_at("days.close", -1).alias("last_close"),
        F.inline(trade_array),
    )
    gross_return = F.coalesce(
        as_double("exit_close"), as_double("last_close")
    ) / as_double("entry_close")
    return trades.withColumn("growth", gross_return).drop("last_close")
