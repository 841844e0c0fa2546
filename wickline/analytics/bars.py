"""OHLCV resampling and forward-filled daily closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.daily import (
    daily_window,
    daily_closes,
    market_calendar,
    aggregate_daily,
)
from wickline.functions.values import first_non_null, last_non_null, unpivot_values
from wickline.scratch import checkpoint


def bar_aggregates(order_by: str) -> list[Column]:
    """Return OHLCV aggregates that merge candles or finer bars, sorted by `order_by`. Nulls are ignored."""
    return [
        first_non_null("open", order_by).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_non_null("close", order_by).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def resample(candles: DataFrame) -> DataFrame:
    """Resample candles to daily (D) bars, and roll those up to weekly (W, from Monday) and monthly (M) bars."""
    candle_count = F.sum("candles").alias("candles")
    daily_bars = aggregate_daily(
        candles.withColumn("candles", F.lit(1)), *bar_aggregates("ts"), candle_count
    )
    period_starts = {
        "D": F.col("day"),
        "W": F.trunc("day", "week"),
        "M": F.trunc("day", "month"),
    }
    periods = daily_bars.select(
        "*", unpivot_values(period_starts).alias("resolution", "period_start")
    )
    return periods.groupBy("symbol", "resolution", "period_start").agg(
        *bar_aggregates("day"), candle_count
    )


def forward_fill_closes(candles: DataFrame) -> DataFrame:
    """Forward-fill daily closes for every market day between a symbol's first and last close."""
    calendar = F.broadcast(checkpoint(market_calendar(candles)))
    closes = daily_closes(candles).join(calendar, "day")
    fill_ranges = closes.select(
        "symbol",
        "close",
        F.col("day").alias("close_day"),
        (F.col("days_before") + 1).alias("first_number"),
        F.coalesce(F.lead("days_before").over(daily_window()), "days_through").alias(
            "last_number"
        ),
    ).filter(F.col("first_number") <= F.col("last_number"))
    filled = fill_ranges.withColumn(
        "days_through", F.explode(F.sequence("first_number", "last_number"))
    )
    return filled.join(calendar.filter("is_market_day"), "days_through").select(
        "symbol",
        "day",
        "close",
        "close_day",
        (F.col("close_day") < F.col("day")).alias("filled"),
    )
