"""Per-symbol trend, momentum and risk indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.daily import (
    daily_window,
    daily_closes,
    daily_closes_with_previous,
    gross_return,
    with_trailing_year_aggregates,
    with_moving_sums,
)
from wickline.functions.values import as_double
from wickline.operators.smoothing import with_exponential_averages, linear_recurrence
from wickline.operators.windows import (
    WindowAggregate,
    max_of,
    min_of,
    with_running_aggregates,
)
from wickline.schemas import CANDLE_KEY
from wickline.scratch import checkpoint

TRADING_DAYS = 252

# Prevents floating-point error on a flat price from triggering a crossover.
_CROSS_MARGIN = 1.000000001


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line from positive closes.

    An EMA of an EMA is a fixed linear combination of the two individual EMAs, so the signal line
    can be derived from a third EMA of the close without a second pass.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("the three spans must differ")
    weights = {span: 2 / (span + 1) for span in (fast, slow, signal)}
    closes = candles.filter(F.col("close") > 0).select(*CANDLE_KEY, "close")
    averages = with_exponential_averages(
        closes, "close", {f"ema_{span}": weight for span, weight in weights.items()}
    )

    def compute_signal_term(span: int) -> Column:
        coefficient = (
            weights[signal] * (1 - weights[span]) / (weights[signal] - weights[span])
        )
        return coefficient * (F.col(f"ema_{span}") - F.col(f"ema_{signal}"))

    return averages.select(
        *closes.columns,
        f"ema_{fast}",
        f"ema_{slow}",
        (F.col(f"ema_{fast}") - F.col(f"ema_{slow}")).alias("macd"),
        (compute_signal_term(fast) - compute_signal_term(slow)).alias("macd_signal"),
    )


def relative_strength(candles: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index of daily closes; null until there are `periods` price changes."""
    price_change = F.coalesce(
        as_double("close") - as_double("previous_close"), F.lit(0.0)
    )
    closes = daily_closes_with_previous(candles).withColumn(
        "moves", F.row_number().over(daily_window()) - 1
    )
    # Seed with the simple mean of the first `periods` changes, then apply exponential decay.
    decay = F.when(F.col("moves") <= periods, 1.0).otherwise((periods - 1) / periods)
    terms = {
        "gain": (decay, F.greatest(price_change, F.lit(0.0)) / periods),
        "loss": (decay, F.greatest(-price_change, F.lit(0.0)) / periods),
    }
    rsi = F.coalesce(
        100 * F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(50.0)
    )
    return linear_recurrence(closes, ["symbol"], "day", terms).select(
        "symbol", "day", "close", F.when(F.col("moves") >= periods, rsi).alias("rsi")
    )


def moving_average_crossovers(
    candles: DataFrame, short: int = 50, long: int = 200
) -> DataFrame:
    """Return the days on which the `short`-day moving average of daily closes crosses the `long`-day average."""
    means = {
        f"mean_{length}": F.col(f"sum_{length}") / length for length in (short, long)
    }
    averages = with_moving_sums(
        daily_closes(candles), as_double("close"), (short, long)
    ).withColumns(means)
    is_above = F.col(f"mean_{short}") > F.col(f"mean_{long}") * _CROSS_MARGIN
    flagged = averages.withColumn(
        "crossed", is_above != F.lag(is_above).over(daily_window())
    )
    return flagged.filter("crossed").select(
        "symbol",
        "day",
        F.when(is_above, "up").otherwise("down").alias("direction"),
        "close",
        *means,
    )


def volatility(candles: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute daily log returns and their annualised standard deviation over the trailing 52 weeks.

    A window's two partial aggregates are merged by their means and variances (Chan, Golub and LeVeque, 1979).
    Unlike a naive sum of squares, this is numerically stable when the variance is small.
    """
    returns = daily_closes_with_previous(candles).select(
        "symbol", "day", F.log(gross_return()).alias("log_return")
    )
    moments = {"count": F.count, "mean": F.avg, "variance": F.var_pop}
    partials = with_trailing_year_aggregates(
        returns,
        {
            name: WindowAggregate(F.col("log_return"), agg_fn, F.array)
            for name, agg_fn in moments.items()
        },
    )
    count, mean, variance = (
        [F.coalesce(F.col(name)[part], F.lit(0)) for part in (0, 1)] for name in moments
    )
    total_count = count[0] + count[1]
    correction = (
        (mean[0] - mean[1]) * (mean[0] - mean[1]) * count[0] * count[1] / total_count
    )
    sum_squared_deviations = (
        count[0] * variance[0] + count[1] * variance[1] + correction
    )
    return partials.select(
        *returns.columns,
        total_count.cast("int").alias("returns_52wk"),
        F.when(
            total_count >= max(min_returns, 2),
            F.sqrt(sum_squared_deviations / (total_count - 1) * TRADING_DAYS),
        ).alias("volatility"),
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp from positive closes.

    The history is split into drawdown periods, each starting at a close that reaches the running maximum.
    A period's recovery timestamp is the start of the next period.
    """
    closes = candles.filter(F.col("close") > 0).select(*CANDLE_KEY, "close")
    running_peaks = with_running_aggregates(
        closes, before={"peak": max_of(F.struct("close", "ts"))}
    )
    drawdown = 1 - as_double("close") / as_double("peak.close")
    trough = F.struct(
        drawdown.alias("drawdown"),
        (-F.unix_micros("ts")).alias("earliness"),
        "ts",
        "close",
    )
    periods = running_peaks.groupBy(
        "symbol",
        F.col("peak.ts").alias("peak_ts"),
        F.col("peak.close").alias("peak_close"),
    ).agg(F.max(trough).alias("trough"))
    periods_with_recovery = with_running_aggregates(
        checkpoint(periods),
        after={"next_peak": min_of(F.col("peak_ts"))},
        include_current=False,
        order=["peak_ts"],
    )
    period = F.struct("trough", "peak_ts", "peak_close", "next_peak")
    max_drawdowns = periods_with_recovery.groupBy("symbol").agg(
        F.max(period).alias("worst")
    )
    return max_drawdowns.select(
        "symbol",
        "worst.trough.drawdown",
        "worst.peak_ts",
        "worst.peak_close",
        F.col("worst.trough.ts").alias("trough_ts"),
        F.col("worst.trough.close").alias("trough_close"),
        F.when(F.col("worst.trough.drawdown") > 0, F.col("worst.next_peak")).alias(
            "recovery_ts"
        ),
    )
