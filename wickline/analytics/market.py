"""Market-wide metrics across all symbols."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.analytics.daily import (
    daily_closes,
    daily_closes_with_previous,
    gross_return,
    log_returns,
    month_closes,
    next_month_value,
    with_trailing_year_aggregates,
)
from wickline.functions.calendar import utc_date
from wickline.functions.values import as_double, unpivot_values
from wickline.operators.joins import lookup_join
from wickline.operators.ranking import compute_exact_medians, with_row_number
from wickline.operators.windows import max_of, min_of
from wickline.scratch import checkpoint, materialize

# Larger daily moves are treated as stock splits or bad prices.
MAX_INDEX_MOVE = 0.375

_QUANTILE_ACCURACY = 1_000
_LOG2_HLL_REGISTERS = 14


def top_movers(candles: DataFrame, stocks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers.

    Spark also applies the filter on `place` before the shuffle, so each task shuffles only its local top N.
    """
    daily_return = F.col("day_return")
    returns = (
        daily_closes_with_previous(candles)
        .withColumn("day_return", gross_return() - 1)
        .filter(daily_return != 0)
    )
    labelled = returns.withColumn(
        "side", F.when(daily_return > 0, "gainer").otherwise("loser")
    )
    rank = F.row_number().over(
        Window.partitionBy("day", "side").orderBy(F.abs(daily_return).desc(), "symbol")
    )
    top_ranked = labelled.withColumn("place", rank).filter(F.col("place") <= top_n)
    return top_ranked.join(stocks, "symbol", "left").select(
        "day", "side", "place", "symbol", "description", "close", "day_return"
    )


def breadth(candles: DataFrame) -> DataFrame:
    """Compute daily counts of advancers, decliners and new 52-week highs and lows, plus the advance-decline line."""
    close = F.col("close")
    previous_close = F.col("previous_close")
    extremes = {"top": max_of(close), "bottom": min_of(close)}
    closes = with_trailing_year_aggregates(
        daily_closes_with_previous(candles), extremes, include_today=False
    )
    daily_counts = closes.groupBy("day").agg(
        F.count("*").alias("symbols"),
        F.count_if(close > previous_close).alias("advancers"),
        F.count_if(close < previous_close).alias("decliners"),
        F.count_if(close == previous_close).alias("unchanged"),
        F.count_if(close > F.col("top")).alias("new_highs"),
        F.count_if(close < F.col("bottom")).alias("new_lows"),
    )
    return daily_counts.withColumn(
        "advance_line",
        F.sum(F.col("advancers") - F.col("decliners")).over(Window.orderBy("day")),
    )


def industry_index(candles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute a daily chain-linked index per industry (base 100), weighted by the previous day's market cap."""
    companies = profiles.filter(
        (F.col("industry") != "") & (F.col("shares_outstanding") > 0)
    )
    daily_return = gross_return() - 1
    constituents = (
        daily_closes_with_previous(candles)
        .filter(F.abs(daily_return) < MAX_INDEX_MOVE)
        .join(companies, "symbol")
    )
    weight = as_double("shares_outstanding") * as_double("previous_close")
    index_returns = constituents.groupBy("industry", "day").agg(
        F.count("*").alias("members"),
        (F.sum(weight * daily_return) / F.sum(weight)).alias("index_return"),
    )
    cumulative_window = Window.partitionBy("industry").orderBy("day")
    return index_returns.withColumn(
        "level", 100 * F.product(1 + F.col("index_return")).over(cumulative_window)
    )


def betas(candles: DataFrame, min_symbols: int = 3, min_days: int = 60) -> DataFrame:
    """Regress each symbol's daily log return on the market return, defined as the exact daily median."""
    returns = materialize(log_returns(candles))
    medians = compute_exact_medians(returns, ["day"], "log_return").filter(
        F.col("group_size") >= min_symbols
    )
    symbol_return = F.col("log_return")
    market_return = F.col("median")
    joined = returns.join(F.broadcast(medians), "day")
    return (
        joined.groupBy("symbol")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.regr_slope(symbol_return, market_return).alias("beta"),
            F.regr_intercept(symbol_return, market_return).alias("alpha"),
            F.try_divide(
                F.covar_pop(symbol_return, market_return),
                F.stddev_pop(symbol_return) * F.stddev_pop(market_return),
            ).alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )


def near_high_deciles(candles: DataFrame) -> DataFrame:
    """Rank each month's symbols into deciles by proximity to their 52-week high and average next-month returns."""
    observations = month_closes(daily_closes(candles)).select(
        "month",
        "symbol",
        (as_double("close") / as_double("top_close")).alias("nearness"),
        (next_month_value("close").cast("double") / as_double("close") - 1).alias(
            "next_return"
        ),
    )
    ranked = with_row_number(
        checkpoint(observations), ["month"], ["nearness", "symbol"]
    )
    decile = F.expr("CAST(10 * (place - 1) DIV group_size + 1 AS INT)")
    return ranked.groupBy("month", decile.alias("decile")).agg(
        F.count("*").alias("symbols"),
        F.avg("nearness").alias("mean_nearness"),
        F.count("next_return").alias("followed"),
        F.avg("next_return").alias("mean_next_return"),
    )


def ipo_cohorts(
    candles: DataFrame,
    profiles: DataFrame,
    horizons: Sequence[int] = (4, 13, 26, 52),
    grace_days: int = 7,
) -> DataFrame:
    """Compute post-IPO returns at each of the `horizons` (in weeks), by IPO year.

    The price for a date is the first daily close on that date or up to `grace_days` later. Candles
    outside these date ranges are filtered out before the shuffle.
    """
    ipo_dates = profiles.filter(F.col("ipo").isNotNull()).select("symbol", "ipo")
    closes = candles.filter(F.col("close") > 0).select("symbol", "ts", "close")
    closes_with_age = lookup_join(closes, ipo_dates, "symbol").withColumn(
        "age", F.datediff(utc_date("ts"), "ipo")
    )
    horizon_filters = {
        weeks: F.col("age").between(7 * weeks, 7 * weeks + grace_days)
        for weeks in (0, *horizons)
    }
    sort_key = F.struct("age", -F.unix_micros("ts"))
    prices = (
        closes_with_age.filter(F.greatest(*horizon_filters.values()))
        .groupBy("symbol", F.year("ipo").alias("ipo_year"))
        .agg(
            *(
                F.min_by("close", F.when(in_range, sort_key)).alias(f"week_{n}")
                for n, in_range in horizon_filters.items()
            )
        )
    )

    def compute_horizon_return(weeks: int) -> Column:
        simple_return = as_double(f"week_{weeks}") / as_double("week_0") - 1
        return F.struct(F.lit(weeks).alias("weeks"), simple_return.alias("gain"))

    cohort_key = ["ipo_year", "weeks"]
    returns = checkpoint(
        prices.select(
            "ipo_year", F.inline(F.array(*map(compute_horizon_return, horizons)))
        ).dropna()
    )
    counts = returns.groupBy(*cohort_key).agg(
        F.count("*").alias("companies"), F.count_if(F.col("gain") > 0).alias("gainers")
    )
    return counts.join(
        compute_exact_medians(returns, cohort_key, "gain"), cohort_key
    ).select(*counts.columns, F.col("median").alias("median_return"))


def volume_quantiles(candles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 candle volume per industry and month, with at most 0.1 percent rank error."""
    volumes = _join_profile_column(
        candles.filter(F.col("volume").isNotNull()), profiles, "industry"
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    monthly = volumes.groupBy(
        "industry", F.trunc(utc_date("ts"), "month").alias("month")
    ).agg(
        F.count("*").alias("candles"),
        F.percentile_approx(
            "volume", list(percentiles.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return monthly.withColumns(
        {name: F.col("quantiles")[index] for index, name in enumerate(percentiles)}
    ).drop("quantiles")


def active_symbols(candles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate distinct symbols traded on each exchange per day, month and year (standard error 0.8 percent).

    The candles are scanned once to build daily HyperLogLog sketches, which are merged for the longer periods.
    """
    volumes = _join_profile_column(
        candles.filter(F.col("volume") > 0), profiles, "exchange"
    )
    daily_sketches = volumes.groupBy("exchange", utc_date("ts").alias("day")).agg(
        F.count("*").alias("candles"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _LOG2_HLL_REGISTERS).alias("sketch"),
    )
    period_starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "year": F.trunc("day", "year"),
    }
    periods = daily_sketches.select(
        "*", unpivot_values(period_starts).alias("grain", "period_start")
    )
    return periods.groupBy("exchange", "grain", "period_start").agg(
        F.sum("candles").alias("candles"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_symbols"),
    )


def _join_profile_column(
    candles: DataFrame, profiles: DataFrame, column: str
) -> DataFrame:
    volumes = candles.select("symbol", "ts", "volume")
    return lookup_join(
        volumes, profiles.select("symbol", column), "symbol", "left"
    ).fillna({column: ""})
