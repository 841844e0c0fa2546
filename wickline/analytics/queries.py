"""Named reports over the staged tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import (
    backtest,
    bars,
    companies,
    indicators,
    market,
    ranges,
    splits,
)
from wickline.sources.tables import Inputs


def candles_52wk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle with its trailing 52-week high, low, mean volume and candle count."""
    return ranges.with_52wk_statistics(
        Inputs(spark, data_dir).candles.drop("job_run_id")
    )


def trailing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's trailing high, low and mean volume over 4, 13 and 26 weeks."""
    return ranges.trailing_ranges(Inputs(spark, data_dir).candles)


def backtest_52wk_breakout(
    spark: SparkSession, data_dir: str, *, stop: float = 0.8
) -> DataFrame:
    """Return the trades from buying at a new 52-week closing high and selling at a trailing stop."""
    return backtest.backtest_breakouts(Inputs(spark, data_dir).candles, stop)


def age_of_52wk_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each candle's 52-week high and low were set."""
    return ranges.age_of_extremes(Inputs(spark, data_dir).candles)


def new_52wk_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles that set a new 52-week high or low."""
    return ranges.new_extremes(Inputs(spark, data_dir).candles)


def return_52wk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's return relative to the price as of 52 weeks earlier."""
    return ranges.yearly_returns(Inputs(spark, data_dir).candles)


def approx_median_close_52wk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candle's trailing 52-week median close, which is robust to outliers."""
    return ranges.median_closes(Inputs(spark, data_dir).candles)


def affected_52wk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the candles near the latest run's changes, and those that a backward-looking refresh would miss."""
    return ranges.affected_windows(Inputs(spark, data_dir).candles)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles with more than three times their symbol's 52-week mean volume."""
    inputs = Inputs(spark, data_dir)
    return ranges.volume_spikes(inputs.candles, inputs.profiles)


def screener_52wk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's latest price with its 52-week range and rank it within its industry."""
    inputs = Inputs(spark, data_dir)
    return ranges.screener(inputs.candles, inputs.stocks, inputs.profiles)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's candles to daily, weekly and monthly bars."""
    return bars.resample(Inputs(spark, data_dir).candles)


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes, forward-filled over each symbol's missing market days."""
    return bars.forward_fill_closes(Inputs(spark, data_dir).candles)


def macd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-candle EMAs, the MACD line and its 9-candle signal line."""
    return indicators.macd(Inputs(spark, data_dir).candles)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index for each symbol and day."""
    return indicators.relative_strength(Inputs(spark, data_dir).candles)


def moving_average_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a symbol's 50-day moving average crosses its 200-day moving average."""
    return indicators.moving_average_crossovers(Inputs(spark, data_dir).candles)


def volatility_52wk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and their annualised trailing 52-week volatility."""
    return indicators.volatility(Inputs(spark, data_dir).candles)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp."""
    return indicators.max_drawdown(Inputs(spark, data_dir).candles)


def split_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price jumps that may be stock splits."""
    return splits.detect_split_candidates(Inputs(spark, data_dir).candles)


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust each candle for its symbol's subsequent suspected splits."""
    candles = Inputs(spark, data_dir).candles
    return splits.adjust_for_splits(candles, splits.detect_split_candidates(candles))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    inputs = Inputs(spark, data_dir)
    return market.top_movers(inputs.candles, inputs.stocks)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and new 52-week closing highs and lows per day."""
    return market.breadth(Inputs(spark, data_dir).candles)


def industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index for each industry, weighted by market cap."""
    inputs = Inputs(spark, data_dir)
    return market.industry_index(inputs.candles, inputs.profiles)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the market's median return."""
    return market.betas(Inputs(spark, data_dir).candles)


def near_high_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns by decile of proximity to the 52-week high."""
    return market.near_high_deciles(Inputs(spark, data_dir).candles)


def ipo_cohort_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-IPO returns at 4, 13, 26 and 52 weeks, by IPO year."""
    inputs = Inputs(spark, data_dir)
    return market.ipo_cohorts(inputs.candles, inputs.profiles)


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candle volume quantiles for each industry and month."""
    inputs = Inputs(spark, data_dir)
    return market.volume_quantiles(inputs.candles, inputs.profiles)


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded on each exchange per day, month and year."""
    inputs = Inputs(spark, data_dir)
    return market.active_symbols(inputs.candles, inputs.profiles)


def market_cap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market cap by currency, country and industry, with subtotals and the largest company."""
    return companies.market_cap_rollup(Inputs(spark, data_dir).profiles)


def resolve_ticker_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each profile's current primary symbol across ticker changes and share classes."""
    return companies.resolve_primary_symbols(Inputs(spark, data_dir).profiles)


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols whose profiles are connected by shared phone numbers or web sites."""
    return companies.issuer_groups(Inputs(spark, data_dir).profiles)
