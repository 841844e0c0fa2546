"""Stock split detection and adjustment, based on jumps in the daily close.

The vendor restates a symbol's full history after a split, but an incremental load keeps the old
prices, so the stored history jumps by the split factor on the split date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.daily import daily_closes_with_previous
from wickline.functions.calendar import utc_date
from wickline.functions.values import as_double
from wickline.operators.joins import lookup_join
from wickline.schemas import CANDLE_KEY, PRICES
from wickline.scratch import checkpoint

# Common split ratios, as new shares per old share. Reverse splits use the reciprocal.
SPLIT_RATIOS = (2.0, 3.0, 4.0, 5.0, 10.0)
SPLIT_RATIO_TOLERANCE = 0.1


def detect_split_candidates(candles: DataFrame) -> DataFrame:
    """Find days where the ratio of the previous to the current daily close is within tolerance of a split `factor`."""
    factors = [*SPLIT_RATIOS, *(1 / ratio for ratio in SPLIT_RATIOS)]
    matched_factor = F.coalesce(
        *(
            F.when(F.abs(F.col("ratio") / factor - 1) < SPLIT_RATIO_TOLERANCE, factor)
            for factor in factors
        )
    )
    ratio = as_double("previous_close") / as_double("close")
    close_ratios = daily_closes_with_previous(candles).select(
        "symbol", "day", "previous_close", "close", ratio.alias("ratio")
    )
    return close_ratios.withColumn("factor", matched_factor).filter(
        F.col("factor").isNotNull()
    )


def adjust_for_splits(candles: DataFrame, splits: DataFrame) -> DataFrame:
    """Adjust each candle's prices and volume for all subsequent splits.

    `splits` must have at most one (symbol, day, factor) row per symbol and day. Each symbol has few
    splits, so they are collected into an array to avoid a sort or range join on the candles.
    """
    splits_by_symbol = splits.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("day", "factor"))).alias("splits")
    )
    with_splits = lookup_join(
        candles, checkpoint(splits_by_symbol), "symbol", "left"
    ).withColumn("candle_day", utc_date("ts"))
    later_splits = F.filter("splits", lambda split: split["day"] > F.col("candle_day"))
    cumulative_factor = F.aggregate(
        later_splits, F.lit(1.0), lambda acc, split: acc * split["factor"]
    )
    adjustment = F.col("adjustment")
    return with_splits.withColumn(
        "adjustment", F.coalesce(cumulative_factor, F.lit(1.0))
    ).select(
        *CANDLE_KEY,
        adjustment,
        *((as_double(price_col) / adjustment).alias(price_col) for price_col in PRICES),
        (as_double("volume") * adjustment).alias("volume"),
    )
