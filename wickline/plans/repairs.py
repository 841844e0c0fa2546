"""Backfill planning. Incremental requests start at the high-water mark, so they never fix issues in older data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.analytics.splits import detect_split_candidates
from wickline.audits.histories import find_rule_violations, find_gaps
from wickline.functions.calendar import DAY_SECONDS, utc_date
from wickline.plans.requests import MIN_EPOCH_SECONDS


def plan_repairs(candles: DataFrame, merge_within_days: int = 7) -> DataFrame:
    """Plan backfill requests for every gap, every day with an invalid candle, and all history up to a suspected split.

    A symbol's issues that overlap or are at most `merge_within_days` apart are merged into one request, as the vendor
    limits the number of requests, not their length. Each request has counts of its `gaps`, `bad_days` and `splits`.
    """

    def to_ranges(
        df: DataFrame, cause: str, first_day: Column, last_day: Column
    ) -> DataFrame:
        return df.select("symbol", F.lit(cause), first_day, last_day).toDF(
            "symbol", "cause", "first", "last"
        )

    candle_day = F.unix_date(utc_date("ts"))
    issues = (
        to_ranges(
            find_gaps(candles), "gaps", F.unix_date("gap_start"), F.unix_date("gap_end")
        )
        .union(
            to_ranges(
                find_rule_violations(candles), "bad_days", candle_day, candle_day
            ).distinct()
        )
        .union(
            to_ranges(
                detect_split_candidates(candles),
                "splits",
                F.lit(MIN_EPOCH_SECONDS // DAY_SECONDS),
                F.unix_date("day"),
            )
        )
    )

    # A symbol has at most three issues per day, so the date range bounds the window partition size.
    symbol_window = Window.partitionBy("symbol").orderBy("first", "last", "cause")
    covered_until = F.max("last").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = issues.withColumn(
        "opens_request", F.col("first") - covered_until > merge_within_days
    )
    requests = flagged.withColumn(
        "request", F.count_if("opens_request").over(symbol_window)
    ).groupBy("symbol", "request")
    return requests.agg(
        (F.min("first").cast("long") * DAY_SECONDS).alias("from_epoch"),
        ((F.max("last").cast("long") + 1) * DAY_SECONDS - 1).alias("to_epoch"),
        *(
            F.count_if(F.col("cause") == cause).alias(cause)
            for cause in ("gaps", "bad_days", "splits")
        ),
    ).drop("request")
