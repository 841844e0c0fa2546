"""Completeness, freshness and validity checks for stored candle histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.analytics.daily import daily_window, market_calendar, aggregate_daily
from wickline.functions.calendar import add_days, time_slice
from wickline.functions.values import as_double
from wickline.operators.joins import lookup_join
from wickline.operators.partitions import repartition_by_size
from wickline.operators.windows import with_neighbours
from wickline.plans.requests import compute_high_water_marks
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES, PRICES
from wickline.scratch import checkpoint


def audit_coverage(
    stocks: DataFrame,
    profiles: DataFrame,
    candles: DataFrame,
    job_runs: DataFrame,
    grace_days: int = 14,
) -> DataFrame:
    """Report each stock's time range and its counts of late-arriving candles and candles past the high-water mark.

    A history is `stale` if it ends more than `grace_days` before the latest candle across all symbols.
    """
    high_water_marks = checkpoint(compute_high_water_marks(candles, job_runs))
    joined = lookup_join(
        candles.select(*CANDLE_KEY, "created"), high_water_marks, "symbol", "left"
    )
    history_stats = joined.groupBy("symbol").agg(
        F.count("*").alias("candles"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("created") > add_days("ts", grace_days)).alias("late_candles"),
        F.count_if(F.isnull("latest_ts") | (F.col("ts") > F.col("latest_ts"))).alias(
            "unconfirmed"
        ),
    )
    freshness_cutoff = candles.agg(add_days(F.max("ts"), -grace_days)).scalar()
    status = (
        F.when(F.isnull("last_ts"), "empty")
        .when(F.col("last_ts") < freshness_cutoff, "stale")
        .otherwise("current")
    )
    return (
        stocks.select("symbol")
        .join(
            profiles.select("symbol", F.lit(True).alias("has_profile")),
            "symbol",
            "left",
        )
        .join(history_stats, "symbol", "left")
        .fillna(
            {"has_profile": False, "candles": 0, "late_candles": 0, "unconfirmed": 0}
        )
        .withColumn("status", status)
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Find ranges of missing market days between each symbol's first and last candle."""
    market_day = F.when(F.col("is_market_day"), F.col("day"))
    preceding_frame = (Window.unboundedPreceding, -1)
    calendar = market_calendar(candles).withColumns(
        {
            "previous_market_day": F.max(market_day).over(
                Window.orderBy("day").rowsBetween(*preceding_frame)
            ),
            "next_market_day": F.min(market_day).over(
                Window.orderBy(F.desc("day")).rowsBetween(*preceding_frame)
            ),
        }
    )
    is_first_or_last = (
        F.lag("day").over(daily_window()).isNull()
        | F.lead("day").over(daily_window()).isNull()
    )
    observed_days = aggregate_daily(candles).join(F.broadcast(calendar), "day")
    boundary_candidates = observed_days.withColumn("is_end", is_first_or_last).filter(
        "is_market_day OR is_end"
    )
    return boundary_candidates.select(
        "symbol",
        F.lag("next_market_day").over(daily_window()).alias("gap_start"),
        F.col("previous_market_day").alias("gap_end"),
        (F.col("days_before") - F.lag("days_through").over(daily_window())).alias(
            "missing_days"
        ),
    ).filter(F.col("missing_days") > 0)


def find_rule_violations(candles: DataFrame, spike_factor: float = 5.0) -> DataFrame:
    """Return one row per candle and violated data quality rule.

    A `spike` is a close above `spike_factor` times both the previous and the next positive close.
    It is the only rule that requires a shuffle.
    """
    high, low = F.col("high"), F.col("low")
    rules = {
        "missing_value": F.greatest(*map(F.isnull, CANDLE_VALUES)),
        "price_not_positive": F.least(*PRICES) <= 0,
        "negative_volume": F.col("volume") < 0,
        "high_below_low": high < low,
        "outside_range": (high >= low)
        & ((F.greatest("open", "close") > high) | (F.least("open", "close") < low)),
    }
    violated_rules = F.array_compact(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    violations = candles.filter(F.greatest(*rules.values())).withColumn(
        "rule", F.explode(violated_rules)
    )

    closes = with_neighbours(candles.filter(F.col("close") > 0), close=F.col("close"))
    spike_conditions = [
        as_double("close") > spike_factor * as_double(name)
        for name in ("previous_close", "next_close")
    ]
    spikes = closes.filter(spike_conditions[0] & spike_conditions[1]).withColumn(
        "rule", F.lit("spike")
    )
    columns = (*CANDLE_KEY, "rule", "job_run_id")
    return violations.select(*columns).union(spikes.select(*columns))


def find_stale_price_periods(candles: DataFrame, min_candles: int = 5) -> DataFrame:
    """Find periods of at least `min_candles` consecutive candles with the same close, ignoring null closes.

    This is a two-stage gaps-and-islands query. Segments with a constant close are first found within each
    time slice. Only a slice's first and last segments can extend past its boundaries, so only those are
    merged with segments from the symbol's other slices.
    """
    close = F.col("close")
    slice_window = Window.partitionBy("symbol", "slice").orderBy("ts")
    sliced = candles.filter(close.isNotNull()).withColumn("slice", time_slice("ts"))
    flagged = repartition_by_size(
        sliced, candles.count(), "symbol", "slice"
    ).withColumns(
        {
            "moved": close != F.lag(close).over(slice_window),
            "ends_slice": F.lead(close).over(slice_window).isNull(),
        }
    )
    segments = (
        flagged.withColumn("piece", F.count_if("moved").over(slice_window))
        .groupBy("symbol", "slice", "piece")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.max(close).alias("close"),
            F.count("*").alias("candles"),
            F.count_if(F.col("volume") > 0).alias("traded_candles"),
            F.bool_or("ends_slice").alias("ends_slice"),
        )
    )

    is_boundary = (F.col("piece") == 0) | F.col("ends_slice")
    meets_min_length = F.col("candles") >= min_candles
    candidates = segments.filter(is_boundary | meets_min_length).withColumn(
        "lane", F.when(~is_boundary, F.col("slice"))
    )
    merge_window = Window.partitionBy("symbol", "lane").orderBy("start_ts")
    flagged_segments = candidates.withColumn(
        "moved", (F.col("piece") > 0) | (close != F.lag(close).over(merge_window))
    )
    return (
        flagged_segments.withColumn("spell", F.count_if("moved").over(merge_window))
        .groupBy("symbol", "lane", "spell")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.max(close).alias("close"),
            F.sum("candles").alias("candles"),
            F.sum("traded_candles").alias("traded_candles"),
        )
        .filter(meets_min_length)
        .drop("lane", "spell")
    )
