"""Trailing 52-week high, low and volume statistics, and metrics derived from them.

Each candle's window covers the same symbol's candles from 364 days (of 24 hours each) earlier
through the candle's own timestamp, with both bounds inclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.calendar import YEAR_DAYS, add_days, time_slice, utc_date
from wickline.functions.values import as_double, positive_or_null
from wickline.operators.joins import lookup_join
from wickline.operators.ranking import with_row_number
from wickline.operators.sliding_median import trailing_median
from wickline.operators.windows import (
    WindowAggregate,
    max_of,
    min_of,
    previous,
    with_running_aggregates,
    count_where,
    total,
    trailing,
    wide_trailing,
)
from wickline.schemas import CANDLE_KEY
from wickline.scratch import checkpoint


def _volume_aggregates(suffix: str) -> dict[str, WindowAggregate]:
    return {
        f"_volume_{suffix}": total(F.col("volume")),
        f"_volumes_{suffix}": count_where(F.isnotnull("volume")),
    }


def _mean_volume(suffix: str) -> Column:
    return F.try_divide(f"_volume_{suffix}", f"_volumes_{suffix}").alias(
        f"volume_{suffix}_avg"
    )


def _range_aggregates(suffix: str) -> dict[str, WindowAggregate]:
    return {
        f"high_{suffix}": max_of(F.col("high")),
        f"low_{suffix}": min_of(F.col("low")),
        **_volume_aggregates(suffix),
    }


def _range_columns(suffix: str) -> list[Column | str]:
    return [f"high_{suffix}", f"low_{suffix}", _mean_volume(suffix)]


def with_52wk_statistics(
    candles: DataFrame,
    between: tuple[Column, Column] | None = None,
    row_count: int | None = None,
    skewed_like: DataFrame | None = None,
    **more: WindowAggregate,
) -> DataFrame:
    """Add `high_52wk`, `low_52wk`, `volume_52wk_avg`, `timestamp_52wk_count` and any extra aggregates in `more`.

    Nulls are ignored, but the count includes every candle in the window. See `trailing` for the other arguments.
    """
    aggregates = {
        **_range_aggregates("52wk"),
        "timestamp_52wk_count": count_where(F.lit(True)),
        **more,
    }
    windowed = trailing(
        candles,
        {YEAR_DAYS: aggregates},
        between=between,
        row_count=row_count,
        skewed_like=skewed_like,
    )
    return windowed.select(
        *candles.columns, *_range_columns("52wk"), "timestamp_52wk_count", *more
    )


def trailing_ranges(
    candles: DataFrame, weeks: Sequence[int] = (4, 13, 26)
) -> DataFrame:
    """Compute each candle's trailing high, low and average volume for several window sizes in one pass."""
    windowed = wide_trailing(
        candles,
        {7 * num_weeks: _range_aggregates(f"{num_weeks}wk") for num_weeks in weeks},
    )
    return windowed.select(
        *CANDLE_KEY,
        *(column for num_weeks in weeks for column in _range_columns(f"{num_weeks}wk")),
    )


def get_latest_candle_times(candles: DataFrame) -> DataFrame:
    """Return each symbol's latest candle timestamp as (symbol, window_end)."""
    return candles.groupBy("symbol").agg(F.max("ts").alias("window_end"))


def compute_52wk_statistics_at(candles: DataFrame, window_ends: DataFrame) -> DataFrame:
    """Return the close and 52-week statistics for one candle per symbol, identified by (symbol, window_end).

    A single window per symbol needs only a filter and an aggregation, which avoids a sort.
    """
    return summarize_window(
        filter_to_52wk_window(
            candles.select(*CANDLE_KEY, "high", "low", "close", "volume"), window_ends
        )
    )


def filter_to_52wk_window(candles: DataFrame, window_ends: DataFrame) -> DataFrame:
    """Filter candles to the 52 weeks ending at each symbol's `window_end`."""
    in_window = F.col("ts").between(
        add_days("window_end", -YEAR_DAYS), F.col("window_end")
    )
    return (
        lookup_join(candles, window_ends, "symbol").filter(in_window).drop("window_end")
    )


def summarize_window(candles: DataFrame) -> DataFrame:
    """Aggregate candles that are already filtered to one window per symbol."""
    return candles.groupBy("symbol").agg(
        F.max("ts").alias("ts"),
        F.max_by("close", "ts").alias("close"),
        F.max("high").alias("high_52wk"),
        F.min("low").alias("low_52wk"),
        F.avg("volume").alias("volume_52wk_avg"),
        F.count("*").alias("timestamp_52wk_count"),
    )


def screener(candles: DataFrame, stocks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each stock's latest positive close with its 52-week range and rank it within its industry."""
    latest_stats = compute_52wk_statistics_at(
        candles, checkpoint(get_latest_candle_times(candles.filter(F.col("close") > 0)))
    )
    companies = stocks.select("symbol", "description").join(
        profiles.select("symbol", "name", "industry", "market_capitalization"),
        "symbol",
        "left",
    )
    off_high = as_double("close") / positive_or_null("high_52wk").cast("double") - 1
    stock_stats = checkpoint(
        companies.join(latest_stats.drop("timestamp_52wk_count"), "symbol").withColumn(
            "off_high", off_high
        )
    )

    rank_keys = ["industry", "off_high"]
    eligible = stock_stats.filter(
        (F.col("industry") != "") & F.col("off_high").isNotNull()
    ).select("symbol", *rank_keys)
    numbered = with_row_number(eligible, ["industry"], [F.desc("off_high"), "symbol"])
    ties = (
        numbered.groupBy(*rank_keys)
        .agg(F.min("place").alias("best_place"), F.count("*").alias("tied"))
        .filter("tied > 1")
    )
    ranks = lookup_join(numbered, ties, rank_keys, "left").select(
        "symbol", F.coalesce("best_place", "place").cast("int").alias("industry_rank")
    )
    return stock_stats.join(ranks, "symbol", "left")


def age_of_extremes(candles: DataFrame) -> DataFrame:
    """Return each candle's 52-week high and low with their timestamps and ages. Ties use the latest timestamp."""
    micros = F.unix_micros("ts")
    aggregates = {
        "top": max_of(
            F.when(F.col("high").isNotNull(), F.struct("high", micros.alias("at")))
        ),
        "bottom": min_of(
            F.when(F.col("low").isNotNull(), F.struct("low", (-micros).alias("at")))
        ),
    }
    high_ts = F.timestamp_micros("top.at")
    low_ts = F.timestamp_micros(-F.col("bottom.at"))
    return wide_trailing(candles, {YEAR_DAYS: aggregates}).select(
        *CANDLE_KEY,
        F.col("top.high").alias("high_52wk"),
        high_ts.alias("high_ts"),
        F.datediff(utc_date("ts"), utc_date(high_ts)).alias("days_since_high"),
        F.col("bottom.low").alias("low_52wk"),
        low_ts.alias("low_ts"),
        F.datediff(utc_date("ts"), utc_date(low_ts)).alias("days_since_low"),
    )


def explode_breakouts(upper_col: str, lower_col: str) -> Column:
    """Generate a (side, price, level) row for each high above `upper_col` and each positive low below `lower_col`."""

    def build_breakout(side: str, level_col: str, is_breakout: Column) -> Column:
        details = F.struct(
            F.lit(side).alias("side"),
            F.col(side).alias("price"),
            F.col(level_col).alias("level"),
        )
        return F.when(is_breakout, details)

    is_above = F.col("high") > F.col(upper_col)
    is_below = positive_or_null("low") < F.col(lower_col)
    return F.inline(
        F.array_compact(
            F.array(
                build_breakout("high", upper_col, is_above),
                build_breakout("low", lower_col, is_below),
            )
        )
    )


def new_extremes(candles: DataFrame) -> DataFrame:
    """Find candles that set a new 52-week high or low, considering only positive prices.

    Each symbol's first 52 weeks are excluded because the lookback window is incomplete.
    """
    aggregates = {
        "upper": max_of(positive_or_null("high")),
        "lower": min_of(positive_or_null("low")),
    }
    windowed = trailing(candles, {YEAR_DAYS: aggregates}, include_current=False)
    breakouts = windowed.select(*CANDLE_KEY, explode_breakouts("upper", "lower"))
    warmup_ends = checkpoint(
        candles.groupBy("symbol").agg(
            add_days(F.min("ts"), YEAR_DAYS).alias("judged_from")
        )
    )
    eligible = lookup_join(
        breakouts, warmup_ends, "symbol", skewed_like=candles
    ).filter(F.col("ts") >= F.col("judged_from"))
    return eligible.select(
        *CANDLE_KEY, "side", "price", F.col("level").alias("previous_extreme")
    )


def volume_spikes(
    candles: DataFrame,
    profiles: DataFrame,
    spike_factor: float = 3.0,
    min_observations: int = 20,
) -> DataFrame:
    """Find candles whose volume exceeds `spike_factor` times the 52-week average.

    The average must be positive and based on at least `min_observations` non-null volumes.
    """
    avg_volume = F.col("volume_52wk_avg")
    windowed = trailing(candles, {YEAR_DAYS: _volume_aggregates("52wk")}).filter(
        F.col("_volumes_52wk") >= min_observations
    )
    spikes = windowed.select(*CANDLE_KEY, "volume", _mean_volume("52wk")).filter(
        (avg_volume > 0) & (as_double("volume") > spike_factor * avg_volume)
    )
    return lookup_join(
        spikes,
        profiles.select("symbol", "industry"),
        "symbol",
        "left",
        skewed_like=candles,
    ).select(
        *CANDLE_KEY,
        "industry",
        "volume",
        avg_volume,
        (as_double("volume") / avg_volume).alias("multiple"),
    )


def yearly_returns(candles: DataFrame, tolerance_days: int = 14) -> DataFrame:
    """Compute the return of each positive close relative to the latest positive close as of 52 weeks earlier.

    The return is null if the base close was more than `tolerance_days` old at that point.
    The as-of lookup avoids a join by duplicating each candle as a base row 52 weeks later and
    forward-filling the latest base values.
    """
    is_base = F.col("is_base")
    closes = candles.filter(F.col("close") > 0).select(*CANDLE_KEY, "close")
    exploded = closes.withColumn("is_base", F.explode(F.lit([False, True])))
    timeline = exploded.withColumn(
        "effective", F.when(is_base, add_days("ts", YEAR_DAYS)).otherwise(F.col("ts"))
    )
    base_aggregates = {
        f"base_{name}": previous(F.when(is_base, F.col(name)))
        for name in ("ts", "close")
    }
    forward_filled = with_running_aggregates(
        timeline, before=base_aggregates, order=["effective", "ts"]
    ).filter(~is_base)
    within_tolerance = F.col("base_ts") >= add_days("ts", -YEAR_DAYS - tolerance_days)
    with_base = forward_filled.select(
        *closes.columns,
        *(
            F.when(within_tolerance, F.col(name)).alias(name)
            for name in base_aggregates
        ),
    )
    return with_base.withColumn(
        "return_52wk", as_double("close") / as_double("base_close") - 1
    )


def median_closes(candles: DataFrame) -> DataFrame:
    """Compute the trailing 52-week median close for each candle. See `trailing_median` for accuracy."""
    return trailing_median(candles, "close", YEAR_DAYS).toDF(
        *CANDLE_KEY, "closes", "median_close"
    )


def affected_windows(candles: DataFrame) -> DataFrame:
    """Find candles within 52 weeks of a candle that the latest run wrote for the same symbol.

    Rows flagged `after_change` have a changed candle in their window. A refresh that only looks back from
    each change selects the `before_change` rows instead, leaving the `missed` rows stale.

    To avoid a sort, timestamps are grouped into 52-week buckets. A change is in range if and only if
    the first or last change in the candle's bucket, or in an adjacent bucket, is in range.
    """
    latest_run_id = candles.agg(F.max("job_run_id")).first()[0]
    is_changed = F.coalesce(F.col("job_run_id") == F.lit(latest_run_id), F.lit(False))
    flagged = candles.select(
        *CANDLE_KEY,
        is_changed.alias("changed"),
        time_slice("ts", YEAR_DAYS).alias("year"),
    )
    change_bounds = (
        flagged.filter("changed")
        .groupBy("symbol", "year")
        .agg(F.array(F.min("ts"), F.max("ts")).alias("ends"))
    )
    replicated_bounds = change_bounds.withColumn(
        "year", F.explode(F.sequence(F.col("year") - 1, F.col("year") + 1))
    )
    changes = replicated_bounds.groupBy("symbol", "year").agg(
        F.flatten(F.collect_list("ends")).alias("changes")
    )

    ts = F.col("ts")
    classified = lookup_join(flagged, checkpoint(changes), ["symbol", "year"]).select(
        *CANDLE_KEY,
        "changed",
        F.exists(
            "changes", lambda change_ts: change_ts.between(ts, add_days(ts, YEAR_DAYS))
        ).alias("before_change"),
        F.exists(
            "changes", lambda change_ts: change_ts.between(add_days(ts, -YEAR_DAYS), ts)
        ).alias("after_change"),
    )
    before_change = F.col("before_change")
    after_change = F.col("after_change")
    return classified.filter(before_change | after_change).withColumn(
        "missed", after_change & ~before_change
    )
