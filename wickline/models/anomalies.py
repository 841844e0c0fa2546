"""Anomaly scoring of candles to detect likely feed errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.calendar import utc_date
from wickline.functions.values import positive_or_null
from wickline.operators.joins import lookup_join
from wickline.operators.windows import with_neighbours
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES, PRICES
from wickline.scratch import checkpoint, materialize
from wickline.session import run_in_parallel

# The multiple of the symbol's baseline at which each measure scores 0.5.
ALERT_MULTIPLIERS = {"price_spike": 12.0, "wide_range": 12.0, "volume_jump": 8.0}

_PERCENTILE_ACCURACY = 200
_PRIOR_CANDLES = 20
_MIN_SCALE = 1e-3


def score_candles(candles: DataFrame, min_market_candles: int = 10) -> DataFrame:
    """Return (symbol, ts, score, reason) for every candle. Scores range from 0 to 1; `reason` is set at 0.5 and above.

    A real move, even a split, persists, while a bad price reverts on the next candle. Close and volume
    are therefore measured by how far they lie outside both neighbours, and the bar by its range. The
    close is adjusted for that day's market-wide move. Each measure is then normalized by the symbol's
    baseline, a median that is robust to outliers, shrunk toward the market baseline when history is short.
    Impossible and missing values score 1.
    """
    measures = materialize(_compute_measures(candles))
    symbol_baselines, market_changes = run_in_parallel(
        candles.sparkSession,
        lambda: checkpoint(_compute_symbol_baselines(measures)),
        lambda: checkpoint(_compute_market_changes(measures, min_market_candles)),
    )
    market_baselines = symbol_baselines.agg(
        *(_approx_median(f"own.{name}").alias(name) for name in ALERT_MULTIPLIERS)
    ).first()

    with_market = measures.withColumn("day", utc_date("ts")).join(
        F.broadcast(market_changes), "day", "left"
    )
    adjusted_spike = _distance_outside_neighbours(
        F.col("step_in") - F.col("market_in"), F.col("step_back") - F.col("market_back")
    )
    enriched = lookup_join(
        with_market, symbol_baselines, "symbol", skewed_like=candles
    ).withColumn(
        "price_spike",
        F.least(
            _distance_outside_neighbours(F.col("step_in"), F.col("step_back")),
            adjusted_spike,
        ),
    )

    measure_scores = [
        _score_measure(name, market_baselines[name] or _MIN_SCALE)
        for name in ALERT_MULTIPLIERS
    ]
    fault_score = F.when(
        F.col("fault").isNotNull(),
        F.struct(F.lit(1.0).alias("score"), F.col("fault").alias("reason")),
    )
    scored = enriched.withColumn(
        "worst", F.greatest(fault_score, *measure_scores)
    ).select(*CANDLE_KEY, "worst.*")
    return scored.withColumn("reason", F.when(F.col("score") >= 0.5, F.col("reason")))


def _compute_measures(candles: DataFrame) -> DataFrame:
    """Compute log changes from the nearest positive closes and volumes, the log range, and any validation `fault`."""
    valid_close_date = F.when(F.col("close") > 0, utc_date("ts"))
    df = with_neighbours(
        candles,
        close=positive_or_null("close"),
        volume=positive_or_null("volume"),
        day=valid_close_date,
    )

    def log_change(name: str, neighbour: str) -> Column:
        return F.log(positive_or_null(name) / F.col(f"{neighbour}_{name}")).cast(
            "float"
        )

    has_impossible_value = (
        (F.least(*PRICES) <= 0)
        | (F.col("volume") < 0)
        | (F.col("high") < F.greatest(*PRICES))
        | (F.col("low") > F.least(*PRICES))
    )
    has_missing_value = F.greatest(*map(F.isnull, CANDLE_VALUES))
    return df.select(
        *CANDLE_KEY,
        F.when(has_impossible_value, "impossible_value")
        .when(has_missing_value, "missing_value")
        .alias("fault"),
        (~utc_date("ts").eqNullSafe(F.col("next_day"))).alias("closes_day"),
        log_change("close", "previous").alias("step_in"),
        log_change("close", "next").alias("step_back"),
        F.abs(F.log(positive_or_null("high") / positive_or_null("low")))
        .cast("float")
        .alias("wide_range"),
        log_change("volume", "previous").alias("volume_step"),
        _distance_outside_neighbours(
            log_change("volume", "previous"), log_change("volume", "next")
        )
        .cast("float")
        .alias("volume_jump"),
    )


def _compute_symbol_baselines(measures: DataFrame) -> DataFrame:
    """Compute each symbol's candle count (`seen`) and median magnitude per measure (`own`), excluding zeros."""
    magnitudes = {
        "price_spike": F.abs("step_in"),
        "wide_range": F.col("wide_range"),
        "volume_jump": F.abs("volume_step"),
    }
    medians = [
        _approx_median(F.nullif(magnitude, F.lit(0.0))).alias(name)
        for name, magnitude in magnitudes.items()
    ]
    return measures.groupBy("symbol").agg(
        F.count("*").alias("seen"), F.struct(*medians).alias("own")
    )


def _compute_market_changes(measures: DataFrame, min_candles: int) -> DataFrame:
    """Compute the median log change from the previous and next close for each date with enough symbols."""
    closes_by_day = measures.filter("closes_day").groupBy(utc_date("ts").alias("day"))
    daily_changes = closes_by_day.agg(
        F.count("step_in").alias("candles"),
        _approx_median("step_in").alias("market_in"),
        _approx_median("step_back").alias("market_back"),
    )
    return daily_changes.filter(F.col("candles") >= min_candles).drop("candles")


def _score_measure(name: str, market_baseline: float) -> Column:
    """Return (score, reason) for one measure, relative to a weighted average of the symbol and market baselines."""
    symbol_weight = F.col("seen") / (F.col("seen") + _PRIOR_CANDLES)
    baseline = (
        symbol_weight * F.coalesce(f"own.{name}", F.lit(market_baseline))
        + (1 - symbol_weight) * market_baseline
    )
    alert_ratio = F.coalesce(name, F.lit(0.0)) / (
        ALERT_MULTIPLIERS[name] * F.greatest(baseline, F.lit(_MIN_SCALE))
    )
    return F.struct(
        (alert_ratio / (1 + alert_ratio)).alias("score"), F.lit(name).alias("reason")
    )


def _approx_median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, _PERCENTILE_ACCURACY)


def _distance_outside_neighbours(from_previous: Column, from_next: Column) -> Column:
    """Return how far a value lies outside its neighbours, given its difference from each; null if either is null."""
    same_sign = from_previous * from_next > 0
    return F.when(same_sign, F.least(F.abs(from_previous), F.abs(from_next))).when(
        ~same_sign, 0.0
    )
