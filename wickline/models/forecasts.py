"""Forecasting models pooled across symbols. Each is trained before a cutoff date and applied from that date on."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.analytics.daily import (
    daily_window,
    daily_closes_with_previous,
    gross_return,
    month_closes,
    next_month_value,
    aggregate_daily,
)
from wickline.functions.values import as_double
from wickline.models.series import MAX_ABS_RETURN
from wickline.scratch import checkpoint, materialize

# A small ridge penalty keeps the coefficients finite when the training data is tiny or perfectly separable.
_REG_PARAM = 1e-3


def forecast_volume(
    candles: DataFrame, cutoff: date, min_history: int = 20
) -> DataFrame:
    """Return one-day-ahead forecasts of each symbol's log volume, with the `actual` and `previous` values.

    A linear model predicts the deviation from the symbol's rolling mean, using the deviations of its last few
    days and its long-run mean as features. All terms are relative, so one model fits stocks of any size.
    """
    daily_volume = aggregate_daily(
        candles.filter(F.col("volume") > 0), F.sum("volume").alias("volume")
    )
    log_volume = daily_volume.withColumn("actual", F.log("volume"))

    def trailing_mean(start_offset: int) -> Column:
        return F.avg("actual").over(daily_window().rowsBetween(start_offset, -1))

    lag_stats = {
        "previous": F.lag("actual").over(daily_window()),
        "second_last": F.lag("actual", 2).over(daily_window()),
        "last_week": trailing_mean(-5),
        "long_run": trailing_mean(Window.unboundedPreceding),
    }
    history_df = log_volume.withColumns(
        {
            **lag_stats,
            "recent": trailing_mean(-min_history),
            "seen": F.row_number().over(daily_window()) - 1,
        }
    )
    features = {
        f"{name}_gap": (F.col(name) - F.col("recent")).cast("float")
        for name in lag_stats
    }
    features_df = history_df.filter(F.col("seen") >= min_history).withColumns(features)
    examples = materialize(
        features_df.select("symbol", "day", "actual", "previous", "recent", *features)
    )
    train_df = examples.filter(F.col("day") < cutoff).withColumn(
        "label", F.col("actual") - F.col("recent")
    )
    predicted_deviation = _fit_score_column(
        LinearRegression(solver="normal", regParam=_REG_PARAM), train_df, list(features)
    )
    return examples.filter(F.col("day") >= cutoff).select(
        "symbol",
        "day",
        "actual",
        "previous",
        (F.col("recent") + predicted_deviation).alias("predicted"),
    )


def predict_breakouts(candles: DataFrame, cutoff: date) -> DataFrame:
    """Predict, at each month end, the probability that a symbol closes above its 52-week high in the next month.

    The main predictor is the distance to the high, normalised by the symbol's mean absolute daily return.
    """
    mean_abs_return = F.avg(
        F.when(
            F.col("previous_close").isNotNull(),
            F.least(F.abs(F.log(gross_return())), F.lit(MAX_ABS_RETURN)),
        )
    )
    monthly_df = month_closes(
        daily_closes_with_previous(candles), swing=mean_abs_return
    )
    volatility = (
        F.coalesce(F.avg("swing").over(daily_window().rowsBetween(-2, 0)), F.lit(0.0))
        + 1e-3
    )
    distance = F.log(as_double("top_close") / as_double("close"))
    features = {
        "distance": F.sqrt(F.least(distance, F.lit(1.0))),
        "swings_away": F.log1p(distance / volatility),
        "swings_away_capped": F.least(distance / volatility, F.lit(20.0)),
        "log_swing": F.log(volatility),
        "high_is_fresh": (F.col("month_high") == F.col("top_close")).cast("double"),
    }
    features_df = monthly_df.withColumns(
        {**features, "broke_out": next_month_value("month_high") > F.col("top_close")}
    )
    examples = checkpoint(features_df.filter(F.col("broke_out").isNotNull()))
    train_df = examples.filter(F.col("month") < cutoff).withColumn(
        "label", F.col("broke_out").cast("double")
    )
    classifier = LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-4)
    log_odds = _fit_score_column(classifier, train_df, list(features))
    return examples.filter(F.col("month") >= cutoff).select(
        "symbol",
        "month",
        "close",
        "top_close",
        "broke_out",
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def _fit_score_column(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> Column:
    """Fit a linear model and return its score as a column expression, or 0 if the training set is empty."""
    if train_df.isEmpty():
        return F.lit(0.0)
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(train_df)
    )
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients.toArray(), features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
