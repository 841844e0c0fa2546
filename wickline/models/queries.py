"""Named queries that fit models to the staged tables in an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.models import (
    anomalies,
    comovement,
    correlations,
    factor,
    forecasts,
    garch,
    industries,
    segments,
)
from wickline.sources.tables import Inputs


def leading_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily factor that explains the most return variation across symbols."""
    return factor.compute_leading_factor(Inputs(spark, data_dir).candles)


def liquid_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return covariance and correlation for the 500 most traded symbols."""
    return correlations.compute_liquid_correlations(Inputs(spark, data_dir).candles)


def approx_comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with highly similar returns across the whole market."""
    return comovement.find_comoving_pairs(Inputs(spark, data_dir).candles)


def fit_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) volatility model per symbol and forecast the next day's variance."""
    return garch.fit_garch(Inputs(spark, data_dir).candles)


def forecast_volume(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2023, 9, 1)
) -> DataFrame:
    """Forecast daily log volume from `cutoff` on, using a model trained on earlier days."""
    return forecasts.forecast_volume(Inputs(spark, data_dir).candles, cutoff)


def predict_52wk_breakout(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2023, 6, 1)
) -> DataFrame:
    """Predict the probability of a new 52-week high next month, for each month from `cutoff` on."""
    return forecasts.predict_breakouts(Inputs(spark, data_dir).candles, cutoff)


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by price level, liquidity and trading range."""
    return segments.cluster_symbols(Inputs(spark, data_dir).candles)


def infer_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each profile's industry from its name and stock description, to impute missing labels."""
    inputs = Inputs(spark, data_dir)
    return industries.infer_industry(inputs.profiles, inputs.stocks)


def score_bad_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candle from 0 to 1 as a possible feed error, with a reason for high scores."""
    return anomalies.score_candles(Inputs(spark, data_dir).candles)
