"""Candle and profile fetch attempts, without their payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.warehouse.layout import CANDLES, PROFILES


def union_fetch_attempts(raw_candles: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Union candle and profile fetch attempts (both batch or both streaming) without deduplicating.

    Returns (kind, response_id, job_run_id, symbol, fetched_at, http_status).
    """
    columns = ("response_id", "job_run_id", "symbol", "fetched_at", "http_status")
    candle_attempts = raw_candles.select(F.lit(CANDLES).alias("kind"), *columns)
    return candle_attempts.union(
        raw_profiles.select(F.lit(PROFILES).alias("kind"), *columns)
    )
