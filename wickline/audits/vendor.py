"""Vendor audits: retry outcomes, timestamp anomalies and reconciliation against the update feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.values import as_double
from wickline.operators.upsert import get_latest_records
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES
from wickline.sources import screening
from wickline.sources.attempts import union_fetch_attempts
from wickline.sources.candles import (
    validate_updates,
    get_valid_responses,
    explode_candles,
)


def summarize_retries(raw_candles: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Count symbols fetched on the first attempt, after a retry, or never, per run and request kind.

    `longest_wait` is the maximum number of seconds between a symbol's first attempt and first successful response.
    """
    attempt_id = F.col("response_id")
    success_id = F.when(screening.is_http_ok(), F.col("response_id"))
    fetched_epoch = F.unix_seconds("fetched_at")
    symbol_stats = (
        union_fetch_attempts(raw_candles, raw_profiles)
        .groupBy("job_run_id", "kind", "symbol")
        .agg(
            F.count_distinct(attempt_id).alias("attempts"),
            (F.min(success_id) > F.min(attempt_id)).alias("retried"),
            (
                F.min_by(fetched_epoch, success_id)
                - F.min_by(fetched_epoch, attempt_id)
            ).alias("wait"),
        )
    )
    return symbol_stats.groupBy("job_run_id", "kind").agg(
        F.count("*").alias("symbols"),
        F.sum("attempts").alias("attempts"),
        F.count_if(~F.col("retried")).alias("at_once"),
        F.count_if("retried").alias("after_retry"),
        F.count_if(F.isnull("retried")).alias("never"),
        F.max("wait").alias("longest_wait"),
    )


def find_timestamp_anomalies(raw_candles: DataFrame) -> DataFrame:
    """Find valid responses with timestamps that are outside the requested range, duplicated or out of order.

    Loads accept all of these responses. Timestamps after the requested range are the most serious because
    they advance the high-water mark past days that were never requested.
    """

    def count_timestamps(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("times", predicate))

    timestamps = F.transform("document.t", lambda ts: F.coalesce(ts, F.lit(0)))
    responses = get_valid_responses(raw_candles).withColumn("times", timestamps)
    response_stats = responses.select(
        F.col("source_id").alias("response_id"),
        "job_run_id",
        "symbol",
        F.size("times").alias("candles"),
        count_timestamps(lambda ts: ts < F.col("from_epoch")).alias("too_early"),
        count_timestamps(lambda ts: ts > F.col("to_epoch")).alias("too_late"),
        (F.size("times") - F.size(F.array_distinct("times"))).alias("repeated"),
        (F.col("times") != F.sort_array("times")).alias("unordered"),
    )
    return response_stats.filter(
        "too_early + too_late + repeated > 0 OR unordered"
    ).distinct()


def reconcile_sources(raw_candles: DataFrame, candle_updates: DataFrame) -> DataFrame:
    """Count each symbol's candles present in both the responses and the update feed, and how many of them differ.

    Compares the latest version from each source. `largest_close_gap` is relative to the larger absolute close.
    """

    def get_latest_values(
        candles: DataFrame, version_cols: list[str], struct_name: str
    ) -> DataFrame:
        values = candles.select(
            *CANDLE_KEY, *version_cols, F.struct(*CANDLE_VALUES).alias(struct_name)
        )
        return get_latest_records(values, CANDLE_KEY, version_cols).drop(*version_cols)

    vendor_candles = get_latest_values(
        explode_candles(get_valid_responses(raw_candles)),
        ["job_run_id", "source_id", "pos"],
        "fetched",
    )
    feed_candles = get_latest_values(
        screening.filter_accepted(validate_updates(candle_updates)),
        ["source_id"],
        "fed",
    )
    vendor_close = as_double("fetched.close")
    feed_close = as_double("fed.close")
    relative_diff = F.when(vendor_close == feed_close, 0.0).when(
        vendor_close != feed_close,
        F.abs(vendor_close - feed_close)
        / F.greatest(F.abs(vendor_close), F.abs(feed_close)),
    )
    matched = vendor_candles.join(feed_candles, list(CANDLE_KEY))
    return matched.groupBy("symbol").agg(
        F.count("*").alias("shared"),
        F.count_if(F.col("fetched") != F.col("fed")).alias("differing"),
        F.max(relative_diff).alias("largest_close_gap"),
    )
