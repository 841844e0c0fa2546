"""Streaming jobs that maintain tables derived from the candle update feed.

A revision can lower a high, and a running aggregate cannot retract a value. These jobs therefore store
the latest version of each candle and recompute only the weeks or symbols affected by a batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import bar_aggregates
from wickline.analytics.ranges import (
    explode_breakouts,
    get_latest_candle_times,
    compute_52wk_statistics_at,
    summarize_window,
    filter_to_52wk_window,
)
from wickline.functions.calendar import YEAR_DAYS, add_days, utc_date
from wickline.functions.values import positive_or_null
from wickline.operators.footprint import Footprint
from wickline.operators.joins import filter_to_batch_range, lookup_join, size_in_bytes
from wickline.operators.upsert import get_latest_records, filter_newer_than_stored
from wickline.schemas import (
    CANDLE_KEY,
    CANDLE_VALUES,
    DATE,
    DOUBLE,
    FLOAT,
    INSTANT,
    LONG,
    PRICES,
    TEXT,
    TableSpec,
    struct,
)
from wickline.scratch import cached, checkpoint
from wickline.sources import screening
from wickline.sources.candles import validate_updates
from wickline.streaming.runner import StreamJob
from wickline.warehouse.table import Table

FEED_CANDLES = TableSpec(
    "fed_candles",
    struct(symbol=TEXT, ts=INSTANT, **CANDLE_VALUES, source_id=LONG),
    CANDLE_KEY,
    by_period=True,
)
WEEKLY_BARS = TableSpec(
    "weekly_bars",
    struct(
        symbol=TEXT,
        week_start=DATE,
        **dict.fromkeys(PRICES, FLOAT),
        volume=DOUBLE,
        candles=LONG,
    ),
    ("symbol", "week_start"),
)
LATEST_52WK = TableSpec(
    "latest_52wk",
    struct(
        symbol=TEXT,
        ts=INSTANT,
        close=FLOAT,
        high_52wk=FLOAT,
        low_52wk=FLOAT,
        volume_52wk_avg=DOUBLE,
        timestamp_52wk_count=LONG,
    ),
    ("symbol",),
)
ALERTS = TableSpec(
    "alerts",
    struct(
        update_id=LONG, side=TEXT, symbol=TEXT, ts=INSTANT, price=FLOAT, level=FLOAT
    ),
    ("update_id", "side"),
)


def weekly_bars(candle_updates: DataFrame, folder: str) -> StreamJob:
    """Maintain one bar per symbol and UTC week."""
    spark = candle_updates.sparkSession
    candles, bars = (
        Table(spark, f"{folder}/{spec.name}", spec)
        for spec in (FEED_CANDLES, WEEKLY_BARS)
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        updates = screening.filter_accepted(validate_updates(batch))
        footprint = Footprint.of(updates)
        _upsert_latest(candles, updates, footprint, label)
        candidates = candles.read(within=footprint.widened(days_before=7, days_after=7))
        candidates = candidates.withColumn("week_start", _week_start())
        affected_weeks = updates.select(
            "symbol", _week_start().alias("week_start")
        ).distinct()
        weekly_agg = candidates.groupBy(*WEEKLY_BARS.key).agg(
            *bar_aggregates("ts"), F.count("*").alias("candles")
        )
        bars.upsert(
            weekly_agg.join(affected_weeks, list(WEEKLY_BARS.key), "left_semi"), label
        )

    return StreamJob(candle_updates, process_batch, bars, folder)


def latest_52wk(
    candle_updates: DataFrame, candles: DataFrame, stocks: DataFrame, folder: str
) -> StreamJob:
    """Maintain 52-week statistics as of each symbol's latest candle, seeded from the stored `candles`.

    The window only moves forward, so the job seeds just the last 52 weeks of each symbol, and each batch
    prunes the period partitions that precede its symbols' windows.
    """
    spark = candle_updates.sparkSession
    history, statistics = (
        Table(spark, f"{folder}/{spec.name}", spec)
        for spec in (FEED_CANDLES, LATEST_52WK)
    )
    if not history.version():
        trailing_year = filter_to_52wk_window(
            candles.select(*CANDLE_KEY, *CANDLE_VALUES),
            checkpoint(get_latest_candle_times(candles)),
        )
        history.create(trailing_year.withColumn("source_id", F.lit(None)))
    statistics.create(summarize_window(history.read()))

    def process_batch(batch: DataFrame, label: str) -> None:
        updates = screening.filter_accepted(validate_updates(batch, stocks))
        _upsert_latest(history, updates, Footprint.of(updates), label)

        latest_times = get_latest_candle_times(updates).join(
            statistics.read(), "symbol", "left"
        )
        window_end = F.greatest("window_end", "ts")
        affected_symbols = latest_times.filter(
            F.col("window_end") >= add_days(window_end, -YEAR_DAYS)
        )
        with cached(
            affected_symbols.select("symbol", window_end.alias("window_end"))
        ) as window_ends:
            footprint = Footprint.of(
                window_ends.withColumnRenamed("window_end", "ts")
            ).widened(days_before=YEAR_DAYS)
            statistics.upsert(
                compute_52wk_statistics_at(
                    history.read(within=footprint.in_any_symbol()), window_ends
                ),
                label,
            )

    return StreamJob(candle_updates, process_batch, statistics, folder)


def breakout_alerts(
    candle_updates: DataFrame, candles: DataFrame, folder: str
) -> StreamJob:
    """Alert once for each update that is newer than a symbol's last stored candle and breaks its 52-week range.

    Breakout levels are computed from positive stored prices only, and are fixed when the job first starts.
    """
    spark = candle_updates.sparkSession
    levels_table = Table(spark, f"{folder}/levels", LATEST_52WK)
    alerts = Table(spark, f"{folder}/{ALERTS.name}", ALERTS)
    if not levels_table.version():
        cleaned_candles = candles.withColumns(
            {"high": positive_or_null("high"), "low": positive_or_null("low")}
        )
        levels_table.create(
            compute_52wk_statistics_at(
                cleaned_candles, checkpoint(get_latest_candle_times(candles))
            )
        )
    levels = levels_table.read().select(
        "symbol", F.col("ts").alias("stored_until"), "high_52wk", "low_52wk"
    )
    levels_size = size_in_bytes(levels)

    def process_batch(batch: DataFrame, label: str) -> None:
        prices = batch.select("update_id", *CANDLE_KEY, "high", "low")
        new_prices = lookup_join(prices, levels, "symbol", size=levels_size).filter(
            F.col("ts") > F.col("stored_until")
        )
        breakouts = new_prices.select(
            "update_id", *CANDLE_KEY, explode_breakouts("high_52wk", "low_52wk")
        ).distinct()
        existing_alerts = filter_to_batch_range(alerts.read(), batch, "update_id")
        alerts.append(
            breakouts.join(existing_alerts, list(ALERTS.key), "left_anti"), label
        )

    return StreamJob(candle_updates, process_batch, alerts, folder)


def _week_start() -> Column:
    return F.trunc(utc_date("ts"), "week")


def _upsert_latest(
    candles: Table, updates: DataFrame, footprint: Footprint, label: str
) -> None:
    latest_updates = get_latest_records(
        updates.select(*FEED_CANDLES.columns), CANDLE_KEY, ["source_id"]
    )
    candles.upsert(
        filter_newer_than_stored(
            latest_updates, candles.read(within=footprint), CANDLE_KEY, ["source_id"]
        ),
        label,
    )
