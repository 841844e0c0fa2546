"""Streaming upserts of listings, profiles and candles.

Each stored row records its source version and is only replaced by a later version, so the final
tables do not depend on arrival order or batch boundaries.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.footprint import Footprint
from wickline.operators.joins import filter_to_batch_range
from wickline.operators.upsert import get_latest_records, filter_newer_than_stored
from wickline.schemas import (
    CANDLE_KEY,
    CANDLE_VALUES,
    INSTANT,
    INT,
    LONG,
    PROFILE_VALUES,
    STOCK_VALUES,
    TEXT,
    TableSpec,
    struct,
)
from wickline.scratch import cached
from wickline.session import run_in_parallel
from wickline.sources import screening
from wickline.sources.candles import decode_responses, explode_candles
from wickline.sources.listings import decode_listings
from wickline.sources.profiles import decode_profiles
from wickline.streaming.runner import StreamJob, quarantine
from wickline.warehouse.table import Table

VERSION_COLUMNS = {"job_run_id": LONG, "source_id": LONG}

LIVE_CANDLES = TableSpec(
    "live_candles",
    struct(symbol=TEXT, ts=INSTANT, **CANDLE_VALUES, **VERSION_COLUMNS, pos=INT),
    CANDLE_KEY,
    by_period=True,
)
LIVE_PROFILES = TableSpec(
    "live_profiles",
    struct(symbol=TEXT, **PROFILE_VALUES, **VERSION_COLUMNS),
    ("symbol",),
)
LIVE_STOCKS = TableSpec(
    "live_stocks",
    struct(
        symbol=TEXT,
        **STOCK_VALUES,
        runs_listed=LONG,
        last_listed_at=INSTANT,
        **VERSION_COLUMNS,
    ),
    ("symbol",),
)
SIGHTINGS = TableSpec(
    "sightings", struct(symbol=TEXT, job_run_id=LONG), ("symbol", "job_run_id")
)


def get_or_seed_table(folder: str, spec: TableSpec, seed_df: DataFrame) -> Table:
    """Return a job's table, seeding it from `seed_df` on the first start. Seed rows rank as older than any input."""
    table = Table(seed_df.sparkSession, f"{folder}/{spec.name}", spec)
    table.create(
        seed_df.withColumns(dict.fromkeys((*VERSION_COLUMNS, "pos"), F.lit(None)))
    )
    return table


def candle_load(
    raw_candles: DataFrame, candles: DataFrame, stocks: DataFrame, folder: str
) -> StreamJob:
    """Upsert a stream of candle responses for known `stocks` into a table seeded from `candles`."""
    table = get_or_seed_table(folder, LIVE_CANDLES, candles)
    version_cols = [*VERSION_COLUMNS, "pos"]

    def validate(batch: DataFrame) -> DataFrame:
        return screening.reject_unlisted(
            decode_responses(batch), stocks.select("symbol"), skewed_like=batch
        )

    def merge(responses: DataFrame, label: str) -> None:
        updates = explode_candles(responses)
        stored = table.read(within=Footprint.of(updates))
        table.upsert(
            filter_newer_than_stored(
                get_latest_records(updates, CANDLE_KEY, version_cols),
                stored,
                CANDLE_KEY,
                version_cols,
            ),
            label,
        )

    return _build_validation_job(raw_candles, validate, merge, table, folder)


def profile_load(
    raw_profiles: DataFrame, profiles: DataFrame, stocks: DataFrame, folder: str
) -> StreamJob:
    """Upsert a stream of profile responses for known `stocks` into a table seeded from `profiles`."""
    table = get_or_seed_table(folder, LIVE_PROFILES, profiles)
    key_cols = LIVE_PROFILES.key
    version_cols = list(VERSION_COLUMNS)

    def validate(batch: DataFrame) -> DataFrame:
        return screening.reject_unlisted(
            decode_profiles(batch), stocks.select("symbol"), skewed_like=batch
        )

    def merge(responses: DataFrame, label: str) -> None:
        latest_updates = get_latest_records(
            responses.select(*LIVE_PROFILES.columns), key_cols, version_cols
        )
        table.upsert(
            filter_newer_than_stored(
                latest_updates, table.read(), key_cols, version_cols
            ),
            label,
        )

    return _build_validation_job(raw_profiles, validate, merge, table, folder)


def stock_load(raw_listings: DataFrame, stocks: DataFrame, folder: str) -> StreamJob:
    """Upsert listings into a table seeded from `stocks`, tracking each symbol's run count and last listing time.

    A second table stores the (symbol, run) pairs already processed, so that each is counted once.
    """
    listing_defaults = {"runs_listed": F.lit(0), "last_listed_at": F.lit(None)}
    table = get_or_seed_table(folder, LIVE_STOCKS, stocks.withColumns(listing_defaults))
    symbol_runs = Table(table.spark, f"{folder}/{SIGHTINGS.name}", SIGHTINGS)

    def merge(listings: DataFrame, label: str) -> None:
        existing_pairs = filter_to_batch_range(
            symbol_runs.read(before=label), listings, "job_run_id"
        )
        new_pairs = (
            listings.select(*SIGHTINGS.key)
            .distinct()
            .join(existing_pairs, list(SIGHTINGS.key), "left_anti")
        )
        combined = (
            table.read()
            .join(listings.select("symbol").distinct(), "symbol", "left_semi")
            .unionByName(
                listings.withColumnRenamed("fetched_at", "last_listed_at"),
                allowMissingColumns=True,
            )
            .unionByName(
                new_pairs.select("symbol", F.lit(1).alias("runs_listed")),
                allowMissingColumns=True,
            )
        )
        merged = combined.groupBy("symbol").agg(
            F.max(F.struct(*VERSION_COLUMNS, *STOCK_VALUES)).alias("newest"),
            F.sum("runs_listed").alias("runs_listed"),
            F.max("last_listed_at").alias("last_listed_at"),
        )
        run_in_parallel(
            table.spark,
            partial(table.upsert, merged.select("*", "newest.*"), label),
            partial(symbol_runs.append, new_pairs, label),
        )

    return _build_validation_job(raw_listings, decode_listings, merge, table, folder)


def _build_validation_job(
    source: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, str], None],
    table: Table,
    folder: str,
) -> StreamJob:
    """Build a job that decodes each batch once, merges accepted rows and quarantines rejected rows."""

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(validate(batch)) as validated:
            accepted = screening.filter_accepted(validated)
            run_in_parallel(
                table.spark,
                partial(merge, accepted, label),
                partial(quarantine, validated, folder, label),
            )

    return StreamJob(source, process_batch, table, folder)
