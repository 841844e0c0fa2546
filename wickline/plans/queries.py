"""Named jobs that read their source tables from an input folder.

Jobs write their output under `folder`, which defaults to a new directory in the shared checkpoint folder. If
that warehouse is missing a table the job needs, it is first seeded from the input folder.
Default timestamps are fixed for reproducibility; the CLI does not use them.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import schemas
from wickline.functions.calendar import timestamp_literal
from wickline.operators.sparse import sparse_join
from wickline.plans import exports, history, lookups, mending, repairs, requests
from wickline.plans.refresh import refresh_52wk
from wickline.plans.requests import RequestOptions
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES
from wickline.scratch import new_scratch_path
from wickline.sources.tables import Inputs
from wickline.warehouse.layout import CANDLES, CANDLES_52WK, PROFILES, STOCKS, Warehouse
from wickline.warehouse.table import VERSION, Table

log = logging.getLogger(__name__)

LOAD_TIME = datetime(2024, 3, 25, tzinfo=UTC)
EXCHANGE_ZONE = "America/Chicago"

_STATISTICS = ("high_52wk", "low_52wk", "volume_52wk_avg")


def _seed_warehouse(
    inputs: Inputs, folder: str | None, *specs: schemas.TableSpec
) -> Warehouse:
    warehouse = Warehouse(inputs.spark, folder)
    warehouse.seed(inputs.by_name(*specs))
    return warehouse


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest candle from a successful run."""
    inputs = Inputs(spark, data_dir)
    return requests.compute_high_water_marks(inputs.candles, inputs.job_runs)


def fetch_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2024, 2, 24, 3, 30, tzinfo=UTC),
    zone: str = EXCHANGE_ZONE,
    resolution: str = "D",
    start: datetime | None = None,
    end: datetime | None = None,
    skip: int = -1,
    limit: int = -1,
) -> DataFrame:
    """Return the time range of each stock's next candle request."""
    symbols = Inputs(spark, data_dir).stocks.select("symbol")
    watermarks = high_water_marks(spark, data_dir)
    return requests.plan_requests(
        symbols,
        watermarks,
        now,
        RequestOptions(zone, resolution, start, end, skip, limit),
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, *, bridge_days: int = 7
) -> DataFrame:
    """Return the requests needed to repair gaps, invalid candles and unadjusted splits in each symbol's history."""
    return repairs.plan_repairs(Inputs(spark, data_dir).candles, bridge_days)


def symbol_page(
    spark: SparkSession, data_dir: str, *, skip: int = 5, limit: int = 50
) -> DataFrame:
    """Return the page of stocks that a partial load processes."""
    stocks = Inputs(spark, data_dir).stocks.select("symbol", *schemas.STOCK_VALUES)
    return requests.paginate(stocks, skip, limit).select(
        "symbol", "place", *schemas.STOCK_VALUES
    )


def verify_52wk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the legacy 52-week table that are missing, stale or have no matching candle."""
    return mending.detect_drift(
        *map(Inputs(spark, data_dir).read, schemas.LEGACY_TABLES)
    )


def repair_52wk_table(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Repair the legacy 52-week table in a recorded run, and return every row with the action applied to it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, folder)
    legacy = zip(
        (schemas.CANDLES.name, schemas.CANDLES_52WK.name),
        map(inputs.read, schemas.LEGACY_TABLES),
        strict=True,
    )
    warehouse.seed(
        dict(legacy) | inputs.by_name(schemas.JOB_DEFINITIONS, schemas.JOB_RUNS)
    )
    return mending.repair_drift(warehouse, now)


def export_changed_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    since: datetime | None = datetime(2024, 2, 11, 3, tzinfo=UTC),
) -> DataFrame:
    """Export the candles inserted or updated after a cursor, and return the exported batch."""
    return exports.export_changes(
        Inputs(spark, data_dir).candles,
        folder or new_scratch_path(spark, "export"),
        since,
    )


def pack_candle_payloads(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Export all candles as JSON pages of parallel arrays, and return the pages read back from the files."""
    folder = folder or new_scratch_path(spark, "pages")
    exports.write_pages(Inputs(spark, data_dir).candles, folder)
    return exports.read_pages(spark, folder)


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols added, removed or changed between consecutive listings."""
    return history.detect_listing_changes(Inputs(spark, data_dir).raw_listings)


def profile_history(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the table of company profile versions, and return it."""
    table = Table(
        spark,
        folder or new_scratch_path(spark, "profile-versions"),
        history.PROFILE_VERSIONS,
    )
    table.replace(history.build_profile_versions(Inputs(spark, data_dir).raw_profiles))
    return table.read()
