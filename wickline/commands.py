"""Warehouse management commands. Each takes a SparkSession and paths, and uses the current time by default."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.plans import exports, maintenance, mending
from wickline.plans import load as loading
from wickline.plans.landing import Feeds
from wickline.plans.refresh import get_current_high_water_marks, refresh_52wk
from wickline.plans.requests import RequestOptions, localize, plan_requests
from wickline.plans.updates import merge_updates
from wickline.sources.tables import Inputs
from wickline.warehouse.layout import CANDLES, Warehouse
from wickline.warehouse.ledger import LOAD_JOB, Ledger


def init(
    spark: SparkSession,
    warehouse: str,
    *,
    import_from: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Create a warehouse, optionally importing the ledger and staging tables from a directory."""
    target = Warehouse(spark, warehouse)
    tables = (
        Inputs(spark, import_from).by_name(*schemas.STORED_TABLES)
        if import_from
        else {}
    )
    maintenance.set_up(target, tables, strict=strict)
    return maintenance.describe_views(target)


def start_run(
    spark: SparkSession, warehouse: str, *, now: datetime | None = None
) -> None:
    """Start a job run in the ledger and print its ID, which the fetcher uses to tag the rows it delivers."""
    print(
        Ledger(_open_existing_warehouse(spark, warehouse)).start_run(
            LOAD_JOB, _resolve_timestamp(now)
        )
    )


def plan(
    spark: SparkSession,
    warehouse: str,
    *,
    now: datetime | None = None,
    zone: str = "UTC",
    resolution: str = "D",
    start: datetime | None = None,
    end: datetime | None = None,
    skip: int = -1,
    limit: int = -1,
) -> DataFrame:
    """List the candle requests that a fetcher should make next."""
    source = _open_existing_warehouse(spark, warehouse)
    high_water_marks = get_current_high_water_marks(source)
    options = RequestOptions(zone, resolution, start, end, skip, limit)
    return plan_requests(
        source.stocks.read().select("symbol"),
        high_water_marks,
        _resolve_timestamp(now, zone),
        options,
    )


def load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    *,
    now: datetime | None = None,
    zone: str = "UTC",
    resolution: str = "D",
    start: datetime | None = None,
    end: datetime | None = None,
    catch_up: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load the raw tables in a directory into a warehouse, creating the warehouse if needed.

    `start` and `end` override the computed time range of the planned candle requests.
    """
    request_options = RequestOptions(zone, resolution, start, end)
    load_options = loading.LoadOptions(
        catch_up=catch_up, strict=strict, requests=request_options
    )
    counts = loading.scheduled_load(
        spark, data_dir, warehouse, _resolve_timestamp(now, zone), load_options
    )
    return counts.orderBy("job_run_id", "target")


def load_files(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    warehouse: str,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Load a directory of JSON Lines candle responses for the symbols in the input directory's listings."""
    listings = Inputs(spark, data_dir).raw_listings
    return loading.load_files(
        _open_existing_warehouse(spark, warehouse),
        folder,
        listings,
        _resolve_timestamp(now),
    ).orderBy("job_run_id")


def backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    start: datetime,
    end: datetime,
    *,
    now: datetime | None = None,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Backfill candles for a time range from the responses in a directory, including those already loaded."""
    feeds = Feeds.from_inputs(Inputs(spark, data_dir), CANDLES)
    outcomes = loading.backfill(
        _open_existing_warehouse(spark, warehouse),
        feeds,
        start,
        end,
        zone,
        _resolve_timestamp(now, zone),
        strict=strict,
    )
    return outcomes.groupBy("action").count()


def merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    *,
    now: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge the update feed from a directory into a warehouse and refresh the 52-week table."""
    target = _open_existing_warehouse(spark, warehouse)
    outcomes = merge_updates(
        target,
        Inputs(spark, data_dir).candle_updates,
        _resolve_timestamp(now),
        strict=strict,
    )
    refresh_52wk(target)
    return outcomes.groupBy("action").count()


def publish(spark: SparkSession, warehouse: str) -> None:
    """Register a warehouse's views in the session catalog and print their namespace."""
    source = _open_existing_warehouse(spark, warehouse)
    source.publish()
    print(source.reports.namespace)


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a SQL statement against a warehouse's views.

    The available views are stocks, company_profiles, candles, candles_52wk and calculate_candles_52wk.
    The last one recomputes the statistics at query time.
    """
    source = _open_existing_warehouse(spark, warehouse)
    query_session = spark.newSession()
    source.publish()
    query_session.catalog.setCurrentDatabase(source.reports.namespace)
    return query_session.sql(statement)


def export(spark: SparkSession, warehouse: str, folder: str) -> DataFrame:
    """Export the candles inserted or corrected since the last export to the same directory."""
    return (
        exports.export_changes(
            _open_existing_warehouse(spark, warehouse).candles.read(), folder
        )
        .groupBy("change")
        .count()
    )


def check(spark: SparkSession, warehouse: str) -> DataFrame:
    """List a warehouse's constraint violations and incorrect 52-week rows. The result is empty if all checks pass."""
    return maintenance.verify(_open_existing_warehouse(spark, warehouse))


def repair(
    spark: SparkSession, warehouse: str, *, now: datetime | None = None
) -> DataFrame:
    """Repair missing, stale and orphaned rows in a warehouse's 52-week table."""
    return (
        mending.repair_drift(
            _open_existing_warehouse(spark, warehouse), _resolve_timestamp(now)
        )
        .groupBy("action")
        .count()
    )


def purge(spark: SparkSession, warehouse: str, before: datetime) -> None:
    """Delete runs created before a cutoff time from the ledger, retaining their staged rows."""
    maintenance.purge_runs(
        _open_existing_warehouse(spark, warehouse), localize(before, "UTC")
    )


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact a warehouse's tables and print the directories that can then be expired."""
    for folder in maintenance.compact(_open_existing_warehouse(spark, warehouse)):
        print(folder)


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at `root`, raising FileNotFoundError if it does not exist.

    Missing tables are read as empty, so a mistyped path would otherwise go unnoticed.
    """
    warehouse = Warehouse(spark, root)
    if not warehouse.candles.version():
        raise FileNotFoundError(f"there is no warehouse at {root}")
    return warehouse


def _resolve_timestamp(dt: datetime | None, zone: str = "UTC") -> datetime:
    return localize(dt, zone) if dt else datetime.now(UTC)
