"""Warehouse directory layout: the ledger, landing, quarantine and stage layers, plus the report views."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.scratch import new_scratch_path
from wickline.session import run_in_parallel
from wickline.warehouse.reports import CALCULATED_52WK, Reports
from wickline.warehouse.table import Table

STOCKS = "stocks"
PROFILES = "company_profiles"
CANDLES = "candles"
CANDLES_52WK = "candles_52wk"
CANDLE_UPDATES = "candle_updates"
VIEWS = (STOCKS, PROFILES, CANDLES, CANDLES_52WK, CALCULATED_52WK)


class Warehouse:
    """The tables stored under `root`, which defaults to a new subdirectory of the shared checkpoint directory.

    A table that has not been written yet reads as empty. Every write to a stage table refreshes its report view.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")
        self.tables: list[Table] = []
        self.reports = Reports(spark, self.root)

        self.job_definitions = self._add(
            "ledger/job_definitions", schemas.JOB_DEFINITIONS
        )
        self.job_runs = self._add("ledger/job_runs", schemas.JOB_RUNS)
        self.load_counts = self._add("ledger/load_counts", schemas.LOAD_COUNTS)
        self.refresh_counts = self._add("ledger/refresh_counts", schemas.REFRESH_COUNTS)
        self.repair_counts = self._add("ledger/repair_counts", schemas.REPAIR_COUNTS)
        self.receipts = self._add("ledger/receipts", schemas.RECEIPTS)
        self.run_marks = self._add("ledger/run_marks", schemas.RUN_HIGH_WATER_MARKS)
        self.candle_requests = self._add(
            "ledger/candle_requests", schemas.CANDLE_REQUESTS
        )

        landing_specs = {
            STOCKS: schemas.LANDED,
            PROFILES: schemas.LANDED,
            CANDLES: schemas.LANDED_CANDLES,
        }
        self.landing = {
            source: self._add(f"landing/{source}", spec)
            for source, spec in landing_specs.items()
        }
        quarantine_specs = dict.fromkeys(
            (*landing_specs, CANDLE_UPDATES), schemas.REJECTS
        ) | {CANDLES: schemas.REJECTED_CANDLES}
        self.quarantine = {
            source: self._add(f"quarantine/{source}", spec)
            for source, spec in quarantine_specs.items()
        }

        stage_specs = zip(
            (STOCKS, PROFILES, CANDLES, CANDLES_52WK),
            (*schemas.STAGE_TABLES, schemas.CANDLES_52WK),
            strict=True,
        )
        self.stage = {
            name: self._add(f"stage/{name}", spec, partial(self.publish, name))
            for name, spec in stage_specs
        }
        self.stocks, self.profiles, self.candles, self.candles_52wk = (
            self.stage.values()
        )

    def _add(
        self,
        name: str,
        spec: schemas.TableSpec,
        on_commit: Callable[[], None] = lambda: None,
    ) -> Table:
        self.tables.append(Table(self.spark, f"{self.root}/{name}", spec, on_commit))
        return self.tables[-1]

    def table(self, name: str) -> Table:
        """Look up a ledger or stage table by its spec name."""
        return {table.spec.name: table for table in self.tables}[name]

    def rows_of(self, spec: schemas.TableSpec) -> DataFrame:
        return self.table(spec.name).read()

    def create(self) -> None:
        """Create each missing table as an empty table with its declared schema."""
        run_in_parallel(self.spark, *(table.create for table in self.tables))

    def seed(self, dfs_by_name: Mapping[str, DataFrame]) -> None:
        """Seed the named ledger and stage tables from the given DataFrames as is, skipping existing tables."""
        run_in_parallel(
            self.spark,
            *(partial(self.table(name).create, df) for name, df in dfs_by_name.items()),
        )

    def publish(self, *names: str) -> None:
        """Register the named views (all five by default) in the catalog under `reports.namespace`."""
        for name in names or VIEWS:
            if name == CALCULATED_52WK:
                self.publish(CANDLES)
                self.reports.publish_calculated(CANDLES, self.candles)
            else:
                self.reports.publish(name, self.stage[name])

    def report(self, name: str) -> DataFrame:
        """Read a report view, publishing it first if it is missing from the catalog."""
        self.publish(name)
        return self.spark.table(f"{self.reports.namespace}.{name}")
