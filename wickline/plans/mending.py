"""Detect and repair drift between a stored 52-week table and a full recomputation."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.ranges import with_52wk_statistics
from wickline.plans.refresh import source_version_label
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES, CANDLES_52WK, REPAIR_COUNTS
from wickline.scratch import materialize
from wickline.session import create_local_dataframe
from wickline.warehouse.layout import Warehouse
from wickline.warehouse.ledger import Ledger

log = logging.getLogger(__name__)

REPAIR_JOB = "52-week repair"

_STATISTICS = ("high_52wk", "low_52wk", "volume_52wk_avg", "timestamp_52wk_count")
_COMPARED_COLUMNS = (*CANDLE_VALUES, *_STATISTICS)


def detect_drift(candles: DataFrame, stored_52wk: DataFrame) -> DataFrame:
    """Return the keys of `missing`, `stale` and `orphan` rows, with the mismatched columns and recomputed statistics.

    Run ids and audit timestamps are ignored, and the average volume is compared at its stored 32-bit precision.
    """
    stale_columns = F.when(F.col("problem") == "stale", F.col("differing")).alias(
        "stale_columns"
    )
    drifted = _compare_with_stored(candles, stored_52wk).filter(F.isnotnull("problem"))
    return drifted.select(
        *CANDLE_KEY,
        "problem",
        stale_columns,
        *(f"fresh.{name}" for name in _STATISTICS),
    )


def repair_drift(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Repair all drift (see `detect_drift`) in one recorded run and one write, saving row counts to `repair_counts`.

    Returns every row with its `action`: insert, update, delete or noop. A repaired row gets the run's id and its
    candle's `modified`, and keeps its existing `created`, if any. Unchanged and deleted rows are returned as stored.
    """
    ledger = Ledger(warehouse)
    table = warehouse.candles_52wk
    run_id = ledger.next_run_id()
    with ledger.recording([run_id], ledger.define(REPAIR_JOB), now):
        results = materialize(
            _apply_repairs(
                _compare_with_stored(warehouse.candles.read(), table.read()), run_id
            )
        )
        action_counts = dict(results.groupBy("action").count().collect())
        counts = [
            action_counts.get(action, 0) for action in ("insert", "update", "delete")
        ]

        action = F.col("action")
        label = f"{source_version_label(warehouse)}-repair-{table.version()}"
        if "delete" in action_counts:
            table.replace(results.filter(action != "delete"), label)
        else:
            repaired = results.filter(action != "noop").withColumn(
                "is_new", action == "insert"
            )
            table.upsert(repaired if any(counts) else None, label)
        log.info("run %d: %d rows inserted, %d updated, %d deleted", run_id, *counts)
        warehouse.repair_counts.upsert(
            create_local_dataframe(
                warehouse.spark, [(run_id, *counts)], REPAIR_COUNTS.schema
            )
        )
    return results


def _compare_with_stored(candles: DataFrame, stored_52wk: DataFrame) -> DataFrame:
    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        non_key_cols = (
            column for column in CANDLES_52WK.columns if column not in CANDLE_KEY
        )
        return df.select(*CANDLE_KEY, F.struct(*non_key_cols).alias(alias))

    recomputed = with_52wk_statistics(candles).to(CANDLES_52WK.schema)
    joined = nest_values(recomputed, "fresh").join(
        nest_values(stored_52wk, "stored"), list(CANDLE_KEY), "full"
    )
    mismatches = (
        F.when(~F.col(f"fresh.{name}").eqNullSafe(F.col(f"stored.{name}")), name)
        for name in _COMPARED_COLUMNS
    )
    problem = F.when(F.isnull("stored"), "missing").when(F.isnull("fresh"), "orphan")
    return joined.withColumn("differing", F.concat_ws(",", *mismatches)).withColumn(
        "problem", problem.when(F.col("differing") != "", "stale")
    )


def _apply_repairs(comparison: DataFrame, run_id: int) -> DataFrame:
    problem = F.col("problem")
    needs_upsert = problem.isin("missing", "stale")

    def use_recomputed_if(condition: Column, name: str) -> Column:
        return (
            F.when(condition, F.col(f"fresh.{name}"))
            .otherwise(F.col(f"stored.{name}"))
            .alias(name)
        )

    action = (
        F.when(problem == "missing", "insert")
        .when(needs_upsert, "update")
        .when(problem == "orphan", "delete")
    )
    return comparison.select(
        *CANDLE_KEY,
        F.when(needs_upsert, run_id)
        .otherwise(F.col("stored.job_run_id"))
        .alias("job_run_id"),
        *(use_recomputed_if(needs_upsert, name) for name in _COMPARED_COLUMNS),
        use_recomputed_if(problem == "missing", "created"),
        use_recomputed_if(needs_upsert, "modified"),
        action.otherwise("noop").alias("action"),
    )
