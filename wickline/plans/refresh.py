"""Incremental refresh of the tables derived from the candle table.

Each write to a derived table is labelled with the candle table version it was computed from.
A refresh processes the candle commits after that version. It needs no other state, so it also
recovers from a load that was interrupted after writing its candles.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.ranges import with_52wk_statistics
from wickline.functions.calendar import YEAR_DAYS, add_days, slice_start, time_slice
from wickline.operators.footprint import Footprint
from wickline.operators.upsert import classify, get_modified_rows
from wickline.operators.windows import max_of
from wickline.plans.requests import compute_high_water_marks
from wickline.schemas import CANDLE_KEY, CANDLES_52WK
from wickline.scratch import materialize
from wickline.session import run_in_parallel
from wickline.warehouse.layout import Warehouse
from wickline.warehouse.table import CHANGED_IN, Table

_LABEL_PREFIX = "candles-"
_COMPARED_COLUMNS = [
    name for name in CANDLES_52WK.columns if name not in (*CANDLE_KEY, "job_run_id")
]

# Sentinel for changed rows whose job_run_id is null.
_NO_RUN = -(2**63)


def get_source_version(derived_table: Table) -> int | None:
    """Return the candle table version a derived table was computed from, or None if it was never populated."""
    labels = [
        commit.label
        for commit in derived_table.commits()
        if commit.label.startswith(_LABEL_PREFIX)
    ]
    return int(labels[-1].split("-")[1]) if labels else None


def source_version_label(warehouse: Warehouse) -> str:
    """Return the commit label (or label prefix) for a write based on the current candle table version."""
    return f"{_LABEL_PREFIX}{warehouse.candles.version()}"


def refresh_all(warehouse: Warehouse) -> None:
    """Run `refresh_52wk` and `refresh_marks` in parallel."""
    source_version = get_source_version(warehouse.run_marks)
    changes = None
    if source_version == get_source_version(
        warehouse.candles_52wk
    ) and source_version not in (None, warehouse.candles.version()):
        changes = Footprint.of(warehouse.candles.changed_keys(source_version))
    run_in_parallel(
        warehouse.spark,
        partial(refresh_52wk, warehouse, changes),
        partial(refresh_marks, warehouse, changes),
    )


def refresh_52wk(
    warehouse: Warehouse, changes: Footprint | None = None
) -> DataFrame | None:
    """Incrementally refresh the 52-week table from the candle table, reusing precomputed `changes` if given.

    Returns the recomputed rows with their `action`, and records per-symbol row counts in
    `refresh_counts`. Returns None if the table was already up to date or this was its initial load.
    """
    source_version = get_source_version(warehouse.candles_52wk)
    current_version = warehouse.candles.version()
    label = source_version_label(warehouse)
    if source_version is None:
        table = warehouse.candles
        initial_rows = with_52wk_statistics(
            table.read(), row_count=table.stored_rows(), skewed_like=table.stored_keys()
        )
        warehouse.candles_52wk.replace(initial_rows, label)
    if source_version in (None, current_version):
        return None

    changes = changes or Footprint.of(warehouse.candles.changed_keys(source_version))
    affected = _recompute_affected_rows(warehouse.candles, source_version, changes)
    stored = warehouse.candles_52wk.read(within=changes.widened(days_after=YEAR_DAYS))
    classified = materialize(
        classify(affected, stored, CANDLE_KEY, _COMPARED_COLUMNS).drop("stored")
    )
    counts = classified.groupBy("symbol").agg(
        F.lit(current_version).alias("candles_version"),
        F.count("*").alias("rows_affected"),
        F.count_if(F.col("action") != "noop").alias("rows_modified"),
    )
    run_in_parallel(
        warehouse.spark,
        partial(warehouse.refresh_counts.append, counts, label),
        partial(warehouse.candles_52wk.upsert, get_modified_rows(classified), label),
    )
    return classified


def _recompute_affected_rows(
    candles: Table, after_version: int, changes: Footprint
) -> DataFrame:
    """Recompute the 52-week rows whose window contains a candle changed after `after_version`.

    A change affects the windows of the next 52 weeks, each of which looks back 52 weeks, so only that range
    is read around `changes`. For candles appended at the end of the table, summaries suffice for most of the
    lookback. The same pass finds the latest run among the changes in each window, which becomes the row's
    `job_run_id`. Rows with no change in their window are filtered out.
    """
    read_range = changes.widened(YEAR_DAYS, YEAR_DAYS)
    history = read_range.near(
        candles.read_for_refresh(after_version, read_range.in_any_symbol())
    )
    affected_range = F.col("span_start"), F.least(
        add_days("span_end", YEAR_DAYS), slice_start(candles.last_slice() + 1)
    )
    changed_by = max_of(
        F.when(
            F.col(CHANGED_IN) > after_version, F.coalesce("job_run_id", F.lit(_NO_RUN))
        )
    )
    recomputed = with_52wk_statistics(
        history,
        affected_range,
        candles.stored_rows(read_range),
        candles.stored_keys(read_range),
        changed_by=changed_by,
    )
    affected = recomputed.filter(F.isnotnull("changed_by"))
    return affected.withColumn("job_run_id", F.nullif("changed_by", F.lit(_NO_RUN))).to(
        CANDLES_52WK.schema
    )


def refresh_marks(warehouse: Warehouse, changes: Footprint | None = None) -> None:
    """Upsert each run's latest candle timestamp per symbol and time slice, recomputing only the changed slices."""
    candles = warehouse.candles
    source_version = get_source_version(warehouse.run_marks)
    if source_version == candles.version():
        return
    if source_version is None:
        affected = candles.read()
    else:
        changes = changes or Footprint.of(candles.changed_keys(source_version))
        affected = changes.near(candles.read(within=changes.in_any_symbol()))
    latest = affected.groupBy(
        "symbol", time_slice("ts").alias("slice"), "job_run_id"
    ).agg(F.max("ts").alias("ts"))
    marks = latest.groupBy("symbol", "slice").agg(
        F.collect_list(F.struct("job_run_id", "ts")).alias("marks")
    )
    warehouse.run_marks.upsert(marks, source_version_label(warehouse))


def get_current_high_water_marks(warehouse: Warehouse) -> DataFrame:
    """Return the high-water marks, avoiding a scan of the candle table if `run_marks` is up to date.

    Run status is looked up on every call, as a run may fail or be purged later. Nothing is written.
    """
    if get_source_version(warehouse.run_marks) == warehouse.candles.version():
        candidates = warehouse.run_marks.read().select("symbol", F.inline("marks"))
    else:
        candidates = warehouse.candles.read()
    return compute_high_water_marks(candidates, warehouse.job_runs.read())
