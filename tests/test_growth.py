"""Test shuffle volume and partition sizes for tables too large for a broadcast or one task. All candles are synthetic."""

from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from tests.rows import START, day, collect_sorted_rows, update
from wickline import files, schemas
from wickline.analytics import backtest, bars, indicators, market, ranges
from wickline.audits import histories
from wickline.operators import footprint, sparse, windows
from wickline.operators.footprint import Footprint
from wickline.plans import lookups, queries, refresh, repairs
from wickline.plans.mending import detect_drift
from wickline.session import get_setting_bytes
from wickline.warehouse.layout import CANDLES, Warehouse
from wickline.warehouse.reports import CALCULATED_52WK

SYMBOLS, DAYS = 20, 1_500
ROWS = SYMBOLS * DAYS
TASK_ROWS = 4_096
FORTNIGHT_BARS = 14 * 360


class ShuffleMetrics(NamedTuple):
    rows: int
    tasks: int


@pytest.fixture(autouse=True)
def outgrown(settings):
    """Simulate large tables by disabling automatic broadcast joins and configuring too few shuffle partitions."""
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k",
    }
    with settings(spark_conf):
        yield


@pytest.fixture
def candles(spark):
    ts = f"timestamp_seconds({int(START.timestamp())} + id DIV {SYMBOLS} * 86400)"
    return spark.range(ROWS, numPartitions=1).selectExpr(
        "id",
        f"string(id % {SYMBOLS}) AS symbol",
        "1L AS job_run_id",
        *(f"float(1 + id % 997) AS {name}" for name in schemas.CANDLE_VALUES),
        *(f"{ts} AS {name}" for name in ("ts", "created", "modified")),
    )


@pytest.fixture
def warehouse(spark, tmp_path, candles):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.candles.create(candles)
    return warehouse


def get_shuffle_metrics(df):
    """Execute `df` and return metrics for each shuffle exchange in its physical plan."""
    df.toArrow()
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffles = []
    for node in nodes:
        nodes.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == "Exchange":
            shuffles.append(
                ShuffleMetrics(
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    node.numPartitions(),
                )
            )
    return shuffles


def count_shuffled_rows(df):
    return sum(shuffle.rows for shuffle in get_shuffle_metrics(df))


def assert_small_tasks(df):
    assert (
        max(shuffle.rows / shuffle.tasks for shuffle in get_shuffle_metrics(df))
        < 1.5 * TASK_ROWS
    )


def test_calculated_view_shuffles_each_candle_once_into_small_partitions(warehouse):
    view = warehouse.report(CALCULATED_52WK)
    assert count_shuffled_rows(view) < 1.2 * ROWS
    assert_small_tasks(view)
    assert collect_sorted_rows(view) == collect_sorted_rows(
        ranges.with_52wk_statistics(warehouse.candles.read()), *view.columns
    )


def upsert_revised_candles(warehouse, candles, condition, close):
    warehouse.candles.upsert(
        candles.where(condition).withColumns(
            dict.fromkeys(["high", "close"], F.lit(close))
        )
    )


@pytest.mark.parametrize(
    ("max_words", "most_shuffled"), [(2**21, ROWS / 4), (1, 1.1 * ROWS)]
)
def test_read_shuffles_only_potentially_superseded_rows(
    warehouse, candles, monkeypatch, max_words, most_shuffled
):
    monkeypatch.setattr(sparse, "_MAX_WORDS", max_words)
    upsert_revised_candles(warehouse, candles, "id % 101 = 0", -1)
    upsert_revised_candles(warehouse, candles, "id % 202 = 0", -2)
    close_expr = "float(CASE WHEN id % 202 = 0 THEN -2 WHEN id % 101 = 0 THEN -1 ELSE close END) AS close"
    for current_df in (warehouse.candles.read(), warehouse.report(CANDLES)):
        assert count_shuffled_rows(current_df) < most_shuffled
        assert collect_sorted_rows(
            current_df, "symbol", "ts", "close"
        ) == collect_sorted_rows(candles.selectExpr("symbol", "ts", close_expr))


@pytest.fixture
def given_to(monkeypatch):
    """Return a helper that spies on a function and records the first argument of each call."""

    def spy_on(target, name):
        original, captured_dfs = getattr(target, name), []
        monkeypatch.setattr(
            target,
            name,
            lambda df, *args: captured_dfs.append(df) or original(df, *args),
        )
        return captured_dfs

    return spy_on


@pytest.mark.parametrize(("groups", "most_shuffled"), [(2**20, ROWS / 4), (3, ROWS)])
def test_refresh_shuffles_only_window_boundary_rows(
    warehouse, candles, given_to, monkeypatch, groups, most_shuffled
):
    monkeypatch.setattr(footprint, "_SYMBOL_GROUPS", groups)
    refresh.refresh_52wk(warehouse)
    upsert_revised_candles(
        warehouse, candles, f"id = 7 OR id >= {ROWS - SYMBOLS}", 5_000
    )
    recomputed_dfs = given_to(refresh, "classify")
    refresh.refresh_52wk(warehouse)
    assert count_shuffled_rows(*recomputed_dfs) < most_shuffled
    assert detect_drift(
        warehouse.candles.read(), warehouse.candles_52wk.read()
    ).isEmpty()


def test_refresh_skips_candles_upserted_without_changes(warehouse, candles, given_to):
    refresh.refresh_52wk(warehouse)
    upsert_revised_candles(warehouse, candles, "id = 7", 4_000)
    warehouse.candles.compact()
    upsert_revised_candles(warehouse, candles, f"id >= {ROWS - SYMBOLS}", 5_000)
    warehouse.candles.upsert(warehouse.candles.read(versions=True))
    recomputed_dfs = given_to(refresh, "classify")
    refresh.refresh_52wk(warehouse)
    assert count_shuffled_rows(*recomputed_dfs) < ROWS / 4
    assert detect_drift(
        warehouse.candles.read(), warehouse.candles_52wk.read()
    ).isEmpty()


def test_refresh_marks_does_not_shuffle_unchanged_candles(warehouse, candles, given_to):
    refresh.refresh_marks(warehouse)
    marks_before = collect_sorted_rows(
        warehouse.run_marks.read().select("symbol", F.inline("marks"))
    )
    upsert_revised_candles(warehouse, candles, "id % 500 = 7", 5_000)
    upserted_dfs = given_to(warehouse.run_marks, "upsert")
    refresh.refresh_marks(warehouse)
    assert count_shuffled_rows(*upserted_dfs) < ROWS / 10
    assert (
        collect_sorted_rows(
            warehouse.run_marks.read().select("symbol", F.inline("marks"))
        )
        == marks_before
    )


def test_52wk_initial_load_shuffles_each_candle_once(warehouse, given_to, settings):
    written_dfs = given_to(warehouse.candles_52wk, "replace")
    with settings({"spark.sql.adaptive.enabled": "true"}):
        refresh.refresh_52wk(warehouse)
    assert count_shuffled_rows(written_dfs[0].select("*")) < 1.2 * ROWS
    assert warehouse.candles_52wk.read().count() == ROWS


def test_52wk_initial_load_and_refresh_use_small_partitions(
    warehouse, candles, given_to
):
    initial_load_dfs = given_to(warehouse.candles_52wk, "replace")
    recomputed_dfs = given_to(refresh, "classify")
    refresh.refresh_52wk(warehouse)
    upsert_revised_candles(warehouse, candles, "id % 101 = 0", 5_000)
    refresh.refresh_52wk(warehouse)
    assert_small_tasks(*initial_load_dfs)
    assert_small_tasks(*recomputed_dfs)


def test_refresh_stores_recomputed_rows_compressed(spark, warehouse, candles):
    refresh.refresh_52wk(warehouse)
    upsert_revised_candles(warehouse, candles, "id % 101 = 0", 5_000)
    outcomes = refresh.refresh_52wk(warehouse)
    assert (
        0
        < sum(files.size_in_bytes(spark, path) for path in outcomes.inputFiles())
        < 50 * outcomes.count()
    )


def test_repair_planning_uses_small_partitions(candles):
    assert_small_tasks(repairs.plan_repairs(candles))


def test_backtest_uses_small_partitions(candles):
    assert_small_tasks(backtest.backtest_breakouts(candles, stop=0.8))


def test_volatility_uses_small_partitions(candles):
    assert_small_tasks(indicators.volatility(candles))


def test_market_breadth_uses_small_partitions(candles):
    assert_small_tasks(market.breadth(candles))


def test_age_of_extremes_uses_small_partitions(candles):
    assert_small_tasks(ranges.age_of_extremes(candles))


def test_wide_trailing_matches_trailing_for_dense_and_sparse_symbols(candles):
    skewed_df = candles.where("symbol = '7' OR id % 31 = 0").withColumn(
        "symbol", F.nullif("symbol", F.lit("3"))
    )
    aggregates_by_width = {
        days: {f"top_{days}": windows.max_of(F.struct("high", "id"))}
        for days in (28, 91)
    }
    columns = ("id", "top_28.id AS top_28", "top_91.id AS top_91")
    wide_df, expected_df = (
        window_fn(skewed_df, aggregates_by_width).selectExpr(*columns)
        for window_fn in (windows.wide_trailing, windows.trailing)
    )
    assert collect_sorted_rows(wide_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("weeks", [(4, 13, 26), (4, 8)])
def test_trailing_ranges_uses_small_partitions(candles, weeks):
    assert_small_tasks(ranges.trailing_ranges(candles, weeks))


def test_top_movers_uses_small_partitions(spark, candles):
    stocks = spark.range(SYMBOLS).selectExpr(
        "string(id) AS symbol", "'' AS description"
    )
    two_day_candles = candles.selectExpr(
        "string(id DIV 2) AS symbol", "timestamp_seconds(id % 2 * 86400) AS ts", "close"
    )
    assert_small_tasks(market.top_movers(two_day_candles, stocks))


def test_reading_full_history_of_one_symbol_prunes_other_symbols(warehouse, candles):
    upsert_revised_candles(warehouse, candles, "id % 101 = 0", 5_000)
    stored_df = warehouse.candles.read(
        within=Footprint.of(candles.where("symbol = '7'"))
    )
    assert count_shuffled_rows(stored_df) < ROWS / 10 and stored_df.count() == DAYS


def test_write_limits_input_partition_size_for_sorting(
    spark, warehouse, candles, monkeypatch
):
    writer_cls = type(candles.write)
    partition_size_limits = []
    original_parquet = writer_cls.parquet

    def spy_parquet(*args):
        partition_size_limits.append(
            get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
        )
        original_parquet(*args)

    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    warehouse.candles.replace(candles)
    assert partition_size_limits == [32 * 2**20]


def test_lookup_shuffles_only_requested_symbols(spark, warehouse, given_to):
    requests = spark.sql(
        "SELECT '7' AS symbol, 0L AS from_epoch, 4000000000L AS to_epoch"
    )
    materialized_dfs = given_to(lookups, "materialize")
    assert lookups.get_candles_in_ranges(warehouse.candles, requests).count() == DAYS
    assert count_shuffled_rows(materialized_dfs[-1]) < ROWS / 10


def test_stale_price_detection_uses_small_partitions(candles):
    assert_small_tasks(histories.find_stale_price_periods(candles))


def test_new_extremes_uses_small_partitions(candles):
    assert_small_tasks(ranges.new_extremes(candles))


@pytest.fixture
def around_the_clock(candles):
    """Return three daily symbols and a skewed one whose price rises every four minutes in two bursts starting 52 weeks apart."""
    offset_seconds = f"id * 240 + if(id < {FORTNIGHT_BARS}, 0, 350 * 86400)"
    rising_prices = {name: F.expr("float(1 + id)") for name in ("high", "low")}
    ts = F.expr(f"timestamp_seconds({int(START.timestamp())} + {offset_seconds})")
    skewed_symbol_df = candles.withColumns(
        {"symbol": F.lit("BUSY"), "ts": ts, **rising_prices}
    )
    return skewed_symbol_df.union(candles.where("symbol IN ('1', '2', '3')"))


@pytest.mark.parametrize(
    ("report", "busy_rows"),
    [
        (ranges.new_extremes, ROWS - FORTNIGHT_BARS),
        (ranges.with_52wk_statistics, ROWS),
        (ranges.age_of_extremes, ROWS),
    ],
)
def test_skewed_symbol_does_not_create_oversized_partitions(
    settings, around_the_clock, report, busy_rows
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        result = (
            report(around_the_clock)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
            .to_pandas()
        )
    assert (result["symbol"] == "BUSY").sum() == busy_rows
    assert result["task"].value_counts().max() < 1.5 * TASK_ROWS


@pytest.mark.parametrize(
    ("widths", "include_current", "between"),
    [
        ((364,), False, None),
        ((364,), True, (day(366, 240), day(380, 7))),
        ((28, 91), True, None),
    ],
)
def test_splitting_skewed_symbol_preserves_window_results(
    settings, around_the_clock, widths, include_current, between
):
    df = around_the_clock.withColumn("symbol", F.nullif("symbol", F.lit("3"))).select(
        "id", "symbol", "ts", "close"
    )
    aggregates = {
        "low": windows.min_of(F.col("id")),
        "sum": windows.total(F.col("close")),
    }
    aggregates_by_width = {
        days: {f"{name}_{days}": agg for name, agg in aggregates.items()}
        for days in widths
    }
    options = {
        "include_current": include_current,
        "between": between and tuple(map(F.lit, between)),
    }
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}):
        expected = collect_sorted_rows(
            windows.trailing(df, aggregates_by_width, **options).fillna(-1).fillna("")
        )
    assert (
        expected
        and collect_sorted_rows(
            windows.trailing(df, aggregates_by_width, **options).fillna(-1).fillna("")
        )
        == expected
    )


def test_single_slice_window_does_not_reaggregate_partial_results(around_the_clock):
    count_agg = windows.WindowAggregate(
        F.col("close"), F.count, lambda left, right: left + right
    )
    aggregated_df = windows.trailing(around_the_clock, {14: {"candles": count_agg}})
    assert aggregated_df.agg(F.max("candles")).first()[0] == FORTNIGHT_BARS + 1


def test_52wk_refresh_has_no_drift_for_skewed_symbol(
    spark, tmp_path, settings, around_the_clock
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.candles.create(around_the_clock)
    refresh.refresh_52wk(warehouse)
    upsert_revised_candles(warehouse, around_the_clock, "id IN (4001, 29001)", 50_000)
    refresh.refresh_52wk(warehouse)
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}):
        assert detect_drift(
            warehouse.candles.read(), warehouse.candles_52wk.read()
        ).isEmpty()


def test_forward_fill_closes_uses_small_partitions(candles):
    assert_small_tasks(bars.forward_fill_closes(candles))
