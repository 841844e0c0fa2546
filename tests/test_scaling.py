"""Test that query plans scale: skewed symbols are distributed, scans are pruned and no data is shuffled twice."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.rows import NOW, START, make_candle, day, make_dataframe
from wickline import plain_sql
from wickline.analytics import indicators, ranges
from wickline.catalog import named_queries
from wickline.operators.footprint import Footprint
from wickline.operators.joins import filter_to_batch_range
from wickline.schemas import CANDLES
from wickline.streaming.loads import SIGHTINGS
from wickline.warehouse.table import Table

QUERIES = named_queries()
ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return three years of candles, a third of which belong to one symbol."""
    return spark.range(ROWS).selectExpr(
        "if(id < 30000, 'BUSY', string(id % 60)) AS symbol",
        "timestamp_seconds(if(id < 30000, id * 3001, id DIV 60 * 86400)) AS ts",
        *(
            f"float(1 + id % 97) AS {name}"
            for name in ("high", "low", "close", "volume")
        ),
    )


@pytest.fixture
def plan_of(capsys, settings):
    """Provide a function that executes a DataFrame and returns its final physical plan as text."""

    def get_executed_plan(df):
        with settings({"spark.sql.maxMetadataStringLength": "2000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize(
    "report",
    [
        ranges.with_52wk_statistics,
        ranges.trailing_ranges,
        ranges.yearly_returns,
        ranges.median_closes,
        indicators.macd,
    ],
)
def test_skewed_symbol_is_split_across_partitions(settings, skewed, report):
    with settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        partition_ids = (
            report(skewed)
            .withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert len(partition_ids) == ROWS and partition_ids.value_counts().max() < ROWS / 8


def test_52wk_statistics_plan_has_no_pre_shuffle_explode_and_no_joins(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["candles_52wk"](spark, awkward_dir))
    assert plan.rindex("Generate") < plan.index("Exchange") and "Join" not in plan


def test_symbol_filter_is_pushed_down_through_windows_to_every_scan(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["candles_52wk"](spark, awkward_dir).where("symbol = 'A'"))
    assert plan.count("EqualTo(symbol,A)") == plan.count("FileScan") > 0


def test_macd_scans_and_shuffles_closes_once(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["macd_signals"](spark, awkward_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<symbol:string,ts:timestamp,close:float>"
    ]


def sum_scan_metric(df, metric_name):
    """Execute `df` and sum a metric over its file scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.metrics().contains("numFiles")
    ]
    return sum(scan.metrics().apply(metric_name).value() for scan in scans)


@pytest.fixture(scope="module")
def three_years(spark, tmp_path_factory):
    """Return a table (100 symbols, 1,100 days) and an upserted batch: the last week plus one first-week correction."""
    ts = f"timestamp_seconds({int(START.timestamp())} + id DIV 100 * 86400)"
    value_exprs = (
        f"1 AS {name}"
        for name in ("job_run_id", "open", "high", "low", "close", "volume")
    )
    ts_exprs = (f"{ts} AS {name}" for name in ("ts", "created", "modified"))
    table = Table(spark, str(tmp_path_factory.mktemp("candles")), CANDLES)
    table.create(
        spark.range(110_000, numPartitions=1).selectExpr(
            "string(id % 100) AS symbol", *value_exprs, *ts_exprs
        )
    )
    keys = [
        ("7", day(3)),
        *((str(symbol), day(n)) for symbol in range(100) for n in range(1095, 1100)),
    ]
    batch = make_dataframe(
        spark,
        CANDLES,
        [make_candle(*key, 2.0, modified=NOW.replace(year=2030)) for key in keys],
    )
    table.upsert(batch.coalesce(1))
    return table, batch


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_weekly_batch_with_historical_correction_skips_most_files(
    settings, three_years, broadcast_limit
):
    table, batch = three_years
    with settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        }
    ):
        pruned_df = table.read(within=Footprint.of(batch))
        assert pruned_df.where("close = 2").count() == batch.count()
        assert (
            sum_scan_metric(pruned_df, "numFiles")
            <= sum_scan_metric(table.read().select("close"), "numFiles") / 3
        )


def test_modified_time_filter_skips_most_rows_after_upsert(settings, three_years):
    table, batch = three_years
    with settings({"spark.sql.adaptive.enabled": "false"}):
        changed_df = table.read().where("modified > '2029-01-01'")
        assert (
            changed_df.count() == batch.count()
            and sum_scan_metric(changed_df, "numOutputRows") < 2_000
        )


@pytest.mark.parametrize(
    ("runs", "rows_read"), [([3], 100), ([2, None, 3], 200), ([None], 0), ([], 0)]
)
def test_batch_range_filter_scans_only_rows_from_matching_runs(
    spark, settings, tmp_path, runs, rows_read
):
    table = Table(spark, str(tmp_path), SIGHTINGS)
    for run_id in range(4):
        table.append(
            spark.range(100, numPartitions=1).selectExpr(
                "string(id) AS symbol", f"{run_id} AS job_run_id"
            )
        )
    batch = make_dataframe(
        spark, SIGHTINGS, [{"symbol": "A", "job_run_id": run_id} for run_id in runs]
    )
    with settings({"spark.sql.adaptive.enabled": "false"}):
        pruned_df = filter_to_batch_range(table.read(), batch, "job_run_id")
        assert (
            pruned_df.count()
            == sum_scan_metric(pruned_df, "numOutputRows")
            == rows_read
        )


@pytest.mark.parametrize("broadcast_limit", ["100m", "-1"])
def test_footprint_is_exact_at_high_symbol_cardinality(
    spark, settings, broadcast_limit
):
    stored = spark.range(600_000).selectExpr(
        "id", "string(id DIV 4) symbol", "timestamp_seconds(id % 4 * 1e7) ts"
    )
    batch = stored.where("id % 4 = id DIV 4 % 4")
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert Footprint.of(batch).attach(stored).count() == 150_000


@pytest.mark.parametrize(
    "name",
    [
        "screener_52wk",
        "affected_52wk_windows",
        "split_adjusted_history",
        "symbol_coverage",
        "resolve_ticker_chains",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, settings, awkward_dir, name
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir),
            run_sql(plain_sql.load_statements()[name], awkward_dir),
        )
