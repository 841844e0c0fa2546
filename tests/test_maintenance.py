"""Tests for warehouse setup and purging, the job ledger, request planning and exports."""

from datetime import UTC, datetime

import pytest

from tests.rows import (
    NOW,
    make_candle,
    day,
    make_dataframe,
    collect_sorted_rows,
    run,
    stock,
    write_input_tables,
)
from wickline import schemas
from wickline.plans import exports, mending, queries, repairs, requests
from wickline.warehouse.layout import Warehouse

TABLES = {
    "job_definitions": [{"id": 1, "name": "market data load"}],
    "job_runs": [run(1, created=day(0)), run(2, created=day(9))],
    "stage_stocks": [stock("A")],
    "stage_candles": [make_candle("A", day(0)), make_candle("A", day(1), job_run_id=2)],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_table_versions(warehouse):
    return [table.version() for table in warehouse.tables]


@pytest.mark.parametrize(
    ("now", "options", "first", "last", "swapped"),
    [
        ("2024-01-01T00:00Z", {}, "2023-01-02T00:00:01Z", "2023-12-31T00:00Z", False),
        (
            "2024-03-01T03:30Z",
            {"zone": "America/Chicago"},
            "2023-01-02T00:00:01Z",
            "2024-02-28T06:00Z",
            False,
        ),
        (
            "2024-03-11T12:00Z",
            {"zone": "America/Chicago"},
            "2023-01-02T00:00:01Z",
            "2024-03-10T06:00Z",
            False,
        ),
        ("2023-01-03T12:00Z", {}, "2023-01-02T00:00Z", "2023-01-02T00:00:01Z", True),
        (
            "2024-01-01T00:00Z",
            {"start": day(5), "end": day(5)},
            "2023-01-07T00:00Z",
            "2023-01-07T00:00Z",
            False,
        ),
    ],
)
def test_request_ranges(spark, now, options, first, last, swapped):
    watermarks = make_dataframe(
        spark, schemas.CANDLES, [make_candle("A", day(0))]
    ).selectExpr("symbol", "ts AS latest_ts")
    options = requests.RequestOptions(**options)
    plan = requests.plan_requests(
        watermarks.select("symbol"), watermarks, datetime.fromisoformat(now), options
    )
    bounds = [datetime.fromisoformat(ts).timestamp() for ts in (first, last)]
    assert collect_sorted_rows(plan, "from_epoch", "to_epoch", "swapped") == [
        (*bounds, swapped)
    ]


@pytest.mark.parametrize(
    ("skip", "limit", "places"),
    [
        (-1, -1, [1, 2, 3, 4]),
        (1, 2, [2, 3]),
        (3, -1, [4]),
        (-1, 0, []),
        (9, 2, []),
        (2, 10**6, [3, 4]),
    ],
)
def test_paginate_applies_skip_and_limit(spark, skip, limit, places):
    symbols = ["A", "A ", "Z", "a"]
    page_df = requests.paginate(
        make_dataframe(spark, schemas.STOCKS, map(stock, reversed(symbols))),
        skip,
        limit,
    )
    assert collect_sorted_rows(page_df, "place", "symbol") == [
        (row_number, symbols[row_number - 1]) for row_number in places
    ]


def test_fetch_plan_paginates_stocks(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, stage_stocks=map(stock, "DCBA"))
    assert collect_sorted_rows(
        queries.fetch_plan(spark, data_dir, skip=1, limit=2), "symbol"
    ) == [("B",), ("C",)]


def test_repair_plan_merges_nearby_issues_into_one_request(spark):
    days_by_symbol = {
        "SOUND": range(60),
        "FULL": range(60),
        "HOLES": [n for n in range(60) if n not in (10, 11, 40)],
    }
    prices = {("HOLES", 18): None} | {("FULL", n): 2.0 for n in range(30)}
    rows = [
        make_candle(symbol, day(n), prices.get((symbol, n), 1.0))
        for symbol, days in days_by_symbol.items()
        for n in days
    ]
    assert collect_sorted_rows(
        repairs.plan_repairs(make_dataframe(spark, schemas.CANDLES, rows))
    ) == [
        ("FULL", requests.MIN_EPOCH_SECONDS, day(31, -1).timestamp(), 0, 0, 1),
        ("HOLES", day(10).timestamp(), day(19, -1).timestamp(), 1, 1, 0),
        ("HOLES", day(40).timestamp(), day(41, -1).timestamp(), 1, 0, 0),
    ]


def test_export_resumes_from_cursor_without_duplicates(spark, tmp_path):
    def export(rows, since=None):
        batch = exports.export_changes(
            make_dataframe(spark, schemas.CANDLES, rows), str(tmp_path), since
        )
        return collect_sorted_rows(batch, "ts", "change")

    stored = [
        make_candle("A", day(0)),
        make_candle("A", day(1), created=day(2), modified=day(2)),
    ]
    assert (
        export(stored, since=day(0))
        == export(stored, since=day(0))
        == [(day(1), "insert")]
    )
    assert export(stored) == []
    assert export([stored[0] | {"modified": day(3)}, stored[1]]) == [(day(0), "update")]
    assert spark.read.parquet(f"{tmp_path}/batches/*").count() == 2


def test_export_from_stale_cursor_returns_all_changes_but_writes_only_new_rows(
    spark, tmp_path
):
    rows = [make_candle("A", day(n), modified=day(2 + n % 2)) for n in range(3)]
    for count in (1, 2, 3):
        exported = exports.export_changes(
            make_dataframe(spark, schemas.CANDLES, rows[:count]), str(tmp_path), day(1)
        )
        written = spark.read.parquet(f"{tmp_path}/batches/*")
        assert (
            collect_sorted_rows(exported, "ts")
            == collect_sorted_rows(written, "ts")
            == [(day(n),) for n in range(count)]
        )


def test_repair_is_recorded_and_idempotent(spark, awkward_dir, tmp_path):
    outcomes = queries.repair_52wk_table(spark, awkward_dir, folder=str(tmp_path))
    action_counts = dict(outcomes.groupBy("action").count().collect())
    warehouse = Warehouse(spark, str(tmp_path))
    repaired_rows = collect_sorted_rows(warehouse.candles_52wk.read())
    assert (
        set(action_counts) == {"insert", "update", "delete", "noop"}
        and len(repaired_rows) == warehouse.candles.read().count()
    )
    assert collect_sorted_rows(
        mending.repair_drift(warehouse, NOW).select("action").distinct()
    ) == [("noop",)]
    assert collect_sorted_rows(warehouse.candles_52wk.read()) == repaired_rows
    assert collect_sorted_rows(
        warehouse.job_runs.read().filter("id > 8"), "id", "success"
    ) == [(9, True), (10, True)]
    expected_counts = [
        (9, action_counts["insert"], action_counts["update"], action_counts["delete"]),
        (10, 0, 0, 0),
    ]
    assert collect_sorted_rows(warehouse.repair_counts.read()) == expected_counts


def test_json_pages_round_trip_floats_exactly(spark, tmp_path):
    prices = [1e-45, 3.4028235e38, 0.1, 16_777_217.0, None, -1.17549435e-38]
    timestamps = [
        datetime(1969, 12, 31, 23, 59, second, tzinfo=UTC)
        for second in range(len(prices))
    ]
    candles = make_dataframe(
        spark,
        schemas.CANDLES,
        [
            make_candle("A", ts, price)
            for ts, price in zip(timestamps, prices, strict=True)
        ],
    )
    exports.write_pages(candles, str(tmp_path / "pages"))
    page = exports.read_pages(spark, str(tmp_path / "pages")).first()
    expected = [
        (ts.timestamp(), close)
        for ts, close in collect_sorted_rows(candles, "ts", "close")
    ]
    assert list(zip(page["t"], page["c"], strict=True)) == expected
