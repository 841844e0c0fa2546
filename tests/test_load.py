"""Test warehouse state after a load, including repeated, failed and interrupted loads."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    NOW,
    make_candle_payload,
    make_candle,
    day,
    make_dataframe,
    make_listing,
    collect_sorted_rows,
    make_response,
    run,
    stock,
    update,
    write_input_tables,
)
from wickline import schemas
from wickline.analytics.ranges import with_52wk_statistics
from wickline.plans import queries
from wickline.plans.refresh import refresh_52wk
from wickline.plans.requests import MIN_EPOCH_SECONDS
from wickline.sources.tables import Inputs
from wickline.warehouse.layout import CANDLES, CANDLES_52WK, Warehouse

LATER = NOW + timedelta(days=7)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Build inputs where run 2 lowers a past high of A and appends a candle, and run 3 adds B and each kind of invalid row."""
    prices = {-10: 1.0, 0: 9.0, 100: 2.0, 364: 3.0, 365: 4.0}
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("input"),
        job_definitions=[{"id": 1, "name": "market data load"}],
        job_runs=[run(1)],
        stage_stocks=[stock("A")],
        stage_candles=[make_candle("A", day(n), price) for n, price in prices.items()],
        raw_listings=[
            make_listing(1, 2, "A"),
            make_listing(2, 3, "A"),
            make_listing(3, 3, "B", "old"),
            make_listing(4, 3, "B"),
            make_listing(5, 3, ""),
        ],
        raw_profiles=[
            make_response(1, 2, "A", {"name": "Ant"}),
            make_response(2, 3, "C", {}),
            make_response(3, 3, "B", "[]"),
        ],
        raw_candles=[
            make_response(
                1,
                2,
                "A",
                make_candle_payload((day(0), 1.5), (day(100), 2.0), (day(400), 5.0)),
            ),
            make_response(2, 3, "B", make_candle_payload((day(401), 7.0))),
            make_response(3, 3, "A", make_candle_payload((day(402), 7.0)) | {"c": []}),
            make_response(4, 3, "A", None, http_status=None),
        ],
        candle_updates=[
            update(1, 4, "A", day(100), 2.0, open=1.0),
            update(2, 4, "A", day(0), 9.0),
            update(3, 4, "Z", day(0)),
        ],
    )
    return Inputs(spark, input_dir)


@pytest.fixture
def warehouse(spark, inputs, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    seeded_warehouse.seed(inputs.by_name(*schemas.STORED_TABLES))
    return seeded_warehouse


def get_table_versions(warehouse):
    return [table.version() for table in warehouse.tables]


def assert_52wk_table_is_current(warehouse):
    recomputed_df = with_52wk_statistics(warehouse.candles.read()).to(
        schemas.CANDLES_52WK.schema
    )
    assert_same_rows(warehouse.report(CANDLES_52WK), recomputed_df.drop("job_run_id"))


def test_refresh_includes_changes_with_null_job_run_id(spark, warehouse):
    refresh_52wk(warehouse)
    warehouse.candles.upsert(
        make_dataframe(
            spark, schemas.CANDLES, [make_candle("A", day(0), 0.5, job_run_id=None)]
        )
    )
    assert collect_sorted_rows(refresh_52wk(warehouse), "ts", "job_run_id") == [
        (day(n), None) for n in (0, 100, 364)
    ]
    assert_52wk_table_is_current(warehouse)


def test_incremental_refresh_matches_full_recompute_after_random_upserts(
    spark, awkward_dir, tmp_path
):
    rng = random.Random(2)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.candles.create(Inputs(spark, awkward_dir).candles)
    refresh_52wk(warehouse)
    for start_day, end_day in ((433, 440), (-200, 100), (60, 900)):
        timestamps = (
            day(rng.randrange(start_day, end_day), rng.choice([-1, 0, 0, 900]))
            for _ in range(30)
        )
        keys = sorted(
            {(rng.choice(["A", "BUSY", "EDGE", "NEW"]), ts) for ts in timestamps}
        )
        changes = [make_candle(*key, rng.choice([None, 0.5, 9_999.0])) for key in keys]
        warehouse.candles.upsert(make_dataframe(spark, schemas.CANDLES, changes))
        refresh_52wk(warehouse)
        assert_52wk_table_is_current(warehouse)
