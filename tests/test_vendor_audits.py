"""Test vendor audits on small sets of synthetic responses with hand-computed expected results."""

from datetime import timedelta

from tests.rows import (
    NOW,
    make_candle_payload,
    day,
    make_dataframe,
    collect_sorted_rows,
    make_response,
    update,
)
from wickline.audits import vendor
from wickline.schemas import CANDLE_UPDATES, RAW_CANDLES, RAW_PROFILES


def test_counts_symbols_by_retry_outcome(spark):
    attempts = [
        ("A", 200, 0),
        ("B", 429, 1),
        ("B", None, 5),
        ("B", 200, 31),
        ("B", 200, 99),
        ("C", 500, 2),
    ]
    rows = [
        make_response(
            index,
            1,
            symbol,
            "{}",
            http_status=status,
            fetched_at=NOW + timedelta(seconds=offset),
        )
        for index, (symbol, status, offset) in enumerate(attempts)
    ]
    assert collect_sorted_rows(
        vendor.summarize_retries(
            make_dataframe(spark, RAW_CANDLES, rows * 2),
            make_dataframe(spark, RAW_PROFILES, rows[-1:]),
        )
    ) == [
        (1, "candles", 3, 6, 1, 1, 1, 30),
        (1, "company_profiles", 1, 1, 0, 0, 1, None),
    ]


def test_detects_out_of_range_duplicate_and_out_of_order_timestamps(spark):
    epochs_per_response = [[10, 20], [9, 10, 21, 22], [15, 15], [20, 10], []]
    rows = [
        make_response(
            index,
            1,
            "A",
            make_candle_payload(*[(day(0), 1.0)] * len(epochs)) | {"t": epochs},
            from_epoch=10,
            to_epoch=20,
        )
        for index, epochs in enumerate(epochs_per_response)
    ]
    assert collect_sorted_rows(
        vendor.find_timestamp_anomalies(make_dataframe(spark, RAW_CANDLES, rows * 2))
    ) == [
        (1, 1, "A", 4, 1, 2, 0, False),
        (2, 1, "A", 2, 0, 0, 1, False),
        (3, 1, "A", 2, 0, 0, 0, True),
    ]


def test_reconciliation_compares_latest_records_from_both_sources(spark):
    responses = [
        make_response(
            2, 1, "A", make_candle_payload((day(0), 9.0), (day(1), 3.0), (day(2), 1.0))
        ),
        make_response(1, 2, "A", make_candle_payload((day(0), 2.0))),
    ]
    updates = [
        update(1, 1, "A", day(0), 7.0),
        update(2, 1, "A", day(0), 2.0),
        update(3, 1, "A", day(1), 4.0),
    ]
    result = vendor.reconcile_sources(
        make_dataframe(spark, RAW_CANDLES, responses),
        make_dataframe(spark, CANDLE_UPDATES, updates),
    )
    assert collect_sorted_rows(result) == [("A", 2, 1, 0.25)]
