"""Test that streaming jobs reach the same final state regardless of micro-batch boundaries or crashes."""

import json
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    make_candle_payload,
    make_arrow_table,
    day,
    collect_sorted_rows,
    make_response,
    stock,
    update,
    write_input_tables,
)
from wickline import plain_sql
from wickline.schemas import (
    CANDLE_UPDATES,
    CANDLES,
    PROFILES,
    RAW_CANDLES,
    RAW_LISTINGS,
    RAW_PROFILES,
    STOCKS,
)
from wickline.sources.tables import Inputs
from wickline.streaming import feed, loads, monitors, queries
from wickline.streaming.runner import quarantine_table, read_file_stream

# Job name -> (builder, streaming inputs, static inputs).
JOBS = {
    "stream_load_stocks": (loads.stock_load, [RAW_LISTINGS], [STOCKS]),
    "stream_load_profiles": (loads.profile_load, [RAW_PROFILES], [PROFILES, STOCKS]),
    "stream_load_candles": (loads.candle_load, [RAW_CANDLES], [CANDLES, STOCKS]),
    "stream_latest_52wk": (feed.latest_52wk, [CANDLE_UPDATES], [CANDLES, STOCKS]),
    "stream_weekly_bars": (feed.weekly_bars, [CANDLE_UPDATES], []),
    "stream_breakout_alerts": (feed.breakout_alerts, [CANDLE_UPDATES], [CANDLES]),
    "stream_fetch_health": (monitors.fetch_health, [RAW_CANDLES, RAW_PROFILES], []),
    "stream_symbol_completion": (
        monitors.symbol_completion,
        [RAW_CANDLES, RAW_PROFILES],
        [],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_after_batch_write(spark, awkward_dir, tmp_path, name):
    builder, stream_specs, static_specs = JOBS[name]
    inputs = Inputs(spark, awkward_dir)

    def write_input_half(offset):
        for spec in stream_specs:
            rows = pq.read_table(inputs.path(spec))
            (tmp_path / spec.name).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(list(range(offset, len(rows), 2))),
                tmp_path / spec.name / f"{offset}.parquet",
            )

    def build_job():
        streams = [
            read_file_stream(spark, str(tmp_path / spec.name), spec)
            for spec in stream_specs
        ]
        return builder(*streams, *map(inputs.read, static_specs), str(tmp_path / "job"))

    def process_then_crash(batch, label):
        first_job.process(batch, label)
        raise OSError("crash made up for the test")

    write_input_half(1)
    first_job = build_job()
    with pytest.raises(StreamingQueryException, match="crash made up"):
        replace(first_job, process=process_then_crash).run()
    assert first_job.table.has("batch-0")

    write_input_half(0)
    expected = run_sql(plain_sql.load_statements()[name], awkward_dir)
    assert_same_rows(
        build_job()
        .run()
        .withColumnRenamed("source_id", "response_id")
        .select(expected.column_names),
        expected,
    )


def test_multi_batch_replay_quarantines_each_rejected_row_once(spark, tmp_path):
    valid_payload = make_candle_payload((day(0), 1.0))
    responses = [
        make_response(1, 1, "A", valid_payload),
        make_response(2, 1, "B", valid_payload),
        make_response(3, 1, "A", valid_payload | {"o": []}),
    ]
    data_dir = write_input_tables(tmp_path / "input", stage_stocks=[stock("A")])
    job_dir = str(tmp_path / "job")
    for _ in range(2):
        pq.write_to_dataset(
            make_arrow_table(RAW_CANDLES, responses), tmp_path / "raw_candles.parquet"
        )
    result = queries.stream_load_candles(
        spark, data_dir, folder=job_dir, arrivals=str(tmp_path), files_per_batch=1
    )
    assert collect_sorted_rows(result, "symbol", "response_id") == [("A", 1)]
    quarantine = quarantine_table(spark, job_dir)
    assert [commit.label for commit in quarantine.commits()] == ["batch-0", "batch-1"]
    assert collect_sorted_rows(quarantine.read(), "source_id", "reason") == [
        (2, "unlisted"),
        (3, "ragged"),
    ]


def test_restarting_completed_replay_is_noop(spark, awkward_dir, tmp_path):
    first_result = collect_sorted_rows(
        queries.stream_weekly_bars(spark, awkward_dir, folder=str(tmp_path))
    )
    written_paths = sorted(tmp_path.glob("weekly_bars/*"))
    assert (
        collect_sorted_rows(
            queries.stream_weekly_bars(spark, awkward_dir, folder=str(tmp_path))
        )
        == first_result
    )
    assert sorted(tmp_path.glob("weekly_bars/*")) == written_paths


def test_resumed_job_reads_rows_appended_to_single_input_file(spark, tmp_path):
    updates = [update(index, 1, symbol, day(0)) for index, symbol in enumerate("ABC")]
    for count in (1, 2, 3):
        data_dir = write_input_tables(
            tmp_path / "odd input", candle_updates=updates[:count]
        )
        bars = queries.stream_weekly_bars(spark, data_dir, folder=str(tmp_path / "job"))
        assert collect_sorted_rows(bars, "symbol", "candles") == [
            (symbol, 1) for symbol in "ABC"[:count]
        ]


@pytest.mark.parametrize(
    ("lateness", "windows"), [(None, [0, 8, 9]), ("2 days", [8, 9])]
)
def test_late_responses_are_counted_unless_watermark_is_set(
    spark, tmp_path, lateness, windows
):
    candles_dir = tmp_path / "raw_candles.json"
    profiles_dir = tmp_path / "raw_profiles.json"
    candles_dir.mkdir()
    profiles_dir.mkdir()
    for days in ([9], [0, 8, 9]):
        lines = (
            json.dumps(
                make_response(n, 1, "A", {}, fetched_at=day(n)),
                default=datetime.isoformat,
            )
            for n in days
        )
        (candles_dir / f"{len(days)}.json").write_text("\n".join(lines))
        streams = read_file_stream(
            spark, str(candles_dir), RAW_CANDLES
        ), read_file_stream(spark, str(profiles_dir), RAW_PROFILES)
        counts = monitors.fetch_health(
            *streams, str(tmp_path / "job"), lateness=lateness
        ).run()
    assert collect_sorted_rows(counts, "window_start", "responses") == [
        (day(n), 1) for n in windows
    ]
