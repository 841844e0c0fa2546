"""Tests for source decoding and validation. The corrupt payloads are synthetic."""

import json

from tests.awkward import MALFORMED_JSON, MISTYPED_ARRAYS
from tests.rows import (
    make_candle_payload,
    day,
    make_dataframe,
    collect_sorted_rows,
    make_response,
    stock,
    update,
    write_input_tables,
)
from wickline.functions.calendar import MAX_EPOCH_SECONDS
from wickline.schemas import CANDLE_UPDATES, RAW_CANDLES, RAW_PROFILES, STOCKS
from wickline.sources import queries
from wickline.sources.candles import decode_responses, validate_updates
from wickline.sources.profiles import decode_profiles
from wickline.sources.response_files import inspect_files

INVALID_JSON = [
    '{"o":[NaN]}',
    '{"t":[1,]}',
    '{"t":[01]}',
    '{"x":"a\tb"}',
    "{} x",
    "{}]}",
    '{}],"x":[1',
    "/**/{}",
]


def get_rejection_reasons(spark, payloads):
    rows = [
        make_response(index, 1, "A", payload) for index, payload in enumerate(payloads)
    ]
    return [
        reason
        for _, reason in collect_sorted_rows(
            decode_responses(make_dataframe(spark, RAW_CANDLES, rows)),
            "source_id",
            "reason",
        )
    ]


def test_payload_must_be_single_json_object_matching_schema(spark):
    spoofed_envelopes = ['{},{"_envelope":0}]} junk', '{},{"_envelope":"end"}]}']
    payloads = [
        *MALFORMED_JSON,
        *INVALID_JSON,
        *MISTYPED_ARRAYS,
        *spoofed_envelopes,
        '{"o":[1e39]}',
        '{"v":[null,1,-1e39]}',
    ]
    assert get_rejection_reasons(spark, payloads) == ["malformed"] * len(payloads)


def test_rejects_only_epochs_outside_timestamp_range(spark):
    epochs = [
        5 * 10**12,
        MAX_EPOCH_SECONDS,
        -MAX_EPOCH_SECONDS,
        MAX_EPOCH_SECONDS + 1,
        -(10**18),
    ]
    payloads = [make_candle_payload((day(0), 1)) | {"t": [epoch]} for epoch in epochs]
    assert (
        get_rejection_reasons(spark, payloads) == [None] * 3 + ["time_out_of_range"] * 2
    )


def test_accepts_whitespace_nulls_and_unknown_keys(spark):
    payloads = ["{}", ' \n{ "t" : null , "s" : null }\t']
    payloads += ['{"T":"x","other":{"t":"y"},"_envelope":[1]}', '{"o":[1,2e3]}']
    assert get_rejection_reasons(spark, payloads) == [None] * len(payloads)


def test_decode_profiles_preserves_strings(spark):
    names = [
        "",
        " padded ",
        "null",
        "7",
        'quote " and \\',
        "line\nbreak",
        "é \U0001d538",
        '{"a":1}',
    ]
    rows = [
        make_response(index, 1, "A", {"name": name}) for index, name in enumerate(names)
    ]
    assert collect_sorted_rows(
        decode_profiles(make_dataframe(spark, RAW_PROFILES, rows)), "source_id", "name"
    ) == list(enumerate(names))


def test_exploding_payloads_quarantines_invalid_responses(spark, tmp_path):
    valid_payload = make_candle_payload((day(0), 1.0), (day(0), 2.0))
    responses = [
        make_response(1, 1, "A", valid_payload),
        make_response(2, 1, "A", valid_payload | {"l": [1.0]}),
        make_response(3, 1, "A", "{"),
        make_response(4, 1, "A", valid_payload, http_status=429),
    ]
    data_dir = write_input_tables(tmp_path / "input", raw_candles=responses * 2)
    exploded_df = queries.unfold_candle_payloads(spark, data_dir, folder=str(tmp_path))
    assert collect_sorted_rows(exploded_df, "pos", "close", "is_last") == [
        (0, 1.0, False),
        (1, 2.0, True),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine, "source_id", "reason") == [
        (2, "ragged"),
        (3, "malformed"),
        (4, "failed"),
    ]


def test_updates_require_timestamp_and_known_symbol(spark):
    keys = [("A", day(0)), (None, day(0)), ("A", None), ("a", day(0))]
    updates = make_dataframe(
        spark,
        CANDLE_UPDATES,
        [update(index, 1, *key) for index, key in enumerate(keys)],
    )
    validated_df = validate_updates(
        updates, make_dataframe(spark, STOCKS, [stock("A")])
    )
    expected = [None, "symbol_missing", "time_missing", "unlisted"]
    assert collect_sorted_rows(validated_df, "source_id", "reason") == list(
        enumerate(expected)
    )


def test_inspect_files_counts_by_run_and_quarantines_corrupt_lines(spark, tmp_path):
    valid_payload = make_candle_payload((day(0), 1.0), (day(1), 2.0))
    lines = [
        json.dumps({"symbol": "A", "data": data})
        for data in (valid_payload, valid_payload | {"v": None}, {"s": "no_data"})
    ]
    corrupt_lines = [
        '{"symbol":"A","data":null}',
        '{"symbol":"A","data":{"s":1}}',
        '{"symbol":"A","data":{}}}',
    ]
    for run_id, content in {7: lines + corrupt_lines, 2**40: lines[:1]}.items():
        partition_dir = tmp_path / "landed" / f"job_run_id={run_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "responses.json").write_text("\n".join(content))
    counts = inspect_files(
        spark, str(tmp_path / "landed"), str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(counts) == [
        (7, 6, 3, 1, 1, 1, 2),
        (2**40, 1, 0, 0, 0, 1, 2),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (7, line) for line in corrupt_lines
    ]
