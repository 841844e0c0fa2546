"""Helpers for building small test tables. All symbols, companies and prices are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wickline import schemas

START = datetime(2023, 1, 2, tzinfo=UTC)
NOW = datetime(2024, 3, 25, tzinfo=UTC)


def day(offset, seconds=0):
    return START + timedelta(days=offset, seconds=seconds)


def make_arrow_table(spec, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def make_dataframe(spark, spec, rows):
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def collect_sorted_rows(df, *columns):
    """Collect the selected columns as sorted tuples, with nulls last and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in table.to_pylist()]


def write_input_tables(input_dir, **rows_by_name):
    """Write all input tables as Parquet and return the directory. Unspecified tables are written empty."""
    Path(input_dir).mkdir(exist_ok=True)
    for spec in (
        *schemas.STORED_TABLES,
        *schemas.INCOMING_TABLES,
        *schemas.LEGACY_TABLES,
    ):
        pq.write_table(
            make_arrow_table(spec, rows_by_name.get(spec.name, [])),
            Path(input_dir, f"{spec.name}.parquet"),
        )
    return str(input_dir)


def make_candle(symbol, ts, price=1.0, **changes):
    values = dict.fromkeys(schemas.PRICES, price) | {"volume": 100.0}
    return {
        "symbol": symbol,
        "ts": ts,
        "job_run_id": 1,
        **values,
        "created": START,
        "modified": START,
    } | changes


def stock(symbol, description="", **changes):
    text_fields = {"display_symbol": symbol, "description": description}
    return {
        "symbol": symbol,
        "job_run_id": 1,
        **text_fields,
        "created": START,
        "modified": START,
    } | changes


def make_profile(symbol, **changes):
    defaults_by_type = {schemas.TEXT: "", schemas.FLOAT: 0.0}
    fields = {
        name: defaults_by_type.get(data_type)
        for name, data_type in schemas.PROFILE_VALUES.items()
    }
    return {
        "symbol": symbol,
        "job_run_id": 1,
        **fields,
        "created": START,
        "modified": START,
    } | changes


def run(run_id, success=True, created=START, job_definition_id=1):
    return dict(
        id=run_id,
        job_definition_id=job_definition_id,
        created=created,
        modified=created,
        success=success,
    )


def make_listing(entry_id, run_id, symbol, description="", **changes):
    payload = json.dumps(
        {"symbol": symbol, "displaySymbol": symbol, "description": description}
    )
    return {
        "entry_id": entry_id,
        "job_run_id": run_id,
        "fetched_at": NOW,
        "payload": payload,
    } | changes


def make_response(response_id, run_id, symbol, payload, **changes):
    """Build a raw_candles or raw_profiles row, serializing dict payloads to JSON."""
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    request = {
        "response_id": response_id,
        "job_run_id": run_id,
        "symbol": symbol,
        "from_epoch": 0,
        "to_epoch": 1,
    }
    return (
        request
        | {"fetched_at": NOW, "http_status": 200, "payload": payload_text}
        | changes
    )


def make_candle_payload(*bars):
    """Build a candle response payload from (ts, price) bars."""
    prices = [price for _, price in bars]
    timestamps = [int(ts.timestamp()) for ts, _ in bars]
    return {
        "t": timestamps,
        "o": prices,
        "h": prices,
        "l": prices,
        "c": prices,
        "v": [100] * len(bars),
        "s": "ok",
    }


def update(update_id, run_id, symbol, ts, price=1.0, **changes):
    return (
        make_candle(
            symbol, ts, price, update_id=update_id, job_run_id=run_id, received_at=NOW
        )
        | changes
    )
