"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline import schemas


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for spec in (
        *schemas.STORED_TABLES,
        *schemas.INCOMING_TABLES,
        *schemas.LEGACY_TABLES,
    ):
        path = Path(data_dir, f"{spec.name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(spec.name)
    return connection


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_float64(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index in range(len(actual_col))
                if actual_col[index].as_py() != expected_col[index].as_py()
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]
