"""Helpers for comparing Spark results with DuckDB query results over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mirante.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_query(data_dir: str, query: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        for actual_row, expected_row in zip(
            actual.select(exact_columns).to_pylist(),
            expected.select(exact_columns).to_pylist(),
        ):
            assert actual_row == expected_row, f"{actual_row} != {expected_row}"
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
        )


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_query(data_dir, query))
