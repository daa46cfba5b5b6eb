"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from snapfold.plans.definitions import expand_sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the plans' shared relations, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql(query)).fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect sorted row tuples, with arrays and structs as tuples and timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, table.to_pylist()), key=repr)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, counting duplicates; top-level floats use a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, query: str, allow_empty: bool = False
) -> None:
    """Assert that schema and rows match a DuckDB query. Empty results require ``allow_empty``."""
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(query))
    actual_schema = actual.schema.simpleString().replace("timestamp_ntz", "timestamp")
    assert actual_schema == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(actual, expected)
    assert allow_empty or expected.num_rows > 0
