"""Helpers for comparing a Spark result with a reference DuckDB query over the same dataset directory."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def connect(data_dir: str | Path):
    """Return a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change which rows are compared."""
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row lists contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the result matches the SQL query's column names, types and rows."""
    connection = connect(data_dir)
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    dtypes = [
        (name, SPARK_TYPES.get(sql_type.lower(), sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert result.dtypes == dtypes, f"got {result.dtypes}, expected {dtypes}"
    assert_same_rows(result, connection.execute(sql).fetchall())
