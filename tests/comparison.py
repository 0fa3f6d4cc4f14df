"""Helpers for comparing job output with DuckDB reference results over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloom.expected_sql import build_expected_sql
from starloom.sources.operational import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each operational table in the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_reference_sql(query_name: str, folder: str | Path) -> list[tuple]:
    """Run the named reference query against the tables in the folder and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.execute(build_expected_sql(query_name)).fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows that may contain nulls. Floating-point values are compared last because they are inexact."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert all(
                map(_is_close, actual_row, expected_row)
            ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the DataFrame's columns, types and rows match the query result over the tables in the folder."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            df.dtypes == expected_dtypes
        ), f"found {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(collect_sorted(df), sort_rows(expected.fetchall()))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
