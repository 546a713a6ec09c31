"""Helpers for comparing results, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillroll.plain_sql import with_shared_views


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query_views(sql: str, data_dir: str) -> list[tuple]:
    """Run a query with access to the jobs' shared SQL views and return its rows."""
    return run_sql(with_shared_views(sql), data_dir)[1]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs hold the same rows in any order. Each is a DataFrame or a list of tuples."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, _collect_rows(data)), key=_row_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _collect_rows(data):
    return data.collect() if isinstance(data, DataFrame) else data


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return (
        round(value.timestamp() * 1_000_000) if isinstance(value, datetime) else value
    )


def _row_sort_key(row: tuple):
    """Sort by exact values first, so that floating-point error cannot misalign the compared rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return (
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return type(found) is type(wanted) and found == wanted
