"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _normalize_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _normalize_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_equal(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(df, expected.fetchall())


def _normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalized = [tuple(_to_naive_utc(value) for value in row) for row in rows]
    return sorted(normalized, key=lambda row: [_sort_key(value) for value in row])


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (1, repr(value) if isinstance(value, list | dict) else value)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
