"""Helpers for comparing query results, ignoring row order but counting duplicates."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "taxi_trips",
    "incoming_trips",
    "weather_responses",
    "weather_days",
    "month_catalog",
    "zones",
)

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view of each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame via Arrow, which preserves wall-clock timestamps in any time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    if isinstance(expected, DataFrame):
        expected = collect_rows(expected)
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        rows_match = all(_same_value(a, b) for a, b in zip(left, right, strict=True))
        assert rows_match, f"{left} instead of {right}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame's columns, types and rows match DuckDB's result for ``sql``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual, expected.fetchall())


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot reorder the rows."""
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [
        float(f"{value:.9g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
    return non_floats, [value is None for value in row], floats
