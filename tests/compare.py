"""Helpers for comparing Spark results with expected rows and with reference SQL run in DuckDB."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickfold.schemas import TABLE_COLUMNS


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    return [
        {k: _normalize_value(v) for k, v in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    return [tuple(row.values()) for row in collect_dicts(df)]


def _sort_key(row: tuple) -> tuple:
    exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
    return exact_key, [f"{v + 0.0:.6e}" if isinstance(v, float) else "" for v in row]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-12
) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order.

    Doubles are compared with a tolerance for rounding error; all other values must be equal.
    """
    actual_rows = sorted(collect_tuples(df), key=_sort_key)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        pairs = zip(got, want, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` against a dataset in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            object_type = "TABLE" if path.stem in TABLE_COLUMNS else "VIEW"
            connection.execute(
                f"CREATE {object_type} {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run against the dataset."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def data_files(table, partition: str = "") -> set[Path]:
    """Return the Parquet files of a table or partition, asserting that at least one exists."""
    files = set(Path(table.data.path, partition).rglob("*.parquet"))
    assert files
    return files
