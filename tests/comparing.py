"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Return sorted rows as dictionaries, with timezone-aware timestamps in UTC regardless of the system time zone."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point error from summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(records(actual), records(expected)):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "local time"
        return "nested" if pa.types.is_nested(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _normalize_value(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(row: dict[str, Any]) -> list[tuple]:
    def to_sortable(value: Any) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (
            (0, 0)
            if value is None
            else (1, repr(value) if isinstance(value, (list, dict)) else value)
        )

    return [to_sortable(value) for value in row.values()]


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return (
        repr(actual) == repr(expected)
        if isinstance(actual, (list, dict))
        else actual == expected
    )
