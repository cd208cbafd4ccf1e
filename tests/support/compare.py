"""Compare DataFrames with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    **{name: name for name in ("string", "double", "timestamp")},
    "int64": "bigint",
    "int32": "int",
    "bool": "boolean",
    "date32": "date",
    "decimal128": "decimal",
}


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps normalized to UTC."""
    return _table_to_tuples(df.toArrow())


def _run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _table_to_tuples(_run_sql(sql, data_dir))


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that a DataFrame's columns, types and rows match a DuckDB query result. Return the row count."""
    expected = _run_sql(sql, data_dir)
    assert df.dtypes == [
        (field.name, _SPARK_TYPES[str(field.type).partition("[")[0]])
        for field in expected.schema
    ]
    assert_same_rows(df, _table_to_tuples(expected))
    return expected.num_rows
