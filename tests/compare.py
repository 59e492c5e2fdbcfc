"""Helpers for comparing Spark results with equivalent DuckDB queries."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from cuadre.crosscheck import duckdb_sql


def run_duckdb(sql: str, dataset_dir: str) -> pa.Table:
    """Run a DuckDB query against a dataset's Parquet tables."""
    with duckdb.connect() as connection:
        for table_path in Path(dataset_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql).arrow())


def get_reference_rows(query_name: str, dataset_dir: str) -> list[Row]:
    """Return the rows of a built-in DuckDB query, as input for a brute-force implementation."""
    return [
        Row(**row)
        for row in run_duckdb(duckdb_sql(query_name), dataset_dir).to_pylist()
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list[str]:
    """Build a sort key with non-float values first, so rounding errors can't reorder rows."""
    exact_values = [
        f"{v:.9f}" if isinstance(v, Decimal) else repr(v)
        for v in row
        if not isinstance(v, float)
    ]
    return exact_values + [f"{v:.6e}" for v in row if isinstance(v, float)]


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    values = (
        [_normalize_value(value) for value in table[name].to_pylist()]
        for name in columns
    )
    return sorted(zip(*values, strict=True), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring order. Only floats use a tolerance."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert sorted(actual.columns) == sorted(expected.column_names)
    actual_rows = _sorted_rows(actual.toArrow(), actual.columns)
    expected_rows = _sorted_rows(expected, actual.columns)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual.columns}\n{actual_row}\nexpected\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the mtime of each Parquet file under a local directory, keyed by relative path."""
    root = Path(str(directory).removeprefix("file:"))
    return {
        str(p.relative_to(root)): p.stat().st_mtime_ns for p in root.rglob("*.parquet")
    }
