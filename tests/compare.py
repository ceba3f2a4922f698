"""Helpers for comparing results regardless of row order and for running SQL on a data directory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def to_records(result: Result) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def to_sorted_tuples(result: Result, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples of the given columns (all columns by default)."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in to_records(result)),
        key=_sort_key,
    )


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point noise is only ever the final tiebreaker."""
    exact = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    rounded = [
        f"{value:.6g}" if isinstance(value, float) else str(value) for value in row
    ]
    return exact, rounded, repr(row)


def _sort_rows(rows: Result | Iterable[Sequence]) -> list:
    return (
        to_sorted_tuples(rows)
        if isinstance(rows, Result)
        else sorted(rows, key=_sort_key)
    )


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=tolerance
        )
    return left == right


def assert_rows_equal(
    actual: Result | Iterable[Sequence],
    expected: Result | Iterable[Sequence],
    tolerance: float = 1e-9,
):
    """Assert that both inputs contain the same rows in any order, comparing doubles within a tolerance."""
    if isinstance(actual, Result) and isinstance(expected, Result):
        assert actual.schema.names == expected.schema.names
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
