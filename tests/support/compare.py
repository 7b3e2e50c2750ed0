"""Helpers for comparing results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbwatch.sources.schemas import INPUT_SCHEMAS


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a dict mapping ``key_col`` to ``value_col``, asserting that keys are unique."""
    pairs = values(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, with a float tolerance for summation order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if value is None:
            return (2,)
        if isinstance(value, float):
            return (1,) if math.isnan(value) else (0, round(value, 7))
        return (0, value)

    return [value_sort_key(value) for value in row]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=2e-9)
    return ours == theirs
