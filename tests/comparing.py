"""Helpers for comparing Spark results with DuckDB query results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lanetide.sources.tables import TABLES

TOLERANCE = 1e-9


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = conn.execute(query)
        names = [column[0] for column in result.description]
        return [dict(zip(names, row, strict=True)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_records(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that the columns and rows match, ignoring the order of both."""
    assert len(actual) == len(expected)
    names = list(actual[0]) if actual else []
    assert all(set(row) == set(names) for row in expected[:1])
    assert_same_rows(
        *(
            [[row[name] for name in names] for row in rows]
            for rows in (actual, expected)
        ),
        names=names,
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], names: Sequence[str] = ()
) -> None:
    """Assert that the rows match in any order, comparing floats within `TOLERANCE`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        fields = zip(
            names or range(len(expected_row)), actual_row, expected_row, strict=True
        )
        differences = {
            name: (left, right)
            for name, left, right in fields
            if not _is_close(left, right)
        }
        assert not differences, f"row {actual_row[:3]} differs in {differences}"


def _is_close(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE) or (
            math.isnan(left) and math.isnan(right)
        )
    return False


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with exact values first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
    ]
