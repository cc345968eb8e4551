"""Assertions that compare results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    unmatched = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=True)
        if not _rows_match(*pair)
    ]
    candidates = [other for _, other in unmatched]
    for row, expected_row in unmatched:
        matching_row = next(
            (other for other in candidates if _rows_match(row, other)), None
        )
        assert matching_row is not None, f"got {row}, expected {expected_row}"
        candidates.remove(matching_row)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's columns, types and rows match the query's result in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(actual, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    normalized = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(normalized, key=sort_key)


def _rows_match(row: tuple, other: tuple) -> bool:
    def values_match(a: object, b: object) -> bool:
        if a is not None and b is not None and float in (type(a), type(b)):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    return len(row) == len(other) and all(map(values_match, row, other))
