"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from lotline.sources.tables import SCHEMAS


def create_duckdb_session(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB session with a view for each input table."""
    session = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        session.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return session


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(table[name].to_pylist() for name in columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the tables have the same columns, types and rows, comparing floats within a tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
        return left == right

    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    pairs = zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns), strict=True
    )
    mismatches = [
        (left, right)
        for left, right in pairs
        if not all(map(values_match, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows of {columns} differ, such as {mismatches[:2]}"
