"""Helpers for comparing results regardless of row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from radiolake.sources.archive import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = collect_rows(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not unique"
    return by_key


def run_sql(statement: str, archive: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{archive}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Expected rows are dicts, or tuples in column order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if actual and isinstance(expected[0], dict):
        assert list(actual[0]) == list(expected[0])
    actual, expected = (
        sorted(map(_row_values, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _row_values(row) -> list:
    return list(row.values() if isinstance(row, dict) else row)


def _order(values: list) -> list:
    return [(value is not None, value) for value in values]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
