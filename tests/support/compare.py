"""Helpers for comparing a DataFrame with expected rows."""

import math

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(actual, expected, key, rel=1e-7, absolute=1e-9):
    """Assert that columns and rows match, within float tolerance, after sorting by the space-separated ``key`` columns."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)

    def get_sort_key(row):
        return [(row[name] is None, row[name]) for name in key.split()]

    def values_match(actual_value, expected_value):
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=rel, abs_tol=absolute
            ) or (math.isnan(actual_value) and math.isnan(expected_value))
        return actual_value == expected_value

    for actual_row, expected_row in zip(
        sorted(actual, key=get_sort_key), sorted(expected, key=get_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def to_records(columns: str, rows) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
