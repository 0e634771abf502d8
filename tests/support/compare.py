"""Helpers for comparing results regardless of row order."""

import math

from pyspark.sql import DataFrame


def to_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples, sorted by their non-float values."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, rows), key=lambda row: [repr(v) for v in row if not _is_float(v)]
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Floats use ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        equal = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert equal, f"got {row}, expected {expected_row}"


def _is_float(value) -> bool:
    return isinstance(value, float)


def _values_match(a, b, tolerance: float) -> bool:
    if _is_float(a) and _is_float(b):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
