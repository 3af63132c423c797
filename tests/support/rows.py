"""Helpers for building DataFrames and comparing rows regardless of order."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def records(rows):
    """Return the rows of a DataFrame or an Arrow table as dictionaries."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def tuples(rows):
    if isinstance(rows, (DataFrame, pa.Table)):
        rows = records(rows)
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def group_rows(rows, *keys):
    """Group rows into lists of dictionaries by key. Multiple key columns form a tuple key."""
    groups = defaultdict(list)
    for row in rows if isinstance(rows, list) else records(rows):
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return dict(groups)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = tuples(actual)
    expected = tuples(expected)
    if Counter(actual) == Counter(expected):
        return
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row):
    exact_keys = ["" if isinstance(value, float) else repr(value) for value in row]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_keys, float_keys
