"""Test helpers for building small DataFrames, reading tables without Spark and comparing rows."""

import math

import numpy as np
import pyarrow.parquet as pq

from assayer.execution import create_local_df

NAN, INF = math.nan, math.inf


def make_df(spark, schema, *rows):
    """Create a DataFrame with three partitions to exercise merging of partial results."""
    return create_local_df(spark, rows, schema).repartition(3)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_finite_matrix(data_dir, table_name, columns):
    """Read the given columns into a NumPy matrix, dropping rows with non-finite values."""
    matrix = (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .select(columns)
        .to_pandas()
        .to_numpy(float)
    )
    return matrix[np.isfinite(matrix).all(axis=1)]


def collect_by_key(df, key):
    return {row[key]: row for row in df.collect()}


def same(actual, expected, tolerance=1e-9):
    if isinstance(actual, float) and expected is not None:
        if math.isnan(actual):
            return math.isnan(expected)
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _row_sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.5e}" for value in row if isinstance(value, float)
    ]


def assert_rows_equal(df, expected, tolerance=1e-9):
    """Assert ``df`` has exactly the expected rows, in any order, with floats within tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            same(a, b, tolerance) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(expected)


def compute_summary_stats(values):
    """Return the min, max, mean and sample standard deviation, with ``None`` where undefined."""
    if len(values) == 0:
        return None, None, None, None
    with np.errstate(all="ignore"):
        stddev = float(np.std(values, ddof=1)) if len(values) > 1 else None
        return float(min(values)), float(max(values)), float(np.mean(values)), stddev
