"""Column selection, padding and previews for datasets with no analysis configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from assayer.execution import union_all
from assayer.functions.columns import (
    column,
    numeric_columns,
    require_columns,
    string_columns,
    to_string_sql,
    time_column,
)
from assayer.operators.grouping import top_n_with_rank

# Regression and pattern mining need at least this many rows.
MIN_ROWS = 11

BYTES_PER_CELL = 8

# Constant placeholder columns for datasets with too few numeric or string columns.
NUMERIC_PADDING = {"synthetic_feature_1": 1.0, "synthetic_feature_2": 2.0}
STRING_PADDING = {"synthetic_cat_1": "A", "synthetic_cat_2": "B"}


@dataclass(frozen=True)
class AnalysisInputs:
    """Default input columns for an analysis. A pair is empty unless both columns exist."""

    numeric_pair: tuple[str, ...]
    string_pair: tuple[str, ...]
    time: str | None


def choose_inputs(df: DataFrame) -> AnalysisInputs:
    """Select the first two numeric columns, the first two string columns and the time column."""

    def take_pair(names: list[str]) -> tuple[str, ...]:
        return tuple(names[:2]) if len(names) >= 2 else ()

    return AnalysisInputs(
        take_pair(numeric_columns(df)), take_pair(string_columns(df)), time_column(df)
    )


def estimate_size_mb(cell_count):
    """Estimate the in-memory size in MB from a cell count, given as a number or a Column."""
    return cell_count * (BYTES_PER_CELL / 1024**2)


def _build_overview(name: str, df: DataFrame) -> DataFrame:
    inputs = choose_inputs(df)
    row_count = col("row_count")
    target, feature = inputs.numeric_pair or (None, None)
    has_enough_rows = row_count >= MIN_ROWS
    cell_count = row_count * len(df.columns)
    selection_exprs = {
        "cluster_features": lit(",".join(inputs.numeric_pair) or None),
        "regression_target": when(has_enough_rows, target),
        "regression_feature": when(has_enough_rows, feature),
        "mining_columns": when(has_enough_rows, ",".join(inputs.string_pair) or None),
        "time_column": lit(inputs.time),
    }
    return df.selectExpr("count(*) AS row_count").select(
        lit(name).alias("dataset"),
        row_count,
        lit(len(df.columns)).alias("column_count"),
        lit(len(numeric_columns(df))).alias("numeric_columns"),
        lit(len(string_columns(df))).alias("string_columns"),
        cell_count.alias("total_cells"),
        estimate_size_mb(cell_count).alias("estimated_mb"),
        *(expr.cast("string").alias(alias) for alias, expr in selection_exprs.items()),
    )


def overview(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's shape, estimated size and default analysis columns."""
    return union_all(_build_overview(name, df) for name, df in datasets.items())


def pad_constant_columns(df: DataFrame) -> DataFrame:
    """Add two constant numeric or string columns if ``df`` has fewer than two of that type."""
    inputs, padding = choose_inputs(df), {}
    if not inputs.numeric_pair:
        padding |= NUMERIC_PADDING
    if not inputs.string_pair:
        padding |= STRING_PADDING
    return df.withColumns({name: lit(value) for name, value in padding.items()})


def project(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename columns, including those with special characters in their names."""
    require_columns(df, renames)
    return df.select(*(column(old).alias(new) for old, new in renames.items()))


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 10) -> DataFrame:
    """Return the first rows by ``order_by``, numbered in ``preview_no``, with values as strings."""
    top_df = top_n_with_rank(df, list(map(column, order_by)), num_rows, "preview_no")
    string_exprs = (
        F.expr(to_string_sql(field)).alias(field.name) for field in df.schema
    )
    return top_df.select("preview_no", *string_exprs)
