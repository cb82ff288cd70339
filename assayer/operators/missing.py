"""Missing value profiling.

Null and NaN count as missing. Empty strings, empty arrays and infinities do not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructField

from assayer.functions.columns import FLOATING_TYPES, column, quote, string_sql
from assayer.functions.numbers import percentage


def _is_null_sql(field: StructField) -> str:
    return f"isnull({quote(field.name)})"


def _is_nan_sql(field: StructField) -> str:
    return (
        f"isnan({quote(field.name)})"
        if isinstance(field.dataType, FLOATING_TYPES)
        else "false"
    )


def _is_missing_sql(field: StructField) -> str:
    return f"({_is_null_sql(field)} OR {_is_nan_sql(field)})"


def _concat_matching_names(predicates: Mapping[str, str]) -> Column:
    name_exprs = (
        f"if({sql}, {string_sql(name)}, NULL)" for name, sql in predicates.items()
    )
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def _sum_sql(terms: list[str]) -> str:
    """Build a balanced SQL sum so the expression tree stays shallow for wide tables."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})"


def _missing_count(df: DataFrame) -> Column:
    return expr(_sum_sql([f"int({_is_missing_sql(field)})" for field in df.schema]))


def filter_missing_rows(
    df: DataFrame, column_name: str, include_nan: bool = True
) -> DataFrame:
    """Return rows where the column is null, or NaN if ``include_nan`` is set."""
    return df.filter(
        (_is_missing_sql if include_nan else _is_null_sql)(df.schema[column_name])
    )


def count_missing_by_column(df: DataFrame) -> DataFrame:
    """Count null and missing values per column, with table-wide totals on every row."""
    count_exprs = (
        f"struct({string_sql(field.name)} AS column_name, "
        f"count(*) - count({quote(field.name)}) AS null_count, "
        f"count(if({_is_missing_sql(field)}, 1, NULL)) AS missing_count)"
        for field in df.schema
    )
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(count_exprs)}) AS counts"
    )
    totals_df = counts_df.selectExpr(
        "inline(counts)",
        "row_count",
        f"row_count * {len(df.columns)} AS total_cells",
        "aggregate(counts.null_count, 0L, (total, cells) -> total + cells) AS null_cells",
        "aggregate(counts.missing_count, 0L, (total, cells) -> total + cells) AS missing_cells",
    )
    total_cells = col("total_cells")
    return totals_df.select(
        "column_name",
        "null_count",
        "missing_count",
        percentage(col("missing_count"), col("row_count")).alias("missing_percentage"),
        total_cells,
        "null_cells",
        "missing_cells",
        percentage(col("null_cells"), total_cells).alias("overall_null_percentage"),
        percentage(col("missing_cells"), total_cells).alias(
            "overall_missing_percentage"
        ),
    )


def find_incomplete_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the key and affected column names for each row with a missing value."""
    annotated_df = df.select(
        column(key),
        _concat_matching_names(
            {field.name: _is_null_sql(field) for field in df.schema}
        ).alias("null_columns"),
        _concat_matching_names(
            {field.name: _is_nan_sql(field) for field in df.schema}
        ).alias("nan_columns"),
        _missing_count(df).alias("missing_count"),
    )
    return annotated_df.filter("missing_count > 0")


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows for each combination of columns with missing values."""
    missing_columns = _concat_matching_names(
        {field.name: _is_missing_sql(field) for field in df.schema}
    )
    patterns_df = df.select(
        missing_columns.alias("missing_columns"),
        _missing_count(df).alias("column_count"),
    )
    counts_df = patterns_df.groupBy(*patterns_df.columns).agg(
        count("*").alias("row_count")
    )
    total_rows = df.selectExpr("count(*)").scalar()
    return counts_df.withColumn("percentage", percentage(col("row_count"), total_rows))
