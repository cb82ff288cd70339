"""Mergeable column summaries for updating a profile incrementally, without rescanning old rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide
from pyspark.sql.types import StructField

from assayer.functions.columns import FLOATING_TYPES, quote, require_numeric, string_sql
from assayer.functions.numbers import finite_sql, percentage


def summarize(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row of counts per column, plus statistics of the finite values in ``measures``."""
    require_numeric(df, measures)

    def build_stats_sql(field: StructField) -> str:
        name = quote(field.name)
        nan_count = (
            f"count_if(isnan({name}))"
            if isinstance(field.dataType, FLOATING_TYPES)
            else "0L"
        )
        value = finite_sql(field.name) if field.name in measures else "double(NULL)"
        return (
            f"struct({string_sql(field.name)} AS column_name, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_count, {nan_count} AS nan_count, "
            f"count({value}) AS value_count, min({value}) AS min_value, max({value}) AS max_value, "
            f"avg({value}) AS mean, var_pop({value}) AS variance)"
        )

    summary_df = df.selectExpr(
        f"array({', '.join(map(build_stats_sql, df.schema))}) AS columns"
    )
    return summary_df.selectExpr("inline(columns)")


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per column, summing all ``*_count`` columns.

    Variances are combined around the overall mean to avoid losing precision to a large offset.
    """
    count, mean = col("value_count"), col("mean")
    column_window = Window.partitionBy("column_name")
    weighted_df = summaries.withColumns(
        {
            "share": try_divide(count, F.sum(count).over(column_window)),
            "common_mean": try_divide(
                F.sum(count * mean).over(column_window),
                F.sum(count).over(column_window),
            ),
        }
    )
    count_columns = (name for name in summaries.columns if name.endswith("_count"))
    return weighted_df.groupBy("column_name").agg(
        *(expr(f"sum({name}) AS {name}") for name in count_columns),
        expr("min(min_value) AS min_value"),
        expr("max(max_value) AS max_value"),
        expr("max(common_mean) AS mean"),
        expr("sum(share * (variance + pow(mean - common_mean, 2))) AS variance"),
    )


def finalize_summaries(summaries: DataFrame) -> DataFrame:
    """Add missing-value metrics and replace ``variance`` with the sample standard deviation."""
    missing_count = expr("null_count + nan_count")
    return summaries.withColumns(
        {
            "missing_count": missing_count,
            "missing_percentage": percentage(missing_count, col("row_count")),
            "stddev": expr("sqrt(try_divide(variance * value_count, value_count - 1))"),
        }
    ).drop("variance")
