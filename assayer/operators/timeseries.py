"""Time series aggregation by calendar period.

No rows are filtered and no gaps are filled: rows with a null or unparseable time are grouped under
a null key, and empty periods are omitted. Timestamps without a time zone are never shifted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, extract, lit, to_date, trunc, weekofyear
from pyspark.sql.types import StringType

from assayer.errors import InputError
from assayer.functions.columns import (
    TIME_TYPES,
    column,
    require_columns,
    require_numeric,
)
from assayer.functions.text import strip
from assayer.functions.values import parse_leading_date, parse_number

# Grouping keys per frequency. "weekly" combines all years; "iso_weekly" also groups by ISO year.
FREQUENCIES = {
    "daily": {"day": lambda day: day},
    "weekly": {"week": weekofyear},
    "iso_weekly": {
        "iso_year": lambda day: extract(lit("YEAROFWEEK"), day),
        "week": weekofyear,
    },
    "monthly": {"month": lambda day: trunc(day, "month")},
}

AGGREGATES = ("sum_value", "avg_value", "min_value", "max_value", "count_value")


def period_keys(df: DataFrame, time_column: str, frequency: str) -> dict[str, Column]:
    """Derive the period grouping keys from a date, timestamp or string column."""
    if frequency not in FREQUENCIES:
        raise InputError(f"Unknown frequency: {frequency}")
    require_columns(df, [time_column])
    time_type = df.schema[time_column].dataType
    if not isinstance(time_type, (StringType, *TIME_TYPES)):
        raise InputError(f"Column {time_column} holds neither times nor text")
    day = (
        parse_leading_date(column(time_column))
        if isinstance(time_type, StringType)
        else to_date(column(time_column))
    )
    return {name: key_fn(day) for name, key_fn in FREQUENCIES[frequency].items()}


def _value_as_double(df: DataFrame, value_column: str) -> Column:
    require_columns(df, [value_column])
    if isinstance(df.schema[value_column].dataType, StringType):
        return parse_number(strip(column(value_column)))
    require_numeric(df, [value_column])
    return column(value_column).cast("double")


def aggregate_by_period(
    df: DataFrame,
    time_column: str = "timestamp",
    value_column: str = "value",
    frequency: str = "daily",
    series: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count`` and the ``AGGREGATES`` of a value column per series and period.

    The time and value columns may be strings; unparseable values become null.
    """
    keys = period_keys(df, time_column, frequency)
    values_df = df.select(
        *map(column, series),
        *(key.alias(name) for name, key in keys.items()),
        _value_as_double(df, value_column).alias("amount"),
    )
    return values_df.groupBy(*map(column, series), *keys).agg(
        expr("count(*) AS row_count"),
        expr("sum(amount) AS sum_value"),
        expr("avg(amount) AS avg_value"),
        expr("min(amount) AS min_value"),
        expr("max(amount) AS max_value"),
        expr("count(amount) AS count_value"),
    )


def build_period_report(
    df: DataFrame,
    time_column: str = "timestamp",
    value_column: str = "value",
    frequency: str = "daily",
) -> DataFrame:
    """Aggregate a single series, add ``num_periods`` and sort by period ascending, nulls first.

    The unpartitioned window has one row per period, so its size is bounded by the date range
    rather than the input row count.
    """
    periods_df = aggregate_by_period(df, time_column, value_column, frequency).drop(
        "row_count"
    )
    report_df = periods_df.withColumn(
        "num_periods", count("*").over(Window.partitionBy())
    )
    return report_df.orderBy(*FREQUENCIES[frequency])


def merge_periods(
    periods_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial ``aggregate_by_period`` results into aggregates for the whole table."""
    return periods_df.groupBy(*keys).agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(sum_value) AS sum_value"),
        expr("try_divide(sum(sum_value), sum(count_value)) AS avg_value"),
        expr("min(min_value) AS min_value"),
        expr("max(max_value) AS max_value"),
        expr("sum(count_value) AS count_value"),
        *extra_aggs,
    )
