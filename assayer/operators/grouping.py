"""Top-N reports grouped by the raw values of a key column.

Counts are partially aggregated before the shuffle, and each task keeps only its local top N
groups, so neither a hot key nor high key cardinality overloads a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, lit, row_number

from assayer.functions.columns import column, numeric_columns, time_column

REPORT_ROWS = 10


def top_n_with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
    offset: int = 0,
) -> DataFrame:
    """Return ``limit`` sorted rows after ``offset``, prepending a rank starting at ``offset + 1``.

    The limit is applied first, so the window only processes the returned rows.
    """
    top_df = df.orderBy(*order_by).offset(offset).limit(limit)
    return top_df.select(
        (row_number().over(Window.orderBy(*order_by)) + offset).alias(rank_col), "*"
    )


def top_groups(df: DataFrame, key: str, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the groups with the most rows, breaking ties by ascending key with nulls first."""
    counts_df = df.groupBy(column(key).alias("key")).count()
    ranked_df = top_n_with_rank(counts_df, [desc("count"), "key"], limit, "group_rank")
    return ranked_df.toDF("group_rank", key, "row_count")


def most_frequent_time_keys(
    df: DataFrame, time_col: str, limit: int = REPORT_ROWS
) -> DataFrame:
    """Return the most frequent raw values of a time column."""
    return top_groups(df, time_col, limit).toDF("key_rank", "time_key", "record_count")


def earliest_time_keys(
    df: DataFrame, time_col: str, measure: str, limit: int = REPORT_ROWS
) -> DataFrame:
    """Return a measure's average, min and max for the smallest raw values of a time column."""
    value = column(measure)
    summary_df = df.groupBy(column(time_col).alias("time_key")).agg(
        count("*").alias("record_count"),
        avg(value.cast("double")).alias(f"avg_{measure}"),
        F.min(value).alias(f"min_{measure}"),
        F.max(value).alias(f"max_{measure}"),
    )
    return summary_df.orderBy("time_key").limit(limit)


def largest_keys(df: DataFrame, key: str, limit: int = REPORT_ROWS) -> DataFrame:
    """Return row counts for the largest key values."""
    counts_df = df.groupBy(column(key).alias("key")).count()
    top_df = counts_df.orderBy(desc("key")).limit(limit).withColumn("mean", lit(1.0))
    return top_df.toDF(key, "record_count", "placeholder_mean")


def auto_group(df: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Build a grouped report, choosing the aggregation based on the schema.

    Aggregates the first numeric column by time. Falls back to row counts by time if there is no
    numeric column, or to row counts by the first column if there is no time column.
    """
    time_col = time_column(df)
    measures = numeric_columns(df)
    if time_col is None:
        return largest_keys(df, df.columns[0], limit)
    if measures:
        return earliest_time_keys(df, time_col, measures[0], limit)
    return most_frequent_time_keys(df, time_col, limit)
