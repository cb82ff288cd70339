"""Approximate profiling of large datasets in a single scan, shuffling only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from assayer.errors import InputError
from assayer.functions.columns import (
    rename_by_position,
    quote,
    require_columns,
    string_sql,
)

_MERGE_TASKS = 512


def _partial_aggregate(df: DataFrame, agg_exprs: Iterable[str]) -> DataFrame:
    """Pre-aggregate into a bounded number of rows so no task merges every partition's sketches."""
    bucket = expr(f"spark_partition_id() % {_MERGE_TASKS}")
    return df.groupBy(bucket).agg(*map(expr, ["count(*) AS rows", *agg_exprs]))


def approx_distinct_counts(df: DataFrame, precision: int = 15) -> DataFrame:
    """Return each column's exact null count and approximate distinct count, including null.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, which is 0.6% by default.
    """
    renamed_df = rename_by_position(df)
    partial_exprs = []
    column_exprs = []
    for position, (name, alias) in enumerate(
        zip(df.columns, renamed_df.columns), start=1
    ):
        partial_exprs += [
            f"count({alias}) AS {alias}_filled",
            f"hll_sketch_agg(xxhash64({alias}), {precision}) AS {alias}_sketch",
        ]
        column_exprs.append(
            f"struct({string_sql(name)} AS column_name, {position} AS position, "
            f"coalesce(sum(rows - {alias}_filled), 0) AS null_count, "
            f"hll_sketch_estimate(hll_union_agg({alias}_sketch)) AS unique_estimate)"
        )
    merged_df = _partial_aggregate(renamed_df, partial_exprs).selectExpr(
        f"array({', '.join(column_exprs)}) AS counts"
    )
    return merged_df.selectExpr("inline(counts)")


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return the frequent values of each column, as strings, with estimated frequencies.

    Every value that occurs in at least ``min_share`` of the rows is included, and none that occurs
    in less than half that share. The sketch is sized for a maximum error of ``min_share / 8``, and
    the threshold is halfway between the two shares. Null counts as a value.
    """
    require_columns(df, columns)
    if not 0.0001 <= min_share <= 1:
        raise InputError("min_share must lie between 0.0001 and 1")
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(28 / min_share)
    partial_exprs, column_exprs = [], []
    for index, name in enumerate(columns):
        partial_exprs.append(
            f"approx_top_k_accumulate(string({quote(name)}), {max_tracked}) AS s{index}"
        )
        top_k_sql = (
            f"approx_top_k_estimate(approx_top_k_combine(s{index}, {max_tracked}), {k})"
        )
        column_exprs.append(
            f"struct({string_sql(name)} AS column_name, {top_k_sql} AS leading)"
        )
    return (
        _partial_aggregate(df, partial_exprs)
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit(True))
        .agg(
            expr("sum(rows) AS row_count"),
            expr(f"array({', '.join(column_exprs)}) AS found"),
        )
        .selectExpr("row_count", "inline(found)")
        .selectExpr(
            "column_name", "inline(leading) AS (value, frequency_estimate)", "row_count"
        )
        .filter(f"frequency_estimate >= {0.75 * min_share}D * row_count")
    )
