"""Zero-configuration analysis of all uploaded files in a single batch.

Each file has its own schema, so input columns are selected by an expression over its header. The
selected values from all files form a single records table, on which each analysis runs once, grouped
by upload. The number of Spark jobs does not depend on the number of files.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    row_number,
    sort_array,
    struct,
    when,
)

from assayer.execution import (
    run_concurrently,
    evaluate_once,
    materialize,
    stage,
    union_all,
)
from assayer.functions.columns import TIME_WORDS
from assayer.functions.values import NUMERIC_TYPES
from assayer.operators import group_models, itemsets
from assayer.operators.grouping import REPORT_ROWS
from assayer.operators.inference import profile_files
from assayer.operators.regression import strength
from assayer.operators.selection import MIN_ROWS
from assayer.plans import auto_analysis
from assayer.plans.models import RIDGE_HOLDOUT, RIDGE_PENALTY
from assayer.sources.any_format import read_tables

UPLOAD_KEY = "upload_id"
RECORD_KEY = (UPLOAD_KEY, "record_no")


def _matching_indexes_sql(condition: str) -> str:
    """Build SQL for the indexes of the columns whose ``name`` and ``type`` match a condition."""
    flags = f"zip_with(column_names, column_types, (name, type) -> {condition})"
    return f"array_compact(transform({flags}, (flag, index) -> if(flag, index, NULL)))"


def _with_input_indexes(tables: DataFrame) -> DataFrame:
    """Add the indexes of the first two ``numeric`` and ``strings`` columns and the time column."""
    time_name_indexes = _matching_indexes_sql(
        f"lower(name) RLIKE '{'|'.join(TIME_WORDS)}'"
    )
    time_type_indexes = _matching_indexes_sql("type IN ('date', 'timestamp')")
    return evaluate_once(
        tables,
        numeric=F.slice(expr(_matching_indexes_sql(f"type IN {NUMERIC_TYPES}")), 1, 2),
        strings=F.slice(expr(_matching_indexes_sql("type = 'string'")), 1, 2),
        time_index=expr(f"get(concat({time_name_indexes}, {time_type_indexes}), 0)"),
    )


def _plan_analyses(tables: DataFrame) -> DataFrame:
    """Return one row per upload and analysis, with its input columns and whether it can run."""
    has_enough_rows = f"row_count >= {MIN_ROWS}"
    analyses = {
        "profile": ("array()", "size(column_names) > 0"),
        "kmeans": ("numeric", "size(numeric) = 2"),
        "regression": ("numeric", f"size(numeric) = 2 AND {has_enough_rows}"),
        "itemsets": ("strings", f"size(strings) = 2 AND {has_enough_rows}"),
        "rules": ("strings", f"size(strings) = 2 AND {has_enough_rows}"),
        "grouping": ("array(coalesce(time_index, 0))", "size(column_names) > 0"),
    }
    structs_sql = ", ".join(
        f"struct('{name}' AS analysis, {is_possible} AS is_possible, "
        f"transform(CAST({indexes} AS array<int>), i -> get(column_names, i)) AS inputs)"
        for name, (indexes, is_possible) in analyses.items()
    )
    metadata_exprs = ("reader", "error", "row_count", "size(bad_lines) AS bad_lines")
    return tables.selectExpr(
        UPLOAD_KEY, *metadata_exprs, f"inline(array({structs_sql}))"
    )


def _records(tables: DataFrame) -> DataFrame:
    """Explode each upload into one row per record, with the values the analyses need."""
    key_index = "coalesce(time_index, 0)"
    annotated_df = tables.filter("size(column_names) > 0").selectExpr(
        "*",
        f"get(column_types, {key_index}) IN {NUMERIC_TYPES} AS has_numeric_key",
        f"get(column_types, {key_index}) = 'bigint' AS has_whole_key",
        "CASE WHEN time_index IS NULL THEN 'largest' WHEN size(numeric) = 0 THEN 'busiest' "
        "ELSE 'earliest' END AS ordering",
    )
    return annotated_df.selectExpr(
        "*", "posexplode(rows) AS (record_no, fields)"
    ).selectExpr(
        *RECORD_KEY,
        f"row_count >= {MIN_ROWS} AS has_enough_rows",
        "size(strings) = 2 AS has_categories",
        *(
            f"try_cast(get(fields, get(numeric, {i})) AS double) AS number{i}"
            for i in (0, 1)
        ),
        *(f"get(fields, get(strings, {i})) AS category{i}" for i in (0, 1)),
        f"if(has_numeric_key, try_cast(get(fields, {key_index}) AS double), NULL) AS key_number",
        # Distinguish large integers that compare equal when cast to double.
        f"if(has_whole_key, try_cast(get(fields, {key_index}) AS bigint), NULL) AS key_integer",
        f"if(has_numeric_key, NULL, get(fields, {key_index})) AS key_text",
        "ordering",
    )


def _select_result(
    df: DataFrame, analysis: str, details: str, **metrics: str
) -> DataFrame:
    exprs = (f"{sql} AS {name}" for name, sql in metrics.items())
    return df.selectExpr(
        UPLOAD_KEY, f"'{analysis}' AS analysis", *exprs, f"to_json({details}) details"
    )


def _summarize_top_rows(
    df: DataFrame, analysis: str, order_by: str, fields: str, limit: int
) -> DataFrame:
    """Count each upload's rows and put the top ``limit`` in ``details``. Assumes few rows per upload."""
    agg_df = df.groupBy(UPLOAD_KEY).agg(
        expr(
            f"sort_array(collect_list(struct({order_by}, struct({fields}) AS entry))) AS found"
        )
    )
    return _select_result(
        agg_df, analysis, f"slice(found.entry, 1, {limit})", result_count="size(found)"
    )


def _run_profiles(tables: DataFrame) -> DataFrame:
    stats_df = profile_files(tables).drop("row_count", "is_numeric")
    column_profiles = sort_array(
        collect_list(struct(*stats_df.drop(UPLOAD_KEY).columns))
    )
    profiles_df = stats_df.groupBy(UPLOAD_KEY).agg(column_profiles.alias("columns"))
    return _select_result(
        profiles_df, "profile", "columns", result_count="size(columns)"
    )


def _run_kmeans(records: DataFrame) -> DataFrame:
    models = group_models.kmeans_by_group(
        records,
        UPLOAD_KEY,
        ["number0", "number1"],
        scale=False,
        max_iterations=auto_analysis.KMEANS_ITERATIONS,
    )
    details = "struct(centers, sizes, wcss)"
    return _select_result(
        models, "kmeans", details, rows_used="num_samples", score="silhouette"
    )


def _run_regressions(records: DataFrame) -> DataFrame:
    holdout = replace(RIDGE_HOLDOUT, key=RECORD_KEY)
    models = group_models.linear_by_group(
        records.filter("has_enough_rows"),
        UPLOAD_KEY,
        "number0",
        ["number1"],
        RIDGE_PENALTY,
        holdout,
    ).withColumn("strength", strength(col("r2")))
    details = "struct(coefficients[0] AS slope, intercept, rmse, strength)"
    sample_count_sql = "training_samples + test_samples"
    return _select_result(
        models, "regression", details, rows_used=sample_count_sql, score="r2"
    )


def _mine_patterns(records: DataFrame) -> DataFrame:
    """Mine frequent itemsets and association rules. Two-item baskets yield only a few per upload."""
    eligible_df = records.filter("has_enough_rows AND has_categories")
    itemsets_df = materialize(
        itemsets.pair_itemsets(
            eligible_df,
            "category0",
            "category1",
            auto_analysis.MIN_SUPPORT,
            [UPLOAD_KEY],
        )
    )
    rules_df = itemsets.association_rules(
        itemsets_df, auto_analysis.MIN_CONFIDENCE, by=[UPLOAD_KEY]
    )
    rule_cols = "antecedent, consequent"
    limit = auto_analysis.NUM_TOP_PATTERNS
    return _summarize_top_rows(
        itemsets_df, "itemsets", "-frequency", "items, frequency", limit
    ).unionByName(
        _summarize_top_rows(
            rules_df,
            "rules",
            "-confidence",
            f"{rule_cols}, confidence, lift, support",
            limit,
        )
    )


def _run_groupings(records: DataFrame) -> DataFrame:
    """Compute the equivalent of ``grouping.auto_group`` for each upload."""
    keys = ("key_number", "key_integer", "key_text")
    groups_df = materialize(
        records.groupBy(UPLOAD_KEY, "ordering", *keys).agg(
            expr("count(*) AS record_count"),
            *(
                expr(f"{name}(number0) AS {name}_value")
                for name in ("avg", "min", "max")
            ),
        )
    )
    window = Window.partitionBy(UPLOAD_KEY).orderBy(
        expr("if(ordering = 'busiest', -record_count, 0)"),
        when(col("ordering") == "largest", struct(*keys)).desc(),
        *keys,
    )
    top_df = groups_df.withColumn("rank", row_number().over(window)).filter(
        f"rank <= {REPORT_ROWS}"
    )
    fields = f"{', '.join(keys)}, record_count, avg_value, min_value, max_value"
    summary_df = _summarize_top_rows(
        top_df, "grouping", "rank", fields, REPORT_ROWS
    ).drop("result_count")
    return summary_df.join(
        groups_df.groupBy(UPLOAD_KEY).agg(count("*").alias("result_count")), UPLOAD_KEY
    )


def analyze_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per upload and analysis, with its inputs, main metric and JSON ``details``.

    ``status`` is ``skipped`` if a file lacks the columns or rows for an analysis, and ``error``,
    with the reason in ``details``, if the file cannot be read. ``bad_lines`` counts the lines of a
    JSON Lines file that could not be parsed into rows.
    """
    tables = stage(_with_input_indexes(read_tables(uploads)))
    records = materialize(_records(tables))
    steps = (_run_kmeans, _run_regressions, _mine_patterns, _run_groupings)
    step_results = run_concurrently(
        uploads.sparkSession, {step: partial(step, records) for step in steps}
    )
    results = union_all([_run_profiles(tables), *step_results.values()])
    is_model = "analysis IN ('kmeans', 'regression')"
    return (
        _plan_analyses(tables)
        .join(results, [UPLOAD_KEY, "analysis"], "left")
        .selectExpr(
            UPLOAD_KEY,
            "reader",
            "analysis",
            f"CASE WHEN error IS NOT NULL THEN '{auto_analysis.ERROR}' "
            f"WHEN is_possible THEN '{auto_analysis.OK}' ELSE '{auto_analysis.SKIPPED}' END status",
            "if(is_possible AND size(inputs) > 0, array_join(inputs, ','), NULL) AS inputs",
            f"if(is_possible, if({is_model}, coalesce(rows_used, 0), row_count), NULL) rows_used",
            f"if(is_possible AND NOT {is_model}, coalesce(result_count, 0), NULL) AS result_count",
            "score",
            "coalesce(error, details) AS details",
            "bad_lines",
        )
    )
