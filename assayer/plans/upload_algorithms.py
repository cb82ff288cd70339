"""Run statistics and the five algorithms on a batch of uploads, in the result store's format.

Records from all files are combined into one DataFrame. Each algorithm runs once, grouped by upload.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, expr, lit, to_json

from assayer.errors import error_message
from assayer.execution import (
    run_concurrently,
    evaluate_once,
    create_local_df,
    materialize,
    union_all,
)
from assayer.functions.columns import quote, string_sql
from assayer.functions.values import NUMERIC_TYPES
from assayer.operators import file_itemsets, group_models, itemsets, timeseries, trees
from assayer.operators.inference import profile_files
from assayer.plans.algorithms import MAX_REPORTED_ITEMSETS, Settings
from assayer.plans.statistics import NUMERIC_METRICS
from assayer.plans.upload_analysis import UPLOAD_KEY, RECORD_KEY

logger = logging.getLogger(__name__)

_ENTRY_FIELDS = (
    "error string, metrics array<struct<metric: string, value: double>>, details string"
)


def _select_metrics(
    df: DataFrame, *metric_cols: str, **derived_metrics: str
) -> DataFrame:
    """Pack columns and SQL expressions into a metrics array per upload, keeping any ``details``."""
    metric_exprs = {name: quote(name) for name in metric_cols} | derived_metrics
    structs = (
        f"struct({string_sql(name)} AS metric, double({sql}) AS value)"
        for name, sql in metric_exprs.items()
    )
    detail_cols = ["details"] if "details" in df.columns else []
    return df.selectExpr(
        UPLOAD_KEY, f"array({', '.join(structs)}) AS metrics", *detail_cols
    )


def _run_linear_regression(records: DataFrame, settings: Settings) -> DataFrame:
    models_df = group_models.linear_by_group(
        records, UPLOAD_KEY, settings.label, settings.features, holdout=settings.holdout
    )
    coef_exprs = {
        f"coef_{name}": f"coefficients[{i}]" for i, name in enumerate(settings.features)
    }
    return _select_metrics(
        models_df,
        "training_samples",
        "test_samples",
        "rmse",
        "r2",
        "intercept",
        **coef_exprs,
    )


def _run_decision_tree(records: DataFrame, settings: Settings) -> DataFrame:
    models_df = group_models.tree_by_group(
        records, UPLOAD_KEY, settings.label, settings.features, settings.holdout
    )
    return _select_metrics(models_df, *trees.TreeFigures._fields)


def _run_kmeans(records: DataFrame, settings: Settings) -> DataFrame:
    models_df = group_models.kmeans_by_group(
        records, UPLOAD_KEY, settings.features, settings.clusters
    )
    metric_exprs = {"silhouette_score": "silhouette", "num_clusters": "size(sizes)"}
    for cluster in range(settings.clusters):
        metric_exprs[f"cluster{cluster}_size"] = f"get(sizes, {cluster})"
        for index, name in enumerate(settings.features):
            metric_exprs[f"cluster{cluster}_center_{name}"] = (
                f"get(centers, {cluster})[{index}]"
            )
    return _select_metrics(models_df, "num_samples", **metric_exprs)


def _aggregate_time_series(records: DataFrame, settings: Settings) -> DataFrame:
    periods_df = timeseries.aggregate_by_period(
        records, settings.time, settings.value, settings.frequency, series=[UPLOAD_KEY]
    )
    period_fields = ", ".join(
        [*timeseries.FREQUENCIES[settings.frequency], *timeseries.AGGREGATES]
    )
    details_json = expr(
        f"to_json(sort_array(collect_list(struct({period_fields})))) AS details"
    )
    totals_df = timeseries.merge_periods(
        periods_df, [UPLOAD_KEY], expr("count(*) AS num_periods"), details_json
    )
    return _select_metrics(
        totals_df, "num_periods", *timeseries.AGGREGATES, num_samples="row_count"
    )


def _mine_itemsets(records: DataFrame, settings: Settings) -> DataFrame:
    baskets_df = itemsets.baskets_from_text(
        records, settings.basket, by=[*RECORD_KEY, "row_count"]
    )
    itemsets_df = file_itemsets.summarize_files(
        baskets_df, UPLOAD_KEY, settings.min_support, MAX_REPORTED_ITEMSETS
    )
    return _select_metrics(
        itemsets_df.withColumn("details", to_json("leading")),
        "num_transactions",
        "num_itemsets",
        min_support=f"{settings.min_support}D",
    )


_Algorithm = Callable[[DataFrame, Settings], DataFrame]


def _get_algorithm_specs(
    settings: Settings,
) -> dict[str, tuple[_Algorithm, list[str], list[str]]]:
    """Map each algorithm to its function, required numeric columns and other required columns."""
    regression_cols = [settings.label, *settings.features]
    return {
        "linear_regression": (_run_linear_regression, regression_cols, []),
        "decision_tree_regression": (_run_decision_tree, regression_cols, []),
        "kmeans_clustering": (_run_kmeans, list(settings.features), []),
        "fpgrowth_mining": (_mine_itemsets, [], [settings.basket]),
        "time_series_aggregation": (
            _aggregate_time_series,
            [],
            [settings.time, settings.value],
        ),
    }


def _column_index_sql(name: str) -> str:
    return f"int(array_position(column_names, {string_sql(name)})) - 1"


def _precondition_errors_sql(settings: Settings) -> str:
    """Build SQL mapping each algorithm to its first precondition error for a file, or to null."""
    entries = []
    for algorithm, (_, numeric_cols, other_cols) in _get_algorithm_specs(
        settings
    ).items():
        when_clauses = [
            f"WHEN {_column_index_sql(name)} < 0 THEN {string_sql(f'Column not found: {name}')}"
            for name in numeric_cols + other_cols
        ] + [
            f"WHEN get(column_types, {_column_index_sql(name)}) NOT IN {NUMERIC_TYPES} "
            f"THEN {string_sql(f'Column is not numeric: {name}')}"
            for name in numeric_cols
        ]
        entries.append(f"'{algorithm}', CASE {' '.join(when_clauses)} END")
    return f"map({', '.join(entries)})"


def _records(tables_df: DataFrame, settings: Settings) -> DataFrame:
    """Explode files with at least one eligible algorithm (listed in ``runnable``) into records."""
    column_types = dict.fromkeys(
        [settings.basket, settings.time, settings.value], "string"
    )
    column_types |= dict.fromkeys([settings.label, *settings.features], "double")
    files_df = evaluate_once(
        tables_df,
        runnable=expr("filter(wanted, name -> obstacles[name] IS NULL)"),
        indexes=expr(f"array({', '.join(map(_column_index_sql, column_types))})"),
    ).filter("size(runnable) > 0")
    cast_exprs = (
        f"try_cast(get(fields, indexes[{index}]) AS {data_type}) AS {quote(name)}"
        for index, (name, data_type) in enumerate(column_types.items())
    )
    records = files_df.selectExpr("*", "posexplode(rows) AS (record_no, fields)")
    return records.selectExpr(*RECORD_KEY, "row_count", "runnable", *cast_exprs)


def _run_algorithm(
    name: str, algorithm: _Algorithm, records: DataFrame, settings: Settings
) -> DataFrame:
    """Run an algorithm on all eligible uploads. On failure, record the error for each of them."""
    start_time = time.perf_counter()
    eligible_df = records.filter(array_contains("runnable", name))
    try:
        results_df = materialize(algorithm(eligible_df, settings))
    except Exception as error:
        logger.exception("%s failed", name)
        results_df = (
            eligible_df.select(UPLOAD_KEY)
            .distinct()
            .withColumn("error", lit(error_message(error)))
        )
    elapsed_seconds = time.perf_counter() - start_time
    return results_df.withColumns(
        {"algorithm": lit(name), "execution_time": lit(elapsed_seconds)}
    )


def _compute_statistics(tables_df: DataFrame) -> DataFrame:
    def metrics_array_sql(*metrics: str) -> str:
        structs = (
            f"struct(column_name, '{m}' AS metric, double({m}) AS value)"
            for m in metrics
        )
        return f"array({', '.join(structs)})"

    column_stats_df = profile_files(tables_df).selectExpr(
        UPLOAD_KEY,
        "position",
        f"{metrics_array_sql('null_count', 'unique_values')} "
        f"|| if(is_numeric, {metrics_array_sql(*NUMERIC_METRICS)}, array()) AS entries",
    )
    sorted_stats_sql = "sort_array(collect_list(struct(position, entries)))"
    return column_stats_df.groupBy(UPLOAD_KEY).agg(
        expr(f"flatten({sorted_stats_sql}.entries) AS descriptive_stats")
    )


def analyze_tables(tables_df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Analyze staged file tables according to their ``wanted`` algorithms and ``wants_stats`` flag.

    Returns each upload's ``error``, ``data_shape``, ``bad_lines`` count, ``descriptive_stats``
    and ``outcomes``, a map from each requested algorithm to its result. A result's ``details``
    field lists periods or itemsets as JSON. Execution times cover the whole batch.
    """
    settings = replace(settings, holdout=replace(settings.holdout, key=RECORD_KEY))
    readable_df = tables_df.filter("error IS NULL").withColumn(
        "obstacles", expr(_precondition_errors_sql(settings))
    )
    records = materialize(_records(readable_df, settings))
    tasks = {
        name: partial(_run_algorithm, name, algorithm, records, settings)
        for name, (algorithm, *_) in _get_algorithm_specs(settings).items()
    }
    tasks["statistics"] = lambda: materialize(
        _compute_statistics(readable_df.filter("wants_stats"))
    )
    task_results = run_concurrently(tables_df.sparkSession, tasks)
    statistics_df = task_results.pop("statistics")
    algorithm_results_df = union_all(
        [
            *task_results.values(),
            create_local_df(tables_df.sparkSession, [], _ENTRY_FIELDS),
        ]
    )
    error_sql = "coalesce(obstacle, error, if(metrics IS NULL, 'There are no usable rows', NULL))"
    result_sql = (
        f"struct(algorithm, execution_time, {error_sql} AS error, metrics, details)"
    )
    upload_results_df = (
        readable_df.selectExpr(UPLOAD_KEY, "obstacles", "explode(wanted) AS algorithm")
        .selectExpr(UPLOAD_KEY, "algorithm", "obstacles[algorithm] AS obstacle")
        .join(algorithm_results_df, [UPLOAD_KEY, "algorithm"], "left")
        .groupBy(UPLOAD_KEY)
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(algorithm, {result_sql}))) AS outcomes"
            )
        )
    )
    shape_sql = (
        "if(error IS NULL, struct(row_count, size(column_names) AS column_count), NULL)"
    )
    return (
        tables_df.selectExpr(
            UPLOAD_KEY,
            "error",
            f"{shape_sql} AS data_shape",
            "size(bad_lines) AS bad_lines",
        )
        .join(statistics_df, UPLOAD_KEY, "left")
        .join(upload_results_df, UPLOAD_KEY, "left")
    )
