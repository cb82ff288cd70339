"""Zero-configuration dataset analysis that selects input columns based on the schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from assayer.errors import error_message
from assayer.execution import run_concurrently, create_local_df, materialize
from assayer.functions.columns import NUMERIC
from assayer.functions.numbers import percentage_of
from assayer.operators import clustering, grouping, itemsets, profile
from assayer.operators.selection import (
    MIN_ROWS,
    choose_inputs,
    estimate_size_mb,
    pad_constant_columns,
)
from assayer.plans import figures
from assayer.plans.models import fit_simple_ridge
from assayer.plans.statistics import select_fields
from assayer.sources.datasets import open_dataset
from assayer.storage.files import require_path_absent, write_report

logger = logging.getLogger(__name__)

KMEANS_ITERATIONS = 10
MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.5
NUM_TOP_PATTERNS = 5

OK, SKIPPED, ERROR = "ok", "skipped", "error"

ReportSection = dict[str, Any]

_SUMMARY_SCHEMA = (
    "dataset string, analysis string, status string, inputs string, rows_used bigint, "
    "result_count bigint, score double"
)


def _records(frame: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict(recursive=True) for row in frame.collect()]


def _run_profile(frame: DataFrame) -> ReportSection:
    rows = sorted(profile.profile(frame).collect(), key=lambda row: row.position)
    column_stats = {}
    for row in rows:
        missing_count = row.null_count + row.nan_count
        column_stats[row.column_name] = {
            **select_fields(row, "data_type", "role", "unique_values"),
            "missing_count": missing_count,
            "missing_percentage": percentage_of(missing_count, row.row_count),
            **(
                select_fields(row, "non_null_count", *profile.MOMENTS)
                if row.role == NUMERIC
                else {}
            ),
        }
    total_cells = rows[0].row_count * len(rows)
    return {
        "row_count": rows[0].row_count,
        "column_count": len(rows),
        "total_cells": total_cells,
        "estimated_mb": estimate_size_mb(total_cells),
        "columns": column_stats,
    }


def fit_unscaled_kmeans(
    frame: DataFrame, features: tuple[str, ...]
) -> clustering.KMeansModel:
    """Fit k-means without feature scaling."""
    return clustering.fit_kmeans(
        frame, features, scale=False, max_iterations=KMEANS_ITERATIONS
    )


def _run_kmeans(frame: DataFrame, *features: str) -> ReportSection:
    model = fit_unscaled_kmeans(frame, features)
    return {
        "rows_used": model.num_samples,
        "centers": [cluster.center for cluster in model.clusters],
        "sizes": [cluster.size for cluster in model.clusters],
        "wcss": model.wcss,
        "silhouette": model.silhouette,
    }


def _run_regression(frame: DataFrame, target: str, feature: str) -> ReportSection:
    fit = fit_simple_ridge(frame, target, feature)
    return {"rows_used": fit.training_samples + fit.test_samples, **fit._asdict()}


def _mine_patterns(frame: DataFrame, first: str, second: str) -> ReportSection:
    itemsets_df = materialize(itemsets.pair_itemsets(frame, first, second, MIN_SUPPORT))
    rules_df = itemsets.association_rules(itemsets_df, MIN_CONFIDENCE)
    # Safe to collect: two-item baskets yield at most 3 / MIN_SUPPORT itemsets, and fewer rules.
    sorted_itemsets = sorted(
        _records(itemsets_df), key=lambda row: (-row["frequency"], row["items"])
    )
    sorted_rules = sorted(
        _records(rules_df), key=lambda row: (-row["confidence"], *row.values())
    )
    return {
        "itemset_count": len(sorted_itemsets),
        "leading_itemsets": sorted_itemsets[:NUM_TOP_PATTERNS],
        "further_itemsets": sorted_itemsets[NUM_TOP_PATTERNS:],
        "rule_count": len(sorted_rules),
        "leading_rules": sorted_rules[:NUM_TOP_PATTERNS],
        "further_rules": sorted_rules[NUM_TOP_PATTERNS:],
    }


def _run_grouping(frame: DataFrame) -> ReportSection:
    return {"groups": _records(grouping.auto_group(frame))}


def _try_analysis(
    analysis: Callable[..., ReportSection], frame: DataFrame, *inputs: str
) -> ReportSection:
    try:
        return {"status": OK, "inputs": inputs, **analysis(frame, *inputs)}
    except Exception as error:
        logger.exception("An automatic analysis failed")
        return {"status": ERROR, "inputs": inputs, "error": error_message(error)}


def analyze(frame: DataFrame) -> dict[str, Any]:
    """Run profiling, clustering, regression, pattern mining and grouping concurrently.

    Each analysis produces a report section with a ``status``. An analysis without enough columns
    or rows is ``skipped``, and a failure is reported as ``error`` without stopping the others.
    """
    inputs = choose_inputs(frame)
    has_enough_rows = frame.count() >= MIN_ROWS
    analyses = {
        "profile": (True, _run_profile, ()),
        "kmeans": (inputs.numeric_pair, _run_kmeans, inputs.numeric_pair),
        "regression": (
            inputs.numeric_pair and has_enough_rows,
            _run_regression,
            inputs.numeric_pair,
        ),
        "patterns": (
            inputs.string_pair and has_enough_rows,
            _mine_patterns,
            inputs.string_pair,
        ),
        "grouping": (True, _run_grouping, ()),
    }
    tasks = {
        name: partial(_try_analysis, analysis, frame, *columns)
        for name, (can_run, analysis, columns) in analyses.items()
        if can_run
    }
    results = run_concurrently(frame.sparkSession, tasks)
    sections = {name: results.get(name, {"status": SKIPPED}) for name in analyses}
    return {"time_column": inputs.time, **sections}


def run_auto_analysis(
    spark: SparkSession, path: str, report_path: str | None = None, pad: bool = False
) -> dict[str, Any]:
    """Analyze the dataset at ``path``, inferring its format, delimiter and schema.

    If ``pad`` is set, constant columns are added when there are too few numeric or string columns.
    """
    require_path_absent(spark, report_path)
    dataset = open_dataset(spark, path, by_content=True)
    frame = pad_constant_columns(dataset.frame) if pad else dataset.frame
    report = {"path": path, **dataset.report(), **analyze(frame)}
    if report_path:
        write_report(spark, report_path, report)
    return report


def _build_summary_rows(report: dict[str, Any]) -> list[tuple]:
    profile_section = report["profile"]
    time_column = report["time_column"]
    time_section = {"status": SKIPPED}
    if time_column is not None:
        time_stats = profile_section.get("columns", {}).get(time_column, {})
        time_section = {
            **time_stats,
            "status": report["grouping"]["status"],
            "inputs": [time_column],
        }
    total_rows = profile_section.get("row_count")
    analyses = {
        "kmeans": (report["kmeans"], None, "silhouette"),
        "regression": (report["regression"], None, "r2"),
        "itemsets": (report["patterns"], "itemset_count", None),
        "rules": (report["patterns"], "rule_count", None),
        "time": (time_section, "unique_values", None),
    }
    return [
        (
            name,
            section["status"],
            ",".join(section.get("inputs", ())) or None,
            section.get("rows_used", total_rows) if section["status"] == OK else None,
            section.get(count_key),
            section.get(score_key),
        )
        for name, (section, count_key, score_key) in analyses.items()
    ]


def summary_table(spark: SparkSession, reports: dict[str, dict[str, Any]]) -> DataFrame:
    """Return one row per dataset and analysis, with its input columns and primary metric."""
    rows = (
        (name, *row)
        for name, report in reports.items()
        for row in _build_summary_rows(report)
    )
    return create_local_df(spark, rows, _SUMMARY_SCHEMA)


def _extract_model_metrics(report: dict[str, Any]) -> Iterator[figures.MetricRow]:
    kmeans = report["kmeans"]
    regression = report["regression"]
    for cluster_id, center in enumerate(kmeans.get("centers", ())):
        metrics = {
            f"center_{name}": value for name, value in zip(kmeans["inputs"], center)
        }
        metrics |= {
            "size": kmeans["sizes"][cluster_id],
            "num_samples": kmeans["rows_used"],
        }
        yield from figures.estimated_metrics(
            "kmeans",
            str(cluster_id),
            metrics | select_fields(kmeans, "wcss", "silhouette"),
        )
    if regression["status"] == OK:
        (target, feature), total_rows = regression["inputs"], report["profile"].get(
            "row_count"
        )
        metrics = {
            "usable_rows": regression["rows_used"],
            "dropped_rows": total_rows and total_rows - regression["rows_used"],
            f"mean_{target}": regression["target_mean"],
            f"mean_{feature}": regression["feature_mean"],
            f"stddev_{target}": regression["target_stddev"],
            **select_fields(regression, "training_samples", "test_samples"),
            **select_fields(
                regression, "plain_slope", "slope", "intercept", "rmse", "r2"
            ),
        }
        yield from figures.estimated_metrics("regression", target, metrics)


def _extract_exact_metrics(report: dict[str, Any]) -> Iterator[figures.MetricRow]:
    def get_patterns(kind: str) -> list[dict[str, Any]]:
        patterns = report["patterns"]
        return [
            *patterns.get(f"leading_{kind}", ()),
            *patterns.get(f"further_{kind}", ()),
        ]

    for name, stats in report["profile"].get("columns", {}).items():
        metrics = figures.get_moments(stats) or {"unique": stats["unique_values"]}
        yield from figures.exact_metrics(
            "profile", name, {"missing": stats["missing_count"]} | metrics
        )
    for itemset in get_patterns("itemsets"):
        yield from figures.exact_metrics(
            "itemsets", ";".join(itemset["items"]), select_fields(itemset, "frequency")
        )
    for rule in get_patterns("rules"):
        rule_key = f"{rule['antecedent']};{rule['consequent']}"
        yield from figures.exact_metrics(
            "rules", rule_key, select_fields(rule, *itemsets.RULE_MEASURES)
        )
    for group in report["grouping"].get("groups", ()) if report["time_column"] else ():
        (_, key), *metrics = group.items()
        yield from figures.exact_metrics(
            "time", "null" if key is None else str(key), dict(metrics)
        )


def build_metrics_table(spark: SparkSession, report: dict[str, Any]) -> DataFrame:
    """Flatten a report's analyses into one row per metric."""
    return figures.to_dataframe(
        spark, [*_extract_exact_metrics(report), *_extract_model_metrics(report)]
    )
