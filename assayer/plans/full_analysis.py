"""Run descriptive statistics and ML algorithms on a dataset, loading it once for one report."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import run_concurrently
from assayer.plans import figures
from assayer.plans.algorithms import (
    Settings,
    build_batch_report,
    parse_algorithms,
    run_algorithms,
)
from assayer.plans.statistics import describe
from assayer.sources.datasets import open_dataset
from assayer.storage.files import require_path_absent, write_report

_SAMPLE_COUNT_KEYS = (
    "training_samples",
    "test_samples",
    "num_samples",
    "num_transactions",
)
_RESULT_COUNT_KEYS = {
    "time_series_aggregation": "num_periods",
    "fpgrowth_mining": "num_itemsets",
}


def run_full_analysis(
    spark: SparkSession,
    path: str,
    algorithms: str,
    report_path: str | None = None,
    settings: Settings = Settings(),
) -> dict[str, Any]:
    """Profile the dataset at ``path`` and run a comma-separated list of algorithms on it."""
    require_path_absent(spark, report_path)
    dataset = open_dataset(spark, path)
    tasks = {
        "statistics": partial(describe, dataset.frame),
        "outcomes": partial(
            run_algorithms, dataset.frame, parse_algorithms(algorithms), settings
        ),
    }
    statistics, algorithm_results = run_concurrently(spark, tasks).values()
    report = (
        dataset.report()
        | {"descriptive_stats": statistics.report()}
        | build_batch_report(algorithm_results)
    )
    if report_path:
        write_report(spark, report_path, report)
    return report


def build_metrics_table(spark: SparkSession, report: dict[str, Any]) -> DataFrame:
    """Return a report's key metrics as a DataFrame with one row per metric."""
    return figures.to_dataframe(spark, _extract_metrics(report))


def _extract_metrics(report: dict[str, Any]) -> Iterator[figures.MetricRow]:
    statistics = report["descriptive_stats"]
    basic_stats = statistics["basic_stats"]
    counts = {"row_count": basic_stats["rows"], "column_count": basic_stats["columns"]}
    yield from figures.exact_metrics(
        "dataset", "all", counts | {"bad_lines": report.get("bad_lines", 0)}
    )
    for name, null_stats in statistics["missing_data_analysis"]["columns"].items():
        moments = figures.get_moments(statistics["numerical_stats"].get(name, {}))
        yield from figures.exact_metrics(
            "descriptive_stats",
            name,
            {"null_count": null_stats["null_count"]} | moments,
        )
    for result in report["ml_results"]:
        name = result["algorithm"]
        metrics = result.get("metrics", {})
        sample_count = (
            None
            if "error" in result
            else sum(result.get(key, 0) for key in _SAMPLE_COUNT_KEYS)
        )
        yield from figures.exact_metrics("ml_results", name, {"samples": sample_count})
        if name in _RESULT_COUNT_KEYS:
            yield from figures.exact_metrics(
                "ml_results",
                name,
                {"result_count": metrics.get(_RESULT_COUNT_KEYS[name])},
            )
        else:
            score = metrics.get("r2", metrics.get("silhouette_score"))
            yield from figures.estimated_metrics("ml_results", name, {"score": score})
