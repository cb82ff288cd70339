"""The five algorithms that a request can name, alone or as a batch.

Each returns its result table or, if its input does not allow it, one error record with the
columns ``algorithm`` and ``error``.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from assayer.errors import InputError, error_message
from assayer.execution import run_concurrently, create_local_df, materialize
from assayer.functions.columns import quote
from assayer.operators import clustering, itemsets, regression, timeseries, trees
from assayer.operators.features import Holdout
from assayer.sources.datasets import open_dataset
from assayer.storage.files import require_path_absent, write_report

logger = logging.getLogger(__name__)

MAX_REPORTED_ITEMSETS = 50

_ERROR_RECORD_SCHEMA = "algorithm string, error string"
_SAMPLE_COUNTS_SCHEMA = "usable_rows bigint, dropped_rows bigint"


@dataclass(frozen=True)
class Settings:
    """Which columns the algorithms work on, and their parameters."""

    label: str = "label"
    features: tuple[str, ...] = ("feature1", "feature2")
    holdout: Holdout = Holdout()
    clusters: int = clustering.CLUSTERS
    time: str = "timestamp"
    value: str = "value"
    frequency: str = "daily"
    basket: str = "transactions"
    min_support: float = 0.3


Job = Callable[[DataFrame, Settings], DataFrame]


def _with_error_record(job: Job) -> Job:
    @wraps(job)
    def guarded(frame: DataFrame, settings: Settings = Settings()) -> DataFrame:
        try:
            return job(frame, settings)
        except InputError as error:
            return create_local_df(
                frame.sparkSession, [(job.__name__, str(error))], _ERROR_RECORD_SCHEMA
            )

    return guarded


def per_feature_schema(prefix: str, features: Iterable[str]) -> str:
    """The schema of one double column per feature."""
    return ", ".join(f"{quote(f'{prefix}_{name}')} double" for name in features)


@_with_error_record
def linear_regression(frame: DataFrame, settings: Settings) -> DataFrame:
    """One row with the coefficients of a least-squares fit and its error on held-out rows."""
    features = settings.features
    training, test = regression.measure(
        frame, settings.label, features, settings.holdout
    )
    model = regression.fit_from_moments(training, features)
    usable = training.count + test.count
    counts = (usable, frame.count() - usable, training.count, test.count)
    schema = (
        f"{_SAMPLE_COUNTS_SCHEMA}, training_samples bigint, test_samples bigint, "
        f"{per_feature_schema('coef', features)}, intercept double, rmse double, r2 double"
    )
    row = (*counts, *model.coefficients, model.intercept, *model.errors(test))
    return create_local_df(frame.sparkSession, [row], schema)


@_with_error_record
def decision_tree_regression(frame: DataFrame, settings: Settings) -> DataFrame:
    """One row with the size of a regression tree and its error on held-out rows."""
    figures = trees.fit_tree(
        frame, settings.label, settings.features, settings.holdout
    ).figures
    usable = figures.training_samples + figures.test_samples
    row = (usable, frame.count() - usable, *figures)
    return create_local_df(
        frame.sparkSession, [row], f"{_SAMPLE_COUNTS_SCHEMA}, {trees.TREE_FIGURES}"
    )


def build_cluster_table(
    spark: SparkSession, models: Sequence[clustering.KMeansModel]
) -> DataFrame:
    """One row per model and cluster, with the model's figures repeated in each."""
    rows = (
        (model.k, number, *cluster.center, cluster.size)
        + (model.num_samples, model.wcss, model.silhouette)
        for model in models
        for number, cluster in enumerate(model.clusters)
    )
    schema = (
        f"k int, cluster int, {per_feature_schema('center', models[0].space.features)}, size bigint, "
        "num_samples bigint, wcss double, silhouette double"
    )
    return create_local_df(spark, rows, schema)


@_with_error_record
def kmeans_clustering(frame: DataFrame, settings: Settings) -> DataFrame:
    """One row per cluster of the scaled features, with its center and size, and the silhouette."""
    model = clustering.fit_kmeans(frame, settings.features, settings.clusters)
    return build_cluster_table(frame.sparkSession, [model]).drop("k", "wcss")


@_with_error_record
def time_series_aggregation(frame: DataFrame, settings: Settings) -> DataFrame:
    """One row per period, in ascending order, with the aggregates of the value."""
    return timeseries.build_period_report(
        frame, settings.time, settings.value, settings.frequency
    )


@_with_error_record
def fpgrowth_mining(frame: DataFrame, settings: Settings) -> DataFrame:
    """The most frequent itemsets of the basket column, with the totals in every row."""
    baskets = itemsets.baskets_from_text(frame, settings.basket)
    frequent = materialize(itemsets.frequent_itemsets(baskets, settings.min_support))
    return itemsets.leading_itemsets(frequent, MAX_REPORTED_ITEMSETS).select(
        "items",
        "item_rank",
        "frequency",
        frequent.selectExpr("count(*)").scalar().alias("num_itemsets"),
        frequent["basket_count"].alias("num_transactions"),
    )


@dataclass
class Outcome:
    """What an algorithm of a batch reports: metrics and sample counts, or an error."""

    algorithm: str
    metrics: dict[str, Any] = field(default_factory=dict)
    samples: dict[str, int] = field(default_factory=dict)
    execution_time: float | None = None
    error: str | None = None

    def report(self) -> dict[str, Any]:
        """The algorithm's entry in a JSON report."""
        if self.error is not None:
            return {"algorithm": self.algorithm, "error": self.error}
        timed = {"metrics": self.metrics, "execution_time": self.execution_time}
        return {"algorithm": self.algorithm} | timed | self.samples

    def figures(self) -> list[tuple[str, float | None]]:
        """The metrics and sample counts that are single numbers."""
        return [
            (name, None if value is None else float(value))
            for name, value in (self.metrics | self.samples).items()
            if value is None or isinstance(value, (int, float))
        ]


_MetricsAndCounts = tuple[dict[str, Any], dict[str, int]]


def _describe_regression(
    rows: list[Row], frame: DataFrame, settings: Settings
) -> _MetricsAndCounts:
    metrics = rows[0].asDict()
    return metrics, {
        name: metrics.pop(name) for name in ("training_samples", "test_samples")
    }


def _describe_clusters(
    rows: list[Row], frame: DataFrame, settings: Settings
) -> _MetricsAndCounts:
    metrics = {
        "silhouette_score": rows[0].silhouette if rows else None,
        "num_clusters": len(rows),
        "cluster_distribution": {row.cluster: row.size for row in rows},
        "cluster_centers": [
            [row[f"center_{name}"] for name in settings.features] for row in rows
        ],
    }
    return metrics, {"num_samples": sum(row.size for row in rows)}


def _describe_periods(
    rows: list[Row], frame: DataFrame, settings: Settings
) -> _MetricsAndCounts:
    names = (*timeseries.FREQUENCIES[settings.frequency], *timeseries.AGGREGATES)
    periods = [{name: row[name] for name in names} for row in rows]
    metrics = {
        "frequency": settings.frequency,
        "num_periods": len(rows),
        "periods": periods,
    }
    return metrics, {"num_samples": frame.count()}


def _describe_itemsets(
    rows: list[Row], frame: DataFrame, settings: Settings
) -> _MetricsAndCounts:
    metrics = {
        "min_support": settings.min_support,
        "num_itemsets": rows[0].num_itemsets if rows else 0,
        "frequent_itemsets": [
            {"items": row.items.split(","), "frequency": row.frequency} for row in rows
        ],
    }
    return metrics, {
        "num_transactions": rows[0].num_transactions if rows else frame.count()
    }


_ALGORITHMS = {
    job.__name__: (job, describe)
    for job, describe in (
        (linear_regression, _describe_regression),
        (decision_tree_regression, _describe_regression),
        (kmeans_clustering, _describe_clusters),
        (fpgrowth_mining, _describe_itemsets),
        (time_series_aggregation, _describe_periods),
    )
}


def run_algorithm(
    name: str, frame: DataFrame, settings: Settings = Settings()
) -> Outcome:
    """Run one algorithm to the end. Any failure is returned as the outcome's ``error``."""
    if name not in _ALGORITHMS:
        return Outcome(
            name, error=f"Unknown algorithm; use one of {', '.join(_ALGORITHMS)}"
        )
    (job, describe), started = _ALGORITHMS[name], time.perf_counter()
    try:
        table = job(frame, settings)
        if "error" in table.columns:
            return Outcome(name, error=table.first().error)
        metrics, samples = describe(table.collect(), frame, settings)
    except Exception as error:
        logger.exception("%s failed", name)
        return Outcome(name, error=error_message(error))
    if not any(samples.values()):
        return Outcome(name, error="There are no usable rows")
    return Outcome(name, metrics, samples, time.perf_counter() - started)


def parse_algorithms(listed: str) -> list[str]:
    """The trimmed names in a comma-separated list."""
    return [name.strip() for name in listed.split(",") if name.strip()]


def run_algorithms(
    frame: DataFrame, names: Sequence[str], settings: Settings = Settings()
) -> list[Outcome]:
    """Run algorithms side by side, each only once, and give their outcomes in list order."""
    tasks = {name: partial(run_algorithm, name, frame, settings) for name in names}
    outcomes = run_concurrently(frame.sparkSession, tasks)
    return [outcomes[name] for name in names]


def build_batch_report(outcomes: Iterable[Outcome]) -> dict[str, Any]:
    """The JSON report of a batch."""
    return {"ml_results": [outcome.report() for outcome in outcomes]}


def run_batch(
    spark: SparkSession,
    path: str,
    algorithms: str,
    report_path: str | None = None,
    settings: Settings = Settings(),
) -> list[Outcome]:
    """Run a comma-separated list of algorithms on the dataset at a path, and write the report."""
    require_path_absent(spark, report_path)
    dataset = open_dataset(spark, path)
    outcomes = run_algorithms(dataset.frame, parse_algorithms(algorithms), settings)
    if report_path:
        write_report(
            spark, report_path, dataset.report() | build_batch_report(outcomes)
        )
    return outcomes


def build_summary_table(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    """One row per outcome, with its number of samples and its main figure."""
    rows = (
        (
            outcome.algorithm,
            position,
            "ok" if outcome.error is None else "error",
            sum(outcome.samples.values()) if outcome.samples else None,
            outcome.metrics.get("num_periods", outcome.metrics.get("num_itemsets")),
            outcome.metrics.get("r2", outcome.metrics.get("silhouette_score")),
        )
        for position, outcome in enumerate(outcomes, start=1)
    )
    schema = (
        "algorithm string, position int, status string, samples bigint, result_count bigint, "
        "score double"
    )
    return create_local_df(spark, rows, schema)
