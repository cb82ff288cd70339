"""Report metrics in long format, with separate columns for exact values and estimates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import create_local_df
from assayer.operators.profile import MOMENTS

MetricRow = tuple[str, str, str, float | None, float | None]


def exact_metrics(
    section: str, subject: str, metrics: Mapping[str, Any]
) -> Iterator[MetricRow]:
    """Yield rows for metrics that depend only on the data."""
    for metric, value in metrics.items():
        yield section, subject, metric, None if value is None else float(value), None


def estimated_metrics(
    section: str, subject: str, metrics: Mapping[str, Any]
) -> Iterator[MetricRow]:
    """Yield rows for metrics that also depend on a random split or initialization."""
    for *key, value, _ in exact_metrics(section, subject, metrics):
        yield *key, None, value


def get_moments(column_stats: Mapping[str, Any]) -> dict[str, Any]:
    """Return ``min``, ``max``, ``mean`` and ``stddev`` from a column profile, where present."""
    return {
        name.removesuffix("_value"): column_stats[name]
        for name in MOMENTS
        if name in column_stats
    }


def to_dataframe(spark: SparkSession, metric_rows: Iterable[MetricRow]) -> DataFrame:
    """Create a DataFrame with one row per section, subject and metric."""
    schema = "section string, subject string, metric string, exact_value double, estimate double"
    return create_local_df(spark, metric_rows, schema)
