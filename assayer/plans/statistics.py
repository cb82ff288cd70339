"""Descriptive statistics job: profile every column of a dataset and build a report."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from assayer.execution import run_concurrently, create_local_df, stage
from assayer.functions.columns import NUMERIC
from assayer.functions.numbers import percentage_of
from assayer.operators import profile
from assayer.operators.quantiles import QUARTILES, find_quartiles
from assayer.sources.datasets import open_dataset
from assayer.storage.files import require_path_absent, write_report

COUNT_METRICS = ("null_count", "non_null_count", "null_percentage", "unique_values")
NUMERIC_METRICS = (*profile.MOMENTS, *QUARTILES)

# Maximum rank error of an approximate quartile, as a fraction of the number of values.
QUARTILE_RANK_ERROR = 1e-4

_PROFILE_COLUMN_TYPES = {
    "column_name": "string",
    "position": "int",
    "data_type": "string",
    "row_count": "bigint",
    "null_count": "bigint",
    "non_null_count": "bigint",
    "null_percentage": "double",
    "unique_values": "bigint",
    **dict.fromkeys(NUMERIC_METRICS, "double"),
}


def select_fields(row: Row | dict[str, Any], *names: str) -> dict[str, Any]:
    """Return the named fields of a row as a dictionary."""
    return {name: row[name] for name in names}


@dataclass(frozen=True)
class DatasetStatistics:
    """A dataset profile: one row per column, plus the top values of categorical columns."""

    columns: list[Row]
    top_values: list[Row]
    reading: dict[str, Any] = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        """The number of rows in the dataset."""
        return self.columns[0].row_count

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the profile as a DataFrame with one row per column."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _PROFILE_COLUMN_TYPES.items()
        )
        return create_local_df(
            spark,
            (
                select_fields(row, *_PROFILE_COLUMN_TYPES).values()
                for row in self.columns
            ),
            schema,
        )

    def entries(self) -> list[tuple[str, str, float | None]]:
        """Return all metrics as ``(column_name, metric, value)`` tuples."""
        return [
            (
                row.column_name,
                metric,
                None if row[metric] is None else float(row[metric]),
            )
            for row in self.columns
            for metric in (
                COUNT_METRICS + NUMERIC_METRICS
                if row.role == NUMERIC
                else COUNT_METRICS
            )
        ]

    def report(self) -> dict[str, Any]:
        """Build a report with basic, numerical, categorical and missing-data sections."""
        columns = {row.column_name: row for row in self.columns}
        top_values = defaultdict(list)
        for row in sorted(self.top_values, key=lambda row: row.value_rank):
            top_values[row.column_name].append(select_fields(row, "value", "frequency"))
        total_cells = self.row_count * len(self.columns)
        null_cells = sum(row.null_count for row in self.columns)
        return {
            **self.reading,
            "basic_stats": {
                "rows": self.row_count,
                "columns": len(self.columns),
                "column_names": [row.column_name for row in self.columns],
                "data_types": {name: row.data_type for name, row in columns.items()},
            },
            "numerical_stats": {
                name: select_fields(row, *NUMERIC_METRICS)
                for name, row in columns.items()
                if row.role == NUMERIC
            },
            "categorical_stats": {
                name: select_fields(row, *COUNT_METRICS)
                | ({"top_values": top_values[name]} if top_values[name] else {})
                for name, row in columns.items()
            },
            "missing_data_analysis": {
                "total_cells": total_cells,
                "null_cells": null_cells,
                "overall_missing_percentage": percentage_of(null_cells, total_cells),
                "columns": {
                    name: select_fields(row, "null_count", "null_percentage")
                    for name, row in columns.items()
                },
            },
        }


def describe(
    frame: DataFrame, rank_error: float = QUARTILE_RANK_ERROR
) -> DatasetStatistics:
    """Profile a DataFrame with one full scan and a second scan of its categorical columns."""
    value_counts_df = stage(profile.count_values(frame))
    weighted_values_df = value_counts_df.filter("number IS NOT NULL").selectExpr(
        "column_id", "number value", "rows weight"
    )

    def collect_summary() -> tuple[list[Row], list[Row]]:
        summary_df = profile.summarize_counts(value_counts_df, {"": frame}).drop(
            "dataset"
        )
        rows = sorted(summary_df.collect(), key=lambda row: row.position)
        max_distinct = profile.MAX_DISTINCT_FOR_TOP_VALUES
        categorical_indexes = [
            index for index, row in enumerate(rows) if row.unique_values <= max_distinct
        ]
        return rows, profile.top_values(frame, among=categorical_indexes).collect()

    tasks = {
        "summary": collect_summary,
        "quartiles": lambda: find_quartiles(
            weighted_values_df, len(frame.columns), rank_error
        ),
    }
    (rows, top_values), quartiles = run_concurrently(frame.sparkSession, tasks).values()
    columns = [
        Row(**row.asDict(), **col_quartiles._asdict())
        for row, col_quartiles in zip(rows, quartiles)
    ]
    return DatasetStatistics(columns, top_values)


def run_statistics(
    spark: SparkSession, path: str, report_path: str | None = None
) -> DatasetStatistics:
    """Profile the dataset at ``path``, and write a JSON report if ``report_path`` is set."""
    require_path_absent(spark, report_path)
    dataset = open_dataset(spark, path)
    statistics = replace(describe(dataset.frame), reading=dataset.report())
    if report_path:
        write_report(spark, report_path, statistics.report())
    return statistics
