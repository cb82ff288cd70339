"""Analyze a dataset and upsert the results by run ID, so retries are idempotent."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from assayer.errors import InputError
from assayer.execution import run_concurrently, create_local_df
from assayer.operators.requests import ALGORITHM_NAMES, DEFAULT_MODE, MODES
from assayer.plans.algorithms import (
    Outcome,
    Settings,
    build_batch_report,
    run_algorithm,
)
from assayer.plans.statistics import DatasetStatistics, describe
from assayer.sources.datasets import Dataset, open_dataset
from assayer.storage.files import serialize_report
from assayer.storage.results import RESULT_SCHEMA, ResultStore


@dataclass(frozen=True)
class RunRequest:
    """A request to analyze a dataset. The mode and algorithms are validated on construction."""

    run_id: str
    mode: str = DEFAULT_MODE
    algorithms: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise InputError(f"Unknown mode {self.mode}; use one of {', '.join(MODES)}")
        if unknown := [name for name in self.algorithms if name not in ALGORITHM_NAMES]:
            raise InputError(f"Unknown algorithms: {', '.join(unknown)}")

    @property
    def runs_stats(self) -> bool:
        """Whether the mode includes descriptive statistics."""
        return self.mode != "ml"

    @property
    def algorithms_run(self) -> list[str]:
        """The algorithms to run; empty in ``stats`` mode."""
        return [] if self.mode == "stats" else list(self.algorithms)


def _build_result_row(
    run_id: str,
    dataset: Dataset,
    shape: tuple[int, int],
    elapsed_seconds: float,
    statistics: DatasetStatistics | None,
    algorithm_results: list[Outcome],
) -> tuple:
    """Build a run's result row, matching ``RESULT_SCHEMA``."""
    now = datetime.now(UTC).replace(tzinfo=None)
    report = dataset.report() | build_batch_report(algorithm_results)
    if statistics:
        report["descriptive_stats"] = statistics.report()
    return (
        run_id,
        time.time_ns(),
        now,
        "completed",
        shape,
        elapsed_seconds,
        [result.algorithm for result in algorithm_results],
        now,
        statistics.entries() if statistics else None,
        [
            (r.algorithm, r.execution_time, r.error, r.figures())
            for r in algorithm_results
        ],
        1,
        None,
        serialize_report(report),
    )


def analyze_runs(
    spark: SparkSession,
    runs: Sequence[RunRequest],
    path: str,
    store: ResultStore,
    settings: Settings = Settings(),
) -> None:
    """Execute multiple runs on one dataset, computing shared tasks only once.

    The results are committed together and overwrite any existing results with the same run IDs.
    """
    start_time = time.perf_counter()
    dataset = open_dataset(spark, path)
    df = dataset.frame
    requested_algorithms = (name for run in runs for name in run.algorithms_run)
    tasks = {
        name: partial(run_algorithm, name, df, settings)
        for name in requested_algorithms
    }
    if any(run.runs_stats for run in runs):
        tasks["statistics"] = partial(describe, df)
    results = run_concurrently(spark, tasks | {"row_count": df.count})
    shape = (results["row_count"], len(df.columns))
    elapsed_seconds = time.perf_counter() - start_time
    result_rows = (
        _build_result_row(
            run.run_id,
            dataset,
            shape,
            elapsed_seconds,
            results["statistics"] if run.runs_stats else None,
            [results[name] for name in run.algorithms_run],
        )
        for run in runs
    )
    store.upsert(create_local_df(spark, result_rows, RESULT_SCHEMA))


def analyze_dataset(
    spark: SparkSession,
    run_id: str,
    path: str,
    store: ResultStore,
    mode: str = DEFAULT_MODE,
    algorithms: Sequence[str] = (),
    settings: Settings = Settings(),
) -> None:
    """Run statistics, algorithms or both on a dataset, and store the results under ``run_id``."""
    analyze_runs(spark, [RunRequest(run_id, mode, algorithms)], path, store, settings)
