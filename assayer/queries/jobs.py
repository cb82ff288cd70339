"""End-to-end jobs that read a dataset or all uploads and produce a report or stored results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from assayer.execution import run_concurrently, new_work_dir
from assayer.operators import results
from assayer.operators.requests import MODES
from assayer.plans import algorithms, auto_analysis, request_queue, runs, statistics
from assayer.plans.upload_analysis import analyze_uploads
from assayer.queries.tables import (
    OBSERVATION_SETTINGS,
    load,
    load_for_parsing,
    table_path,
)
from assayer.storage.results import ResultStore


def descriptive_stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of the device checks and write the JSON report."""
    report_path = f"{new_work_dir(spark, 'statistics')}/report.json"
    profile = statistics.run_statistics(
        spark, table_path(sf_dir, "device_checks"), report_path
    )
    return profile.to_frame(spark)


def ml_batch_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all five algorithms on the observations, write the report and return a summary."""
    outcomes = algorithms.run_batch(
        spark,
        table_path(sf_dir, "observations"),
        "linear_regression, decision_tree_regression, kmeans_clustering, "
        "time_series_aggregation, fpgrowth_mining",
        f"{new_work_dir(spark, 'algorithms')}/report.json",
        OBSERVATION_SETTINGS,
    )
    return algorithms.build_summary_table(spark, outcomes)


def auto_analyze_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run auto-analysis on a typed and an untyped dataset and write their reports."""
    report_dir = new_work_dir(spark, "auto-analysis")
    analyze = partial(auto_analysis.run_auto_analysis, spark)
    tasks = {
        name: partial(analyze, table_path(sf_dir, name), f"{report_dir}/{name}.json")
        for name in ("bank_contacts", "meter_readings")
    }
    return auto_analysis.summary_table(spark, run_concurrently(spark, tasks))


def analyze_dataset_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Analyze the observations once per mode and read the count metrics back from the store."""
    store = ResultStore(spark, new_work_dir(spark, "runs"))
    path = table_path(sf_dir, "observations")
    algorithm_names = ["time_series_aggregation", "fpgrowth_mining"]
    run_requests = [
        runs.RunRequest(run_id=mode, mode=mode, algorithms=algorithm_names)
        for mode in MODES
    ]
    runs.analyze_runs(spark, run_requests, path, store, OBSERVATION_SETTINGS)
    count_metrics = (
        "null_count",
        "unique_values",
        "num_periods",
        "num_transactions",
        "num_itemsets",
    )
    metrics_df = results.flatten(store.read().withColumn("job_type", lit("both")))
    return metrics_df.filter(col("metric").isin(*count_metrics)).selectExpr(
        "job_id AS run_id", "section", "subject", "metric", "bigint(value) AS value"
    )


def process_request_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process each request against its upload and summarize the stored results per job."""
    store = ResultStore(spark, new_work_dir(spark, "queue"))
    request_queue.process_queue(
        load(spark, sf_dir, "job_requests"),
        load_for_parsing(spark, sf_dir, "uploads"),
        store,
    )
    return store.overview().selectExpr(
        "job_id",
        "status",
        "attempts",
        "error",
        "data_shape.row_count",
        "data_shape.column_count",
        "concat_ws(',', algorithms_run) AS algorithms",
        "stats_entries",
        "ml_entries",
        "failed_algorithms",
    )


def auto_analyze_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run profiling, clustering, regression, pattern mining and grouping on each upload's columns."""
    return analyze_uploads(load_for_parsing(spark, sf_dir, "uploads"))
