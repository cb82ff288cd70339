"""Queries over the service's operational tables: requests, runs and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr

from assayer.execution import new_work_dir
from assayer.operators import requests, results
from assayer.plans.intake import submit_requests
from assayer.queries.tables import load, load_all
from assayer.storage.exports import Export
from assayer.storage.results import ResultStore
from assayer.storage.tables import Table

_LATEST_SAVES_SQL = """
SELECT * FROM result_saves
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY saved_at DESC, save_id DESC) = 1
"""


def submit_requests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate all requests, register the valid ones as runs and return the validation results."""
    job_requests, uploads = load_all(spark, sf_dir, "job_requests", "uploads").values()
    validated_df = submit_requests(
        job_requests, uploads, Table(spark, new_work_dir(spark, "runs"))
    )
    return validated_df.drop("submitted_at").withColumn(
        "algorithms", array_join("algorithms", ",")
    )


REQUEST_VALIDATION_SQL = rf"""
SELECT job_id, upload_id, mode, verdict, verdict = 'submitted' AND mode != 'ml' AS runs_stats,
       if(verdict = 'submitted' AND mode != 'stats', coalesce(array_to_string(known, ','), ''), '')
           AS algorithms,
       (len(names) - len(known))::INT AS unknown_names
FROM (
    SELECT *, list_filter(
               list_transform(names, lambda n: regexp_replace(n, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
               lambda n: n IN {requests.ALGORITHM_NAMES}) AS known,
           CASE WHEN upload_id IS NULL THEN 'no_file_id'
                WHEN upload_id NOT IN (SELECT upload_id FROM uploads) THEN 'unknown_file'
                WHEN mode NOT IN ('stats', 'ml', 'both') THEN 'invalid_job_type'
                ELSE 'submitted' END AS verdict
    FROM (
        SELECT *, coalesce(job_type, 'both') AS mode, coalesce(ml_algorithms, []) AS names
        FROM job_requests
    )
)
"""


def run_statuses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current status and progress of each requested run."""
    return requests.get_run_statuses(
        *load_all(spark, sf_dir, "job_requests", "job_polls").values()
    )


RUN_STATUSES_SQL = """
SELECT job_id, upload_id, job_type, submitted_at,
       coalesce(status, if(poll_id IS NULL, 'submitted', 'unknown')) AS status,
       coalesce(progress, 0) AS progress
FROM job_requests LEFT JOIN (
    SELECT * FROM job_polls
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY polled_at DESC, poll_id DESC) = 1
) USING (job_id)
"""


def list_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first page of completed runs, with the total count."""
    job_requests, polls = load_all(spark, sf_dir, "job_requests", "job_polls").values()
    return requests.list_runs(job_requests, polls, status="completed")


COMPLETED_RUNS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY submitted_at, job_id) AS position, count(*) OVER () AS total
FROM ({RUN_STATUSES_SQL}) WHERE status = 'completed' QUALIFY position <= 50
"""


def store_results_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the saved results in two batches (before 2022, then 2022 onward) and read them back."""
    saves = load(spark, sf_dir, "result_saves")
    store = ResultStore(spark, new_work_dir(spark, "results"))
    is_before_cutoff = expr("saved_at < TIMESTAMP_NTZ '2022-01-01'")
    store.upsert(saves.filter(is_before_cutoff), "until-2021")
    store.upsert(saves.filter(~is_before_cutoff), "from-2022")
    return store.overview().select(
        "job_id", "save_id", "saved_at", "status", "stats_entries", "ml_entries"
    )


STORED_RESULTS_SQL = f"""
SELECT job_id, save_id, saved_at, status,
       coalesce(len(descriptive_stats), 0)::INT AS stats_entries,
       coalesce(len(ml_results), 0)::INT AS ml_entries
FROM ({_LATEST_SAVES_SQL})
"""


def results_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored metrics requested by each job, flattened into rows."""
    return results.lookup_results(
        *load_all(spark, sf_dir, "job_requests", "result_saves").values()
    )


REQUESTED_METRICS_SQL = f"""
WITH jobs AS (SELECT * FROM job_requests JOIN ({_LATEST_SAVES_SQL}) USING (job_id))
SELECT job_id, 'descriptive_stats' AS section, entry_no::INT AS entry_no, 0 AS metric_no,
       entry.column_name AS subject, entry.metric, entry.value, NULL::VARCHAR AS error
FROM (
    SELECT job_id, unnest(descriptive_stats) AS entry,
           generate_subscripts(descriptive_stats, 1) - 1 AS entry_no
    FROM jobs WHERE job_type IS DISTINCT FROM 'ml'
)
UNION ALL
SELECT job_id, 'ml_results', entry_no::INT, metric_no::INT, entry.algorithm,
       entry.metrics[metric_no + 1].metric, entry.metrics[metric_no + 1].value, entry.error
FROM (
    SELECT *, unnest(range(greatest(len(entry.metrics), 1))) AS metric_no
    FROM (
        SELECT job_id, unnest(ml_results) AS entry,
               generate_subscripts(ml_results, 1) - 1 AS entry_no
        FROM jobs WHERE job_type IS DISTINCT FROM 'stats'
    )
)
"""


def run_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's status, data shape, processing time, algorithms and completion time."""
    return results.summarize_runs(
        *load_all(spark, sf_dir, "job_requests", "result_saves").values()
    )


RUN_SUMMARIES_SQL = f"""
SELECT job_id, if(save_id IS NULL, 'not_found', status) AS status,
       data_shape.row_count, data_shape.column_count, processing_time,
       if(save_id IS NULL, NULL, coalesce(list_aggr(algorithms_run, 'string_agg', ','), ''))
           AS algorithms,
       completion_time
FROM job_requests FULL JOIN ({_LATEST_SAVES_SQL}) USING (job_id)
"""


def _export_and_read_back(
    spark: SparkSession, sf_dir: str, file_format: str
) -> DataFrame:
    export = Export(spark, new_work_dir(spark, "export"), file_format)
    export.write(results.latest_saves(load(spark, sf_dir, "result_saves")))
    return export.read()


def export_results_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each job's latest results as JSON and read the documents back."""
    return _export_and_read_back(spark, sf_dir, "json").selectExpr(
        "job_id",
        "save_id",
        "status",
        "data_shape.row_count",
        "processing_time",
        "completion_time",
        "array_size(descriptive_stats) AS stats_entries",
        "array_size(ml_results) AS ml_entries",
        "document",
    )


def export_results_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each job's latest results as CSV and read the records back."""
    return _export_and_read_back(spark, sf_dir, "csv")
