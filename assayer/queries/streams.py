"""Streaming table queries, each backfilled by replaying a full source table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from assayer.execution import new_work_dir
from assayer.functions.numbers import all_finite
from assayer.operators.profile import MOMENTS
from assayer.operators.regression import fit_linear
from assayer.operators.timeseries import AGGREGATES
from assayer.queries.regression import linear_fit_sql
from assayer.queries.tables import (
    FEATURES,
    LABEL,
    MEASURES,
    YEARLY_LOADS,
    load,
    table_path,
)
from assayer.streaming import live_tables
from assayer.streaming.replay import replay

# These tables are expensive to parse, so even a small batch benefits from multiple tasks.
_TASKS_PER_BATCH = {"uploads": 4, "record_lines": 2}


def _replay_as_stream(
    spark: SparkSession, sf_dir: str, table_name: str
) -> tuple[DataFrame, str]:
    """Return a streaming DataFrame that replays a table, and a new work directory for it."""
    work_dir = new_work_dir(spark, f"live-{table_name}")
    num_tasks = _TASKS_PER_BATCH.get(table_name, 1)
    stream_df = replay(
        spark,
        table_path(sf_dir, table_name),
        f"{work_dir}/landing",
        tasks_per_batch=num_tasks,
    )
    return stream_df, work_dir


def stream_upload_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and store a stream of uploads, and return the outcome of each upload."""
    outcomes_df = live_tables.start_upload_ingestion(
        *_replay_as_stream(spark, sf_dir, "uploads")
    ).result()
    return outcomes_df.select("upload_id", "outcome", "size_bytes")


def stream_json_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily aggregates of ``value`` from a stream of JSON lines."""
    totals_df = live_tables.start_json_daily_totals(
        *_replay_as_stream(spark, sf_dir, "record_lines")
    ).result()
    return totals_df.selectExpr("day", "row_count AS record_count", *AGGREGATES)


DAILY_RECORDS_SQL = r"""
WITH records AS MATERIALIZED (
    SELECT line::JSON AS record FROM record_lines WHERE json_valid(line) AND line ~ '\s*\{.*'
)
SELECT day, count(*) AS record_count, sum(value) AS sum_value, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value, count(value) AS count_value
FROM (
    SELECT if((record ->> 'timestamp') ~ '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?',
              try_cast(record ->> 'timestamp' AS TIMESTAMP)::DATE, NULL) AS day,
           if(json_type(record, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(record ->> 'value' AS DOUBLE), NULL) AS value
    FROM records
) GROUP BY day
"""


def stream_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain missing-value counts and measure statistics for a stream of observations."""
    live_table = live_tables.start_column_profile(
        *_replay_as_stream(spark, sf_dir, "observations"), MEASURES
    )
    return live_table.result().select(
        "column_name", "row_count", "missing_count", "missing_percentage", *MOMENTS
    )


RUNNING_PROFILE_SQL = f"""
SELECT column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL OR isnan(number)) AS missing_count,
       round_even(missing_count * 10000 / row_count, 0) / 100 AS missing_percentage,
       min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean, stddev_samp(finite) AS stddev
FROM (
    SELECT *, if(column_name IN {MEASURES}, try_cast(cell AS DOUBLE), NULL) AS number,
           if(isfinite(number), number, NULL) AS finite
    FROM (SELECT COLUMNS(*)::VARCHAR FROM observations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
) GROUP BY column_name
"""


def stream_job_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest status and progress of each job from a stream of polls."""
    return live_tables.start_job_statuses(
        *_replay_as_stream(spark, sf_dir, "job_polls")
    ).result()


JOB_STATUSES_SQL = """
SELECT job_id, coalesce(status, 'unknown') AS status, coalesce(progress, 0) AS progress, polled_at
FROM job_polls
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY polled_at DESC, poll_id DESC) = 1
"""


def stream_result_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest results of each job from a stream of worker results."""
    results_df = live_tables.start_result_store(
        *_replay_as_stream(spark, sf_dir, "result_saves")
    ).result()
    count_columns = ("stats_entries", "ml_entries", "failed_algorithms")
    return results_df.select("job_id", "save_id", "saved_at", "status", *count_columns)


LATEST_RESULTS_SQL = """
SELECT job_id, save_id, saved_at, status,
       coalesce(len(descriptive_stats), 0)::INT AS stats_entries,
       coalesce(len(ml_results), 0)::INT AS ml_entries,
       coalesce(len(list_filter(ml_results, lambda entry: entry.error IS NOT NULL)), 0)::INT
           AS failed_algorithms
FROM result_saves
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY saved_at DESC, save_id DESC) = 1
"""


def stream_score_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a linear model on the first load, then score all observations as a stream."""
    stream_df, work_dir = _replay_as_stream(spark, sf_dir, "observations")
    is_first_load = expr(YEARLY_LOADS[0])
    model_path = f"{work_dir}/model.json"
    train_df = load(spark, sf_dir, "observations").filter(is_first_load)
    fit_linear(train_df, LABEL, FEATURES).save(spark, model_path)
    flagged_df = stream_df.withColumn(
        "trained_on", is_first_load & all_finite([LABEL, *FEATURES])
    )
    return live_tables.start_scoring(
        flagged_df, work_dir, model_path, ["row_id", "trained_on"]
    ).result()


PREDICTIONS_FROM_FIRST_LOAD_SQL = f"""
SELECT row_id, trained_on, prediction FROM ({linear_fit_sql(trained_on=YEARLY_LOADS[0])})
"""
