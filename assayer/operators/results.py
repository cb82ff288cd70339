"""Queries over the nested results written by workers, using the latest save for each job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.operators.latest import latest_per_key

STATS_SECTION = "descriptive_stats"
ML_SECTION = "ml_results"

_STATS_ENTRIES_SQL = f"""
    transform({STATS_SECTION}, (entry, number) -> struct(
        '{STATS_SECTION}' AS section, number AS entry_no, entry.column_name AS subject,
        string(NULL) AS error,
        array(struct(entry.metric AS metric, entry.value AS value)) AS metrics))
"""
_ML_ENTRIES_SQL = f"""
    transform({ML_SECTION}, (entry, number) -> struct(
        '{ML_SECTION}' AS section, number AS entry_no, entry.algorithm AS subject,
        entry.error AS error, entry.metrics AS metrics))
"""


def latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest save for each job. Null fields are not filled from earlier saves."""
    return latest_per_key(saves, "job_id", ["saved_at", "save_id"])


def flatten(results: DataFrame) -> DataFrame:
    """Flatten results to one row per metric, selecting sections by ``job_type``.

    ``stats`` and ``ml`` each select one section; any other value selects both. An algorithm with
    no metrics still produces a row containing its error.
    """
    stats_sql = f"coalesce(if(job_type <=> 'ml', NULL, {_STATS_ENTRIES_SQL}), array())"
    ml_sql = f"coalesce(if(job_type <=> 'stats', NULL, {_ML_ENTRIES_SQL}), array())"
    return (
        results.selectExpr("job_id", f"inline(concat({stats_sql}, {ml_sql}))")
        .selectExpr("*", "posexplode_outer(metrics) AS (metric_no, figure)")
        .selectExpr(
            "job_id",
            "section",
            "entry_no",
            "coalesce(metric_no, 0) AS metric_no",
            "subject",
            "figure.metric",
            "figure.value",
            "error",
        )
    )


def lookup_results(requests: DataFrame, saves: DataFrame) -> DataFrame:
    """Return the requested metrics from each job's latest save."""
    latest_df = latest_saves(
        saves.select("job_id", "saved_at", "save_id", STATS_SECTION, ML_SECTION)
    )
    return flatten(requests.select("job_id", "job_type").join(latest_df, "job_id"))


def summarize_runs(requests: DataFrame, saves: DataFrame) -> DataFrame:
    """Return the status, data shape, timings and algorithms of each job with a request or save."""
    summaries_df = saves.selectExpr(
        "job_id",
        "saved_at",
        "save_id",
        "status",
        "data_shape.row_count",
        "data_shape.column_count",
        "processing_time",
        "concat_ws(',', algorithms_run) AS algorithms",
        "completion_time",
    )
    runs_df = requests.select("job_id").join(
        latest_saves(summaries_df), "job_id", "full"
    )
    status = F.expr("if(save_id IS NULL, 'not_found', status)")
    return runs_df.withColumn("status", status).drop("saved_at", "save_id")


def count_entries(results: DataFrame) -> DataFrame:
    """Add the entry count for each section and the number of failed algorithms."""
    array_exprs = {
        "stats_entries": STATS_SECTION,
        "ml_entries": ML_SECTION,
        "failed_algorithms": f"array_compact({ML_SECTION}.error)",
    }
    return results.withColumns(
        {
            name: F.expr(f"coalesce(array_size({expr}), 0)")
            for name, expr in array_exprs.items()
        }
    )
