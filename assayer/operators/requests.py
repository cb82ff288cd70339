"""Analysis request validation and run status tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    transform,
    when,
)

from assayer.errors import InputError
from assayer.execution import evaluate_once, materialize
from assayer.functions.text import strip
from assayer.operators.grouping import top_n_with_rank
from assayer.operators.latest import latest_per_key
from assayer.operators.lookup import Lookup

MODES = ("stats", "ml", "both")
DEFAULT_MODE = "both"

ALGORITHM_NAMES = (
    "linear_regression",
    "decision_tree_regression",
    "kmeans_clustering",
    "fpgrowth_mining",
    "time_series_aggregation",
)

SUBMITTED = "submitted"


def requested_mode() -> Column:
    """Return ``job_type``, falling back to the default mode when it is null."""
    return coalesce("job_type", lit(DEFAULT_MODE))


def validate_requests(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Validate each request and return its ``mode``, ``verdict`` and analyses to run if valid.

    ``algorithms`` lists the supported names in request order; ``unknown_names`` counts the rest.
    """
    upload_lookup = Lookup(
        uploads.selectExpr("upload_id", "true AS is_known"), ["upload_id"]
    )
    mode = col("mode")
    requested_names = coalesce("ml_algorithms", array())
    enriched_df = evaluate_once(
        upload_lookup.attach(requests, "is_known", how="left"),
        mode=requested_mode(),
        known=F.filter(
            transform(requested_names, strip), lambda name: name.isin(*ALGORITHM_NAMES)
        ),
    )
    verdict = (
        when(isnull("upload_id"), "no_file_id")
        .when(isnull("is_known"), "unknown_file")
        .when(~mode.isin(*MODES), "invalid_job_type")
        .otherwise(SUBMITTED)
    )
    is_submitted = verdict == SUBMITTED
    algorithms = when(is_submitted & (mode != "stats"), col("known")).otherwise(array())
    return enriched_df.select(
        "job_id",
        "upload_id",
        "submitted_at",
        "mode",
        verdict.alias("verdict"),
        (is_submitted & (mode != "ml")).alias("runs_stats"),
        algorithms.alias("algorithms"),
        (array_size(requested_names) - array_size("known")).alias("unknown_names"),
    )


def latest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each job, regardless of out-of-order or duplicate polls."""
    return latest_per_key(polls, "job_id", ["polled_at", "poll_id"])


def polls_to_statuses(latest_polls_df: DataFrame) -> DataFrame:
    """Return each job's status and progress, defaulting nulls to ``unknown`` and 0."""
    return latest_polls_df.selectExpr(
        "job_id",
        "coalesce(status, 'unknown') AS status",
        "coalesce(progress, 0) AS progress",
        "polled_at",
    )


def get_run_statuses(requests: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each request with its current status, or ``submitted`` if it was never polled."""
    runs_df = requests.select("job_id", "upload_id", "job_type", "submitted_at")
    statuses_df = polls_to_statuses(latest_polls(polls)).drop("polled_at")
    return runs_df.join(statuses_df, "job_id", "left").fillna(
        {"status": SUBMITTED, "progress": 0}
    )


def list_runs(
    requests: DataFrame,
    polls: DataFrame,
    status: str | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """Return one page of runs in submission order, with the ``total`` count before pagination."""
    if limit < 0 or offset < 0:
        raise InputError("limit and offset must not be negative")
    runs_df = get_run_statuses(requests, polls)
    filtered_df = materialize(
        runs_df if status is None else runs_df.filter(col("status") == status)
    )
    page_df = top_n_with_rank(
        filtered_df, ["submitted_at", "job_id"], limit, "position", offset
    )
    return page_df.select(
        "job_id",
        col("position").cast("bigint"),
        *filtered_df.columns[1:],
        filtered_df.selectExpr("count(*)").scalar().alias("total"),
    )
