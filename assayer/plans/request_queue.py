"""Process all pending requests: read their uploads, analyze them and store the results.

The result store is the queue's only state. A request is pending until it has a result there, so
an interrupted run can be resumed by rerunning it. Each upload is analyzed once, no matter how
many requests reference it.

Failures are retried immediately, up to three times by default. This applies both to failed batches
(e.g. during a storage outage) and to unreadable uploads, where only the failed upload is reread.
Jobs in a batch run together, so their stored timings are batch-level, as noted in each report.
"""

from __future__ import annotations

import logging
import math
import time
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, transform

from assayer.errors import InputError
from assayer.execution import materialize, stage, union_all
from assayer.operators.lookup import Lookup
from assayer.operators.requests import ALGORITHM_NAMES, SUBMITTED, validate_requests
from assayer.plans.algorithms import Settings
from assayer.plans.upload_algorithms import analyze_tables
from assayer.sources.any_format import read_tables
from assayer.storage.results import ResultStore

logger = logging.getLogger(__name__)

MAX_RETRIES = 3

COMPLETED = "completed"
FAILED = "failed"
REJECTED = "rejected"

# Large queues are processed in separately committed batches to limit the work lost on interruption.
# Each batch's work list (12 bytes per upload) is broadcast.
UPLOADS_PER_BATCH = 1_000_000

_REQUESTED_TASK_COLUMNS = ("wants_stats", "wanted")


def _get_pending_requests(
    validated_df: DataFrame, store: ResultStore, max_retries: int
) -> DataFrame:
    """Return the requests that still need processing, with their current attempt number."""
    if not store.exists():
        return validated_df.withColumn("attempts", lit(1))
    with_status_df = validated_df.join(
        store.overview().select("job_id", "status", "attempts"), "job_id", "left"
    )
    is_pending = (
        f"status IS NULL OR (status = '{FAILED}' AND coalesce(attempts, 1) <= {max_retries}) "
        f"OR (status = '{REJECTED}' AND verdict = '{SUBMITTED}')"
    )
    attempt = expr(f"if(status <=> '{FAILED}', coalesce(attempts, 1) + 1, 1)")
    return (
        with_status_df.filter(is_pending).withColumn("attempts", attempt).drop("status")
    )


def _build_batch_filters(pending_df: DataFrame, uploads_per_batch: int) -> list[Column]:
    """Build upload ID range filters covering all requests. Range predicates allow data skipping.

    Each range contains at most 1.5 times ``uploads_per_batch`` requested uploads.
    """
    upload_ids_df = pending_df.select("upload_id").distinct()
    num_batches = math.ceil(upload_ids_df.count() / uploads_per_batch)
    if num_batches <= 1:
        return [lit(True)] * num_batches
    splits = upload_ids_df.approxQuantile(
        "upload_id",
        [i / num_batches for i in range(1, num_batches)],
        0.25 / num_batches,
    )
    bounds = [-(2**63), *sorted({min(int(split), 2**63 - 1) for split in splits})]
    predicates = [
        f"upload_id >= {low} AND upload_id < {high}" for low, high in pairwise(bounds)
    ]
    return list(
        map(expr, [*predicates, f"upload_id >= {bounds[-1]} OR upload_id IS NULL"])
    )


def _to_result_records(results_df: DataFrame) -> DataFrame:
    """Select each request's requested outputs from the full results for its upload."""

    def get_algorithm_result(name: Column) -> Column:
        return col("outcomes")[name].dropFields("details")

    # The details are already serialized as JSON, so build the report by string concatenation.
    json_field_sql = """concat('"', name, '":', outcomes[name].details)"""
    details_sql = f"transform(array_distinct(algorithms), name -> {json_field_sql})"
    metadata_sql = """'"times_cover":"batch"', '"bad_lines":' || bad_lines"""
    return results_df.withColumns(
        {
            "is_read": isnotnull("data_shape"),
            "entries": transform("algorithms", get_algorithm_result),
        }
    ).selectExpr(
        "job_id",
        "attempts",
        f"if(is_read, '{COMPLETED}', '{FAILED}') AS status",
        "if(is_read, NULL, coalesce(error, 'No file was provided')) AS error",
        "data_shape",
        "if(is_read, algorithms, NULL) AS algorithms_run",
        "if(runs_stats, descriptive_stats, NULL) AS descriptive_stats",
        "if(is_read, entries, NULL) AS ml_results",
        f"if(is_read, '{{' || concat_ws(',', {metadata_sql}, {details_sql}) || '}}', NULL) AS report",
    )


def build_work_list(submitted_df: DataFrame) -> DataFrame:
    """Build a ``tasks`` bitmask per upload, flagging the requested statistics and algorithms."""
    bit_sql = f"shiftleft(1, int(array_position(array{ALGORITHM_NAMES}, name)))"
    bitmask_sql = (
        f"aggregate(algorithms, int(runs_stats), (bits, name) -> bits | {bit_sql})"
    )
    return submitted_df.groupBy("upload_id").agg(
        expr(f"bit_or({bitmask_sql}) AS tasks")
    )


def read_requested_tables(uploads_df: DataFrame, work_list_df: DataFrame) -> DataFrame:
    """Parse the uploads in a batch's work list into tables, without shuffling file contents."""
    requested_df = uploads_df.join(broadcast(work_list_df), "upload_id").selectExpr(
        "*",
        "getbit(tasks, 0) = 1 AS wants_stats",
        f"filter(array{ALGORITHM_NAMES}, (name, index) -> getbit(tasks, index + 1) = 1) AS wanted",
    )
    return read_tables(requested_df, keep=_REQUESTED_TASK_COLUMNS)


def _read_with_retries(
    uploads_df: DataFrame, work_list_df: DataFrame, max_retries: int
) -> DataFrame:
    """Read and stage the requested tables, retrying failures and recording ``retries_used``."""
    previous_dfs = []
    while True:
        tables_df = stage(read_requested_tables(uploads_df, work_list_df)).withColumn(
            "retries_used", lit(len(previous_dfs))
        )
        readable_df = tables_df.filter("error IS NULL")
        work_list_df = work_list_df.join(readable_df, "upload_id", "left_anti")
        if len(previous_dfs) == max_retries or work_list_df.isEmpty():
            return union_all([*previous_dfs, tables_df])
        previous_dfs.append(readable_df)


def _process_batch(
    requests_df: DataFrame, uploads_df: DataFrame, settings: Settings, max_retries: int
) -> DataFrame:
    """Process a batch and return one result record per request."""
    start_time = time.perf_counter()
    submitted_df = requests_df.filter(col("verdict") == SUBMITTED)
    work_list_df = materialize(build_work_list(submitted_df))
    tables_df = _read_with_retries(uploads_df, work_list_df, max_retries)
    analyzed_df = (
        work_list_df.select("upload_id")
        .join(tables_df.select("upload_id", "retries_used"), "upload_id", "left")
        .join(analyze_tables(tables_df, settings), "upload_id", "left")
    )
    results_df = Lookup(analyzed_df, ["upload_id"]).attach(
        submitted_df, *analyzed_df.columns[1:]
    )
    results_df = results_df.withColumn(
        "attempts", expr(f"attempts + coalesce(retries_used, {max_retries})")
    )
    rejected_df = requests_df.filter(col("verdict") != SUBMITTED).selectExpr(
        "job_id", "0 AS attempts", f"'{REJECTED}' AS status", "verdict AS error"
    )
    now = expr("convert_timezone('UTC', localtimestamp())")
    return union_all([_to_result_records(results_df), rejected_df]).withColumns(
        {
            "save_id": lit(time.time_ns()),
            "saved_at": now,
            "completion_time": now,
            "processing_time": lit(time.perf_counter() - start_time),
        }
    )


def process_queue(
    requests_df: DataFrame,
    uploads_df: DataFrame,
    store: ResultStore,
    settings: Settings = Settings(),
    max_retries: int = MAX_RETRIES,
    uploads_per_batch: int = UPLOADS_PER_BATCH,
) -> None:
    """Process pending requests, marking each ``completed``, ``failed`` or ``rejected`` (invalid).

    If a batch exhausts its retries, the remaining batches still run before its error is raised.
    """
    pending_df = materialize(
        _get_pending_requests(
            validate_requests(requests_df, uploads_df), store, max_retries
        )
    )
    batch_errors = []
    for batch_filter in _build_batch_filters(pending_df, uploads_per_batch):
        for retries_left in range(max_retries, -1, -1):
            try:
                store.upsert(
                    _process_batch(
                        pending_df.filter(batch_filter),
                        uploads_df.filter(batch_filter),
                        settings,
                        max_retries,
                    )
                )
                break
            except InputError:
                raise
            except Exception as error:
                logger.exception(
                    "A batch of requests failed; %d retries left", retries_left
                )
                if retries_left == 0:
                    batch_errors.append(error)
    if batch_errors:
        raise batch_errors[0]
    if not store.exists():
        # Create the table even when the queue is empty, so downstream reads succeed.
        store.upsert(pending_df.select("job_id"))
