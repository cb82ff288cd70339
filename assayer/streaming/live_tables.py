"""Streaming queries whose output tables can be read between micro-batches.

Each query has its own base directory for its checkpoint and table, and resumes when restarted on
that directory. Spark retries an unfinished batch with the same batch id and the tables commit each
id only once, which gives exactly-once writes.

Running aggregates are stored in the table rather than in Spark's state store. No watermark is
needed, so late rows are never dropped, and executor state does not grow with the number of keys.

With a trigger ``interval`` such as ``"1 minute"``, a query runs until it is stopped. Without one,
it processes the available data and terminates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assayer.operators.regression import LinearModel
from assayer.operators.requests import polls_to_statuses, latest_polls
from assayer.operators.validation import Policy
from assayer.plans.incremental import DailyTotals, RunningProfile
from assayer.plans.intake import UploadStore
from assayer.sources.lines import parse_json
from assayer.storage.results import ResultStore
from assayer.storage.tables import UpsertTable


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads its table as of the last committed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def table_path(base_dir: str) -> str:
    """Return the output table path under a query's base directory."""
    return f"{base_dir}/table"


def _start_query(
    writer: DataStreamWriter, base_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{base_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def _start_foreach_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    base_dir: str,
    interval: str | None,
) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: batch_fn(batch_df, str(batch_id))
    )
    return _start_query(writer, base_dir, interval)


def start_upload_ingestion(
    uploads_df: DataFrame,
    base_dir: str,
    policy: Policy = Policy(),
    interval: str | None = None,
) -> LiveTable:
    """Validate incoming uploads, storing accepted files and recording rejections."""
    store = UploadStore(uploads_df.sparkSession, table_path(base_dir), policy)
    query = _start_foreach_batch(
        store.check(uploads_df), store.store, base_dir, interval
    )
    return LiveTable(query, store.outcomes)


def start_json_daily_totals(
    lines_df: DataFrame, base_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain daily aggregates of the ``value`` field from a stream of JSON lines."""
    totals = DailyTotals(lines_df.sparkSession, table_path(base_dir))
    records_df = parse_json(lines_df, "timestamp timestamp_ntz, value double").filter(
        "problem IS DISTINCT FROM 'corrupt'"
    )
    writer = records_df.select("timestamp", "value").writeStream.foreachBatch(
        totals.add
    )
    return LiveTable(_start_query(writer, base_dir, interval), totals.read)


def start_column_profile(
    df: DataFrame,
    base_dir: str,
    measure_cols: Sequence[str],
    interval: str | None = None,
) -> LiveTable:
    """Track missing values for all columns and summary statistics for ``measure_cols``."""
    profile = RunningProfile(df.sparkSession, table_path(base_dir), measure_cols)
    return LiveTable(
        _start_foreach_batch(df, profile.add, base_dir, interval), profile.read
    )


def start_job_statuses(
    polls_df: DataFrame, base_dir: str, interval: str | None = None
) -> LiveTable:
    """Track each job's current status and progress, handling late and duplicate polls."""
    polls_table = UpsertTable(polls_df.sparkSession, table_path(base_dir), latest_polls)

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        polls_table.upsert(latest_polls(batch_df), load_id)

    query = _start_foreach_batch(polls_df, upsert_batch, base_dir, interval)
    return LiveTable(query, lambda: polls_to_statuses(polls_table.read_merged()))


def start_result_store(
    results_df: DataFrame, base_dir: str, interval: str | None = None
) -> LiveTable:
    """Upsert each job's latest results as workers deliver them; ``read`` returns an overview."""
    store = ResultStore(results_df.sparkSession, table_path(base_dir))
    return LiveTable(
        _start_foreach_batch(results_df, store.upsert, base_dir, interval),
        store.overview,
    )


def start_scoring(
    df: DataFrame,
    base_dir: str,
    model_path: str,
    keep_cols: Sequence[str],
    interval: str | None = None,
) -> LiveTable:
    """Score a stream with a saved linear model, appending ``keep_cols`` and ``prediction``."""
    spark = df.sparkSession
    path = table_path(base_dir)
    scored_df = (
        LinearModel.load(spark, model_path).score(df).select(*keep_cols, "prediction")
    )
    query = _start_query(
        scored_df.writeStream.format("parquet").option("path", path), base_dir, interval
    )
    return LiveTable(query, lambda: spark.read.schema(scored_df.schema).parquet(path))
