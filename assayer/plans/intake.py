"""Idempotent ingestion of uploads and requests. Reruns do not write duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from assayer.execution import materialize
from assayer.operators.requests import SUBMITTED, validate_requests
from assayer.operators.validation import ACCEPTED, Policy, screen, with_file_identifiers
from assayer.sources import any_format
from assayer.storage.tables import Table

_REJECTED = "rejected"


class UploadStore:
    """A table of accepted files with their metadata, and a table of rejected uploads.

    Both are written in a single pass and committed atomically, so they stay consistent. File
    contents are stored in a Parquet column because a directory of billions of small files could
    not be listed, and metadata queries do not read that column.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: Policy = Policy()
    ) -> None:
        self._tables = Table(spark, path, partition_by=["table"])
        self._policy = policy

    def take_in(self, uploads_df: DataFrame) -> None:
        """Validate and store the uploads that have not been ingested yet."""
        self.store(self.check(self._tables.unseen(uploads_df, ["upload_id"])))

    def check(self, uploads_df: DataFrame) -> DataFrame:
        """Validate a batch or streaming DataFrame of uploads and return the rows to ``store``."""
        is_accepted = col("outcome") == ACCEPTED
        return screen(with_file_identifiers(uploads_df), self._policy).withColumns(
            {
                "content": when(is_accepted, col("content")),
                "table": when(is_accepted, ACCEPTED).otherwise(_REJECTED),
            }
        )

    def store(self, validated_df: DataFrame, load_id: str | None = None) -> None:
        """Append validated uploads, unless a load with the same ID already exists."""
        self._tables.append(validated_df, load_id)

    def outcomes(self) -> DataFrame:
        """Return one row per upload, accepted or rejected, without the file content."""
        return self._tables.read().drop("table", "content")

    def files(self) -> DataFrame:
        """Return the raw bytes of each accepted file, with its file ID and sanitized filename."""
        return self._table(ACCEPTED).select(
            "upload_id", "file_id", "safe_name", "content"
        )

    def records(self) -> DataFrame:
        """Return metadata for each accepted file. ``location`` points to its Parquet data file."""
        location = expr(
            "concat(_metadata.file_path, '#', file_id, '_', safe_name) AS location"
        )
        return self._table(ACCEPTED).select(
            "upload_id",
            "file_id",
            "safe_name",
            "size_bytes",
            "format",
            "uploaded_at",
            "row_count",
            "column_count",
            "columns",
            "job_type",
            location,
        )

    def rejections(self) -> DataFrame:
        """Return rejected uploads with their ``outcome`` and, for invalid content, ``problem``."""
        return self._table(_REJECTED).select(
            "upload_id", "filename", "uploaded_at", "size_bytes", "outcome", "problem"
        )

    def _table(self, name: str) -> DataFrame:
        return self._tables.read().filter(col("table") == name)


def load_cells(uploads_df: DataFrame, cells_table: Table) -> None:
    """Append the typed cells of uploads that are not in the table yet."""
    new_uploads_df = cells_table.unseen(uploads_df, ["upload_id"])
    cells_table.append(
        any_format.explode_typed_cells(any_format.read_tables(new_uploads_df))
    )


def submit_requests(
    requests_df: DataFrame, uploads_df: DataFrame, runs_table: Table
) -> DataFrame:
    """Register each valid request as a run, and return validation results for all requests."""
    validated_df = materialize(validate_requests(requests_df, uploads_df))
    submitted_df = validated_df.filter(col("verdict") == SUBMITTED).selectExpr(
        "job_id",
        "upload_id",
        "submitted_at",
        "mode",
        "runs_stats",
        "algorithms",
        "verdict AS status",
        "0 AS progress",
    )
    runs_table.append(runs_table.unseen(submitted_df, ["job_id"]))
    return validated_df
