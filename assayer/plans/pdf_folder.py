"""Load a folder of PDF documents into a single table of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from assayer.sources import pdf_files, uploads
from assayer.storage.tables import Table


def load_pdf_folder(spark: SparkSession, folder: str, lines_table: Table) -> DataFrame:
    """Overwrite a table with the lines of all PDFs under ``folder``, and summarize each document.

    A document with no lines is stored as a single row with null ``text``. If it could not be
    opened, ``error`` holds the reason.
    """
    lines_table.replace(
        pdf_files.read_documents(
            uploads.read_uploads(spark, folder), ["path", "filename"]
        )
    )
    return summarize_documents(lines_table.read())


def summarize_documents(lines_df: DataFrame) -> DataFrame:
    """Return each document's ``status``, total and distinct line counts, and first line."""
    has_error = "max(error) IS NOT NULL"
    status_sql = f"CASE WHEN {has_error} THEN 'error' WHEN count(text) = 0 THEN 'no_text' ELSE 'ok' END"
    return lines_df.groupBy("path", "filename").agg(
        expr(status_sql).alias("status"),
        expr(f"if({has_error}, NULL, count(text)) AS line_count"),
        expr(f"if({has_error}, NULL, count(DISTINCT text)) AS unique_lines"),
        expr("max(if(line_number = 0, text, NULL)) AS first_line"),
        expr("max(error) AS error"),
    )
