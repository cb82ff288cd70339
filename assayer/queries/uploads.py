"""Queries that validate and read files uploaded by clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from assayer.execution import new_work_dir
from assayer.operators import inference, validation
from assayer.operators.quantiles import QUARTILES
from assayer.plans import intake
from assayer.queries.tables import ANALYSIS_SCHEMA, load, load_for_parsing
from assayer.sources import (
    any_format,
    delimited_files,
    json_files,
    parquet_files,
    pdf_files,
    text_files,
    xlsx_files,
)
from assayer.storage.tables import Table


def _load_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_for_parsing(spark, sf_dir, "uploads")


def file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each file's sanitized name, ID, format and size, and whether the service allows it."""
    return validation.build_manifest(load(spark, sf_dir, "uploads"))


def upload_validation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate that each upload is readable, and report its row count, columns and types."""
    return validation.validate(_load_uploads(spark, sf_dir))


def upload_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the column names and types of each valid CSV, JSON, XLSX and Parquet upload."""
    return validation.column_types(_load_uploads(spark, sf_dir))


def upload_intake_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest accepted uploads and their records, and return the outcome of every upload."""
    store = intake.UploadStore(spark, new_work_dir(spark, "intake"))
    store.take_in(_load_uploads(spark, sf_dir))
    is_accepted = col("outcome") == validation.ACCEPTED
    metadata_columns = ("format", "job_type", "size_bytes", "row_count")
    return store.outcomes().select(
        "upload_id",
        "outcome",
        *(when(is_accepted, col(name)).alias(name) for name in metadata_columns),
    )


def choose_file_readers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Choose a reader for each upload based on its extension and content."""
    return any_format.choose_readers(_load_uploads(spark, sf_dir))


def detect_delimiters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each CSV or text upload as semicolon-, comma- or tab-delimited, or plain text."""
    return delimited_files.detect_delimiters(_load_uploads(spark, sf_dir))


def read_csv_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the cells of all CSV uploads as strings, using a comma delimiter."""
    return delimited_files.read_cells(_load_uploads(spark, sf_dir), delimiter=",")


def infer_csv_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the schema of each CSV upload from all of its records."""
    return delimited_files.infer_schemas(_load_uploads(spark, sf_dir))


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select item name, unit price and count from each CSV upload that has all three columns."""
    column_mapping = {
        "item name": "item_name",
        "unit.price": "unit_price",
        "count": "item_count",
    }
    return delimited_files.project_columns(_load_uploads(spark, sf_dir), column_mapping)


def profile_uploaded_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the columns of each CSV upload using that file's inferred schema."""
    tables_df = delimited_files.read_tables(_load_uploads(spark, sf_dir))
    return inference.profile_files(tables_df).drop("data_type", *QUARTILES)


def read_json_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the fields of uploads that consist of a single JSON document."""
    return json_files.read_documents(_load_uploads(spark, sf_dir))


def read_json_lines_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the fields of JSON Lines uploads, retaining and flagging malformed lines."""
    return any_format.read_json_lines(_load_uploads(spark, sf_dir))


def read_fallback_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read unparseable ``.json`` uploads as lines of plain text."""
    return any_format.read_fallback_lines(_load_uploads(spark, sf_dir))


def read_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the lines of text uploads and files of unknown format."""
    return text_files.read_lines(load(spark, sf_dir, "uploads"))


def read_parquet_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all Parquet uploads and conform their rows to ``ANALYSIS_SCHEMA``."""
    return parquet_files.read_rows(_load_uploads(spark, sf_dir), ANALYSIS_SCHEMA)


def read_pdf_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract numbered, non-blank lines from all pages of each PDF upload."""
    return pdf_files.read_lines(_load_uploads(spark, sf_dir))


def read_xlsx_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the cells of each uploaded workbook's first sheet, with their column names."""
    return xlsx_files.read_cells(_load_uploads(spark, sf_dir))


def read_any_upload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load uploads of any format into a single stored table of typed cells and return it."""
    cells_table = Table(spark, new_work_dir(spark, "cells"))
    intake.load_cells(_load_uploads(spark, sf_dir), cells_table)
    return cells_table.read()
