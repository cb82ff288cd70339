"""Readers for delimited text uploads, where each file has its own delimiter and schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from assayer.execution import evaluate_once
from assayer.functions import delimited
from assayer.functions.columns import let
from assayer.functions.text import decode_text, empty_to_null, strip_byte_order_mark
from assayer.functions.values import infer_common_type, compatible_type_bits
from assayer.sources.uploads import filter_by_format


def split_rows(records: Column, delimiter: Column) -> Column:
    """Split each record into an array of fields, converting empty fields to null."""
    return transform(
        records,
        lambda record: transform(
            delimited.split_fields(record, delimiter), empty_to_null
        ),
    )


def parse_rows(text: Column) -> Column:
    """Parse text into rows, including the header, using the delimiter detected from the header."""

    def parse_text(bound_text: Column) -> Column:
        return let(
            delimited.detect_delimiter(bound_text),
            lambda delimiter: split_rows(
                delimited.split_records(bound_text, delimiter), delimiter
            ),
        )

    return let(strip_byte_order_mark(text), parse_text)


def is_tabular(rows: Column) -> Column:
    """Return whether parsed rows look like tabular data rather than free text."""
    column_count = array_size(get(rows, 0))
    valid_count = array_size(
        F.filter(rows, lambda row: array_size(row) == column_count)
    )
    return delimited.looks_tabular(column_count, valid_count, array_size(rows))


def to_file_table(rows: Column) -> Column:
    """Convert parsed rows to a ``FILE_TABLE_SCHEMA`` struct, inferring types from all values."""
    header = coalesce(get(rows, 0), array())
    data_rows = F.slice(rows, 2, array_size(rows))
    column_types = transform(
        header,
        lambda _, index: infer_common_type(
            data_rows, lambda row: compatible_type_bits(get(row, index))
        ),
    )
    return struct(
        transform(header, lambda name: coalesce(name, lit(""))).alias("column_names"),
        column_types.alias("column_types"),
        array_size(data_rows).cast("bigint").alias("row_count"),
        data_rows.alias("rows"),
    )


def read_tables(uploads: DataFrame) -> DataFrame:
    """Parse each CSV upload into ``upload_id`` and the ``FILE_TABLE_SCHEMA`` fields."""
    files_df = filter_by_format(uploads, "csv")
    parsed_df = evaluate_once(files_df, parsed=parse_rows(decode_text(col("content"))))
    return evaluate_once(parsed_df, table=to_file_table(col("parsed"))).select(
        "upload_id", "table.*"
    )


def infer_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the schema of each CSV upload, returning one row per column."""
    columns = transform(
        "column_types",
        lambda data_type, index: struct(
            (index + 1).alias("position"),
            get("column_names", index).alias("column_name"),
            data_type.alias("data_type"),
        ),
    )
    return read_tables(uploads).select("upload_id", inline(columns))


def _with_records(files_df: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Add ``delimiter``, the raw ``records`` with quotes intact, and the parsed ``header``."""
    text = col("text")
    files_df = evaluate_once(
        files_df, text=strip_byte_order_mark(decode_text(col("content")))
    )
    delimiter_expr = lit(delimiter) if delimiter else delimited.detect_delimiter(text)
    files_df = evaluate_once(files_df, delimiter=delimiter_expr)
    files_df = evaluate_once(
        files_df, records=delimited.split_records(text, col("delimiter"))
    )
    header = delimited.split_fields(get("records", 0), col("delimiter"))
    return evaluate_once(files_df, header=header)


def _explode_records(files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode files into one row per non-header record, with ``record_no`` and ``fields``."""
    data_records = F.slice("records", 2, array_size("records"))
    records_df = files_df.select(
        *passthrough_columns,
        "delimiter",
        posexplode(data_records).alias("record_no", "record"),
    )
    fields = delimited.split_fields(col("record"), col("delimiter"))
    return evaluate_once(records_df, fields=fields).select(
        *passthrough_columns, col("record_no").cast("bigint"), "fields"
    )


def detect_delimiters(uploads: DataFrame) -> DataFrame:
    """Detect the delimiter and shape of each CSV or text upload; report ``none`` if not tabular."""
    field_counts = transform(
        "records", lambda record: delimited.count_fields(record, col("delimiter"))
    )
    column_count = array_size("header")
    total_records = array_size("records").cast("bigint")
    files_df = evaluate_once(
        _with_records(filter_by_format(uploads, "csv", "txt")),
        ragged=array_size(array_remove(field_counts, column_count)).cast("bigint"),
    )
    is_table = delimited.looks_tabular(
        column_count, total_records - col("ragged"), total_records
    )
    delimiter_name = delimited.delimiter_name(col("delimiter"))
    return files_df.select(
        "upload_id",
        when(is_table, delimiter_name).otherwise("none").alias("delimiter"),
        when(is_table, column_count).alias("column_count"),
        when(is_table, total_records - 1).alias("record_count"),
        when(is_table, col("ragged")).alias("ragged_count"),
    )


def read_cells(uploads: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Read CSV uploads as string values, with one row per record and header column.

    Empty and missing fields are null, and fields beyond the header are dropped. If ``delimiter``
    is omitted, it is detected per file.
    """
    files_df = _with_records(filter_by_format(uploads, "csv"), delimiter)
    cells_df = _explode_records(files_df, "upload_id", "header").select(
        "upload_id",
        "record_no",
        "fields",
        posexplode("header").alias("index", "column_name"),
    )
    return cells_df.select(
        "upload_id",
        "record_no",
        (col("index") + 1).alias("position"),
        "column_name",
        empty_to_null(get("fields", "index")).alias("value"),
    )


def project_columns(uploads: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select columns by exact header name from the CSV uploads that contain all of them.

    ``column_mapping`` maps each header name to its output column name.
    """
    indexes = array(
        *(array_position("header", name).cast("int") - 1 for name in column_mapping)
    )
    files_df = evaluate_once(
        _with_records(filter_by_format(uploads, "csv")), indexes=indexes
    )
    matching_files_df = files_df.filter(array_min("indexes") >= 0)
    projected_columns = (
        empty_to_null(get("fields", get("indexes", position))).alias(name)
        for position, name in enumerate(column_mapping.values())
    )
    records_df = _explode_records(matching_files_df, "upload_id", "indexes")
    return records_df.select("upload_id", "record_no", *projected_columns)
