"""Validation of upload filenames, sizes and content.

Every check is a row-level expression, so content is scanned once and never shuffled, and the same
code works for both batch and streaming queries.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    split,
    to_json,
    try_element_at,
    when,
)

from assayer.execution import evaluate_once
from assayer.functions import delimited, json_text
from assayer.functions.columns import let
from assayer.functions.filenames import file_id, safe_name
from assayer.functions.text import decode_text, has_text, is_utf8, strip_byte_order_mark
from assayer.operators.requests import MODES, requested_mode
from assayer.sources import any_format, delimited_files, json_files
from assayer.sources.decoding import decode_files
from assayer.sources.uploads import (
    FILE_TOO_LARGE_MESSAGE,
    file_format,
    filter_by_format,
)

ACCEPTED = "accepted"


@dataclass(frozen=True)
class Policy:
    """Allowed file formats and maximum file size for uploads."""

    formats: tuple[str, ...] = ("csv", "json", "txt", "pdf")
    max_bytes: int = 5 * 1024**3


def size_bytes(uploads: DataFrame) -> Column:
    """Return the file size, even if the file was too large to load, or null if there is no file."""
    has_size_column = "size_bytes" in uploads.columns
    return (
        col("size_bytes") if has_size_column else octet_length("content").cast("bigint")
    )


def with_file_identifiers(uploads: DataFrame) -> DataFrame:
    """Add the ``safe_name`` (sanitized filename) and ``file_id`` columns."""
    sanitized_df = uploads.withColumn("safe_name", safe_name(col("filename")))
    return sanitized_df.withColumn(
        "file_id", file_id(col("safe_name"), col("uploaded_at"))
    )


def build_manifest(uploads: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """List each file's sanitized name, ID, format and size, and whether the policy allows it."""
    is_allowed = file_format().isin(*policy.formats) & (
        size_bytes(uploads) <= policy.max_bytes
    )
    return with_file_identifiers(uploads.filter(isnotnull(size_bytes(uploads)))).select(
        "upload_id",
        "safe_name",
        "file_id",
        file_format().alias("format"),
        size_bytes(uploads).alias("size_bytes"),
        "uploaded_at",
        is_allowed.alias("allowed"),
    )


def _csv_validation_error(records: Column, rows: Column) -> Column:
    header_width = array_size(get(rows, 0))
    has_unclosed_quote = delimited.has_open_quote(
        try_element_at(records, lit(-1)), lit(",")
    )
    has_extra_fields = exists(rows, lambda row: array_size(row) > header_width)
    return (
        when(array_size(records) == 0, "The file has no header")
        .when(has_unclosed_quote, "A quote is never closed")
        .when(has_extra_fields, "A record is longer than the header")
    )


def _parse_json_objects(text: Column) -> Column:
    """Parse a JSON document or JSON Lines text into an array of objects, or null if invalid."""

    def is_non_blank(line: Column) -> Column:
        return coalesce(has_text(line["bad_text"]), lit(True))

    jsonl_objects = let(
        F.filter(json_files.parse_lines(text), is_non_blank)["record"],
        lambda lines: when((array_size(lines) > 0) & forall(lines, isnotnull), lines),
    )
    return coalesce(json_text.parse_document(text), jsonl_objects)


def _decode_binary_content(
    content: Column, formats: Collection[str]
) -> dict[str, Column]:
    """Decode a binary file into a table or an error, using Python only if a format requires it."""
    all_decoders = any_format.table_decoders(with_rows=False)
    decoders = {
        name: decoder for name, decoder in all_decoders.items() if name in formats
    }
    if not decoders:
        return {"decoded": lit(None), "decoding_error": lit(None)}
    result = decode_files(col("format"), content, **decoders)
    table = coalesce(*(result[name] for name in decoders))
    return {"decoded": table, "decoding_error": result["error"]}


def _inspect_uploads(
    uploads: DataFrame, content: Column, formats: Collection[str]
) -> DataFrame:
    """Add ``format``, plus ``problem`` if invalid or the counts and ``columns`` schema if valid."""
    file_type = col("format")
    text = col("text")
    comma = lit(",")
    files_df = evaluate_once(
        evaluate_once(uploads, format=file_format()),
        text=when(
            file_type.isin("csv", "json") & is_utf8(content), content.cast("string")
        ),
        **_decode_binary_content(content, formats),
    )
    records = let(
        strip_byte_order_mark(text), lambda t: delimited.split_records(t, comma)
    )
    files_df = evaluate_once(
        files_df,
        records=when(file_type == "csv", records),
        objects=when(file_type == "json", _parse_json_objects(text)),
    )
    files_df = evaluate_once(
        files_df, parsed=delimited_files.split_rows(col("records"), comma)
    )
    validation_error = (
        when(isnull(size_bytes(uploads)), "No file was provided")
        .when(isnull(content), FILE_TOO_LARGE_MESSAGE)
        .when(file_type.isin("csv", "json") & isnull(text), "The file is not UTF-8")
        .when(file_type == "csv", _csv_validation_error(col("records"), col("parsed")))
        .when(
            (file_type == "json") & isnull("objects"),
            "The file is not made of JSON objects",
        )
        .otherwise(col("decoding_error"))
    )
    table = (
        when(isnotnull("problem"), None)
        .when(file_type == "csv", delimited_files.to_file_table(col("parsed")))
        .when(file_type == "json", json_files.as_table(col("objects"), with_rows=False))
        .otherwise(col("decoded"))
    )
    files_df = evaluate_once(
        evaluate_once(files_df, problem=validation_error), table=table
    )

    is_valid = isnull("problem")
    is_text = file_type == "txt"
    line_count = array_size(F.filter(split(decode_text(content), "\n"), has_text))
    row_count = coalesce(when(is_text, line_count), "table.row_count", lit(0))
    column_count = coalesce(array_size("table.column_names"), lit(0))
    columns_sql = "zip_with(table.column_names, table.column_types, (n, t) -> struct(n name, t type))"
    return files_df.select(
        *uploads.columns,
        "format",
        "problem",
        when(is_valid, row_count).alias("row_count"),
        when(is_valid & ~is_text, column_count).alias("column_count"),
        expr(columns_sql).alias("columns"),
    )


def validate(uploads: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Check whether each upload can be parsed and report its row and column counts.

    ``details`` holds the error for an invalid file, or the schema of a valid table as JSON.
    ``passthrough_columns`` lists additional input columns to include in the output.
    """
    return _inspect_uploads(uploads, col("content"), any_format.BINARY_FORMATS).select(
        "upload_id",
        *passthrough_columns,
        "format",
        isnull("problem").alias("valid"),
        "row_count",
        "column_count",
        coalesce("problem", to_json("columns"), lit("The file is valid")).alias(
            "details"
        ),
    )


def column_types(uploads: DataFrame) -> DataFrame:
    """Return ``position``, ``column_name`` and ``data_type`` per column of each valid table."""
    tabular_uploads = filter_by_format(uploads, "csv", "json", "xlsx", "parquet")
    columns_df = _inspect_uploads(
        tabular_uploads, col("content"), any_format.BINARY_FORMATS
    ).select("upload_id", "format", posexplode("columns"))
    return columns_df.selectExpr(
        "upload_id",
        "format",
        "pos + 1 position",
        "col.name column_name",
        "col.type data_type",
    )


def screen(uploads: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Apply the upload policy and add each upload's ``outcome`` and validation results.

    The outcome is ``accepted`` or the first rejection reason. Content is parsed only if all other
    checks pass. A null ``job_type`` is replaced with the default mode.
    """
    rejection_reason = (
        when(isnull(size_bytes(uploads)), "no_file")
        .when(coalesce("filename", lit("")) == "", "no_filename")
        .when(~file_format().isin(*policy.formats), "type_not_allowed")
        .when(~requested_mode().isin(*MODES), "invalid_job_type")
        .when((size_bytes(uploads) > policy.max_bytes) | isnull("content"), "too_large")
    )
    inspected_df = _inspect_uploads(
        evaluate_once(uploads, objection=rejection_reason),
        when(isnull("objection"), col("content")),
        policy.formats,
    )
    content_outcome = when(isnull("problem"), ACCEPTED).otherwise("invalid_content")
    return inspected_df.withColumns(
        {
            "outcome": coalesce("objection", content_outcome),
            "problem": when(isnull("objection"), col("problem")),
            "job_type": requested_mode(),
            "size_bytes": size_bytes(uploads),
        }
    ).drop("objection")
