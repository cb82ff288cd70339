"""Readers for uploads of any format, with a plain-text fallback."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    explode_outer,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from assayer.execution import evaluate_once
from assayer.functions import json_text
from assayer.functions.columns import let
from assayer.functions.text import (
    BYTE_ORDER_MARK,
    decode_text,
    split_lines,
    strip_byte_order_mark,
)
from assayer.functions.values import NUMERIC_TYPES
from assayer.sources import (
    delimited_files,
    json_files,
    parquet_files,
    pdf_files,
    xlsx_files,
)
from assayer.sources.decoding import FILE_TABLE_SCHEMA, Decoder, decode_files
from assayer.sources.text_files import explode_lines
from assayer.sources.uploads import file_format, filter_by_format, filter_received

BINARY_FORMATS = ("pdf", "xlsx", "parquet")
DELIMITED_FORMATS = ("csv", "txt")

# Maps each typed value column to its Spark type and the source types that populate it.
_TYPED_VALUES = {
    "integer_value": ("bigint", ("int", "bigint")),
    "number_value": ("double", NUMERIC_TYPES),
    "boolean_value": ("boolean", ("boolean",)),
    "time_value": ("timestamp_ntz", ("date", "timestamp")),
}


def table_decoders(with_rows: bool = True) -> dict[str, Decoder]:
    """Return decoders that convert binary files to ``FILE_TABLE_SCHEMA``, keyed by extension."""
    return {
        extension: Decoder(
            partial(module.decode_table, with_rows=with_rows), FILE_TABLE_SCHEMA
        )
        for extension, module in (("xlsx", xlsx_files), ("parquet", parquet_files))
    }


def _with_reader(uploads: DataFrame) -> DataFrame:
    """Add each file's ``reader`` and the intermediate parse results used to choose it."""
    extension = col("extension")
    text = col("text")
    is_binary = extension.isin(*BINARY_FORMATS)
    json_source = when(extension == "json", text)
    files_df = evaluate_once(filter_received(uploads), extension=file_format())
    files_df = evaluate_once(
        files_df, text=when(~is_binary, decode_text(col("content")))
    )
    files_df = evaluate_once(files_df, document=json_text.parse_document(json_source))
    lines = json_files.parse_lines(strip_byte_order_mark(json_source))
    files_df = evaluate_once(
        files_df,
        lines=when(isnull("document"), lines),
        parsed_rows=when(
            extension.isin(*DELIMITED_FORMATS), delimited_files.parse_rows(text)
        ),
    )
    # Standard JSON has no byte-order mark, so format detection skips a first line that has one.
    first_line_no = text.startswith(BYTE_ORDER_MARK).cast("int")
    has_object = exists(
        "lines",
        lambda line: isnotnull(line["record"]) & (line["line_no"] >= first_line_no),
    )
    reader = (
        when(is_binary, extension)
        .when(isnotnull("document"), "json_document")
        .when(has_object, "json_lines")
        .when(delimited_files.is_tabular(col("parsed_rows")), "delimited")
        .otherwise("text")
    )
    return evaluate_once(files_df, reader=reader)


def choose_readers(uploads: DataFrame) -> DataFrame:
    """Choose each upload's reader; ``fell_back`` flags JSON or delimited files read as text."""
    fell_back = (col("reader") == "text") & col("extension").isin(
        "json", *DELIMITED_FORMATS
    )
    return _with_reader(uploads).select(
        "upload_id", "extension", "reader", fell_back.alias("fell_back")
    )


def read_fallback_lines(uploads: DataFrame, file_type: str = "json") -> DataFrame:
    """Read the lines of ``file_type`` uploads that fall back to the plain-text reader."""
    files_df = _with_reader(filter_by_format(uploads, file_type)).filter(
        col("reader") == "text"
    )
    return explode_lines(files_df, col("text"))


def read_json_lines(uploads: DataFrame) -> DataFrame:
    """Read JSON Lines uploads as one row per line and field.

    An empty object or a malformed line produces a single row with no field. Malformed lines are
    flagged as ``bad``, with their raw text in ``bad_text``.
    """
    files_df = _with_reader(filter_by_format(uploads, "json")).filter(
        col("reader") == "json_lines"
    )
    fields_df = files_df.select("upload_id", inline("lines")).select(
        "upload_id", "line_no", "bad_text", explode_outer("record")
    )
    is_malformed = isnotnull("bad_text").alias("bad")
    return fields_df.select(
        "upload_id", "line_no", *json_files.field_columns(), is_malformed, "bad_text"
    )


def _build_fixed_schema_table(schema: dict[str, str], rows: Column) -> Column:
    return let(
        rows,
        lambda bound_rows: struct(
            lit(list(schema)).alias("column_names"),
            lit(list(schema.values())).alias("column_types"),
            array_size(bound_rows).cast("bigint").alias("row_count"),
            bound_rows.alias("rows"),
        ),
    )


def read_tables(uploads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each upload into ``upload_id``, ``reader``, ``error`` and ``FILE_TABLE_SCHEMA`` fields.

    PDFs become tables of numbered lines, and plain text becomes a table of raw lines. The table
    fields are null on error. ``bad_lines`` lists the malformed lines of a JSON Lines file.
    ``keep`` names additional input columns to pass through.
    """
    # Decode binary files first, so that rows buffered for the Python UDF hold only raw bytes.
    decoders = {"pdf": pdf_files.pages_decoder(), **table_decoders()}
    decoded = decode_files(file_format(), col("content"), **decoders)
    files_df = _with_reader(evaluate_once(uploads, decoded=decoded))
    reader = col("reader")
    pdf_rows = transform(
        pdf_files.document_lines(col("decoded.pdf")),
        lambda line, line_number: array(line_number.cast("string"), line["text"]),
    )
    lines = split_lines(strip_byte_order_mark(col("text")))
    text_rows = transform(lines, lambda line: array(line))
    pdf_schema = {"line_number": "bigint", "text": "string"}
    json_objects = coalesce("document", array_compact("lines.record"))
    bad_lines = expr(
        "transform(filter(if(reader = 'json_lines', lines, array()), line -> line.record IS NULL), "
        "line -> struct(line.line_no AS line_no, line.bad_text AS text)) AS bad_lines"
    )
    file_table = (
        when(reader == "delimited", delimited_files.to_file_table(col("parsed_rows")))
        .when(reader.startswith("json"), let(json_objects, json_files.as_table))
        .when(
            reader == "text",
            _build_fixed_schema_table({"text_content": "string"}, text_rows),
        )
        .when(isnotnull("decoded.pdf"), _build_fixed_schema_table(pdf_schema, pdf_rows))
        .otherwise(coalesce("decoded.xlsx", "decoded.parquet"))
    )
    return evaluate_once(files_df, error=col("decoded.error"), table=file_table).select(
        "upload_id", *keep, "reader", "error", "table.*", bad_lines
    )


def explode_typed_cells(tables_df: DataFrame) -> DataFrame:
    """Explode the output of ``read_tables`` into one row per cell or unreadable file.

    ``text_value`` is populated for every non-null cell. The other value columns are populated
    according to the type of the source column. A malformed line produces a single row with its
    raw text and an ``error``.
    """
    entries_sql = """concat(
        transform(rows, (fields, number) -> struct(number AS record_no, fields, NULL AS bad_line)),
        transform(bad_lines, bad_line -> struct(NULL AS record_no, NULL AS fields, bad_line)))"""
    records_df = tables_df.selectExpr(
        "upload_id",
        "reader",
        "error",
        "column_names",
        "column_types",
        f"inline_outer({entries_sql})",
    )
    parse_error = expr("'Line ' || bad_line.line_no || ' is not one JSON object'")
    records_df = records_df.withColumn("error", coalesce("error", parse_error))
    column_names = when(isnull("error"), col("column_names"))
    cells_df = records_df.filter(isnotnull("record_no") | isnotnull("error")).select(
        "*", posexplode_outer(column_names).alias("index", "column_name")
    )
    data_type = get("column_types", "index")
    text = get("fields", "index")
    typed_columns = (
        when(data_type.isin(*source_types), text.try_cast(target_type)).alias(name)
        for name, (target_type, source_types) in _TYPED_VALUES.items()
    )
    return cells_df.select(
        "upload_id",
        "reader",
        col("record_no").cast("bigint"),
        (col("index") + 1).alias("position"),
        "column_name",
        data_type.alias("data_type"),
        coalesce(text, "bad_line.text").alias("text_value"),
        *typed_columns,
        "error",
    )
