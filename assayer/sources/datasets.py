"""Readers for a dataset at a path: a file, a directory of files of one format, or a glob."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_and,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from assayer.errors import InputError
from assayer.execution import evaluate_once, materialize, stage, new_work_dir
from assayer.functions import delimited, json_text, values
from assayer.functions.columns import rename_by_position, unpivot
from assayer.functions.text import has_text, strip_byte_order_mark
from assayer.operators.inference import json_field_types
from assayer.sources import any_format, pdf_files, uploads
from assayer.sources.decoding import decode_files

CORRUPT_RECORD = "_corrupt_record"

# Literals that CSV writers use for non-finite doubles.
_SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity", "Inf", "-Inf")
_ZONED_TIMESTAMP_PATTERN = r"\A.{19}(?:\.[0-9]++)?(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
_NESTED_TYPES = {"array": "array<string>", "struct": "map<string,string>"}


@dataclass(frozen=True)
class Dataset:
    """A dataset's records, plus the count and location of quarantined malformed lines."""

    frame: DataFrame
    bad_lines: int = 0
    bad_lines_folder: str | None = None

    def report(self) -> dict[str, Any]:
        """Return the report fields for quarantined lines, or an empty dict if there are none."""
        if not self.bad_lines:
            return {}
        return {"bad_lines": self.bad_lines, "bad_lines_folder": self.bad_lines_folder}


def _stage_as_parquet(df: DataFrame) -> DataFrame:
    """Stage with positional column names, since Parquet cannot hold names differing only in case."""
    return stage(rename_by_position(df)).toDF(*df.columns)


def _get_extension(path: str) -> str:
    return posixpath.splitext(path.rstrip("/"))[1][1:].lower()


def detect_dataset_format(spark: SparkSession, path: str) -> str:
    """Return the path's extension if it is a known format, otherwise that of its first file."""
    if _get_extension(path) in (
        "json",
        *any_format.DELIMITED_FORMATS,
        *any_format.BINARY_FORMATS,
    ):
        return _get_extension(path)
    return _get_extension(min(spark.read.text(path).inputFiles(), default=""))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text into a ``text_content`` column with one row per line, including blank lines."""
    return spark.read.text(path).withColumnRenamed("value", "text_content")


def _json_column(name: str, data_type: str) -> Column:
    value = json_text.get_member(col("record"), name)
    if data_type in _NESTED_TYPES:
        return from_json(json_text.nested_json(value), _NESTED_TYPES[data_type]).alias(
            name
        )
    convert = {"string": json_text.as_text, "double": json_text.number_value}.get(
        data_type
    )
    return (convert(value) if convert else value.cast(data_type)).alias(name)


def open_json(spark: SparkSession, path: str) -> Dataset:
    """Read JSON Lines, falling back to one JSON document per file and then to plain text.

    The schema is inferred from all lines that hold a single JSON object. Other non-blank lines
    add no rows or columns and are quarantined as Parquet with their ``path`` and ``text``.
    """
    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n").select(
        uploads.location("_metadata.file_path"), line
    )
    parsed_df = evaluate_once(
        lines_df.filter(has_text(line)), record=json_text.parse_object(line)
    )
    parsed_df = stage(
        parsed_df.select("path", "record", when(isnull("record"), line).alias("text"))
    )
    line_count, bad_line_count = parsed_df.selectExpr("count(*)", "count(text)").first()
    # In a multiline document, at most the last element of each array parses as a record.
    if 2 * bad_line_count > line_count:
        multiline_df = spark.read.json(path, multiLine=True)
        if multiline_df.columns and CORRUPT_RECORD not in multiline_df.columns:
            return Dataset(_stage_as_parquet(multiline_df))
    fields = sorted(
        json_field_types(parsed_df).select("field_name", "data_type").collect()
    )
    if not fields:
        return Dataset(_stage_as_parquet(read_text(spark, path)))
    records_df = parsed_df.filter(isnotnull("record")).select(
        *(_json_column(*field) for field in fields)
    )
    quarantine_dir = new_work_dir(spark, "bad-lines") if bad_line_count else None
    if quarantine_dir:
        parsed_df.filter(isnotnull("text")).select("path", "text").write.parquet(
            quarantine_dir
        )
    return Dataset(_stage_as_parquet(records_df), bad_line_count, quarantine_dir)


def _with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each column to the first type that fits all values. Timestamps keep wall-clock time."""
    staged_df = stage(rename_by_position(raw_df))
    text = col("value")
    is_zoned_timestamp = text.rlike(_ZONED_TIMESTAMP_PATTERN) & isnotnull(
        text.try_cast("timestamp_ntz")
    )
    type_mask = when(text.isin(*_SPECIAL_DOUBLES), values.type_bits("double"))
    type_mask = type_mask.when(is_zoned_timestamp, values.type_bits("timestamp"))
    by_column = unpivot(staged_df, dict(enumerate(staged_df.columns))).groupBy(
        "column_id"
    )
    common_type = values.first_type(
        bit_and(type_mask.otherwise(values.compatible_type_bits(text)))
    )
    column_types = dict(by_column.agg(common_type).collect())
    cast_exprs = (
        f"try_cast({name} AS {column_types.get(index, 'string').replace('timestamp', 'timestamp_ntz')})"
        for index, name in enumerate(staged_df.columns)
    )
    return staged_df.selectExpr(*cast_exprs).toDF(*raw_df.columns)


def read_delimited(
    spark: SparkSession, path: str, *, infer_types: bool = True, or_text: bool = False
) -> DataFrame:
    """Read delimited text with a header, using the delimiter that yields the most header fields.

    A single pass over all lines finds the files with multiline records, since only those are not
    splittable. With ``or_text``, non-tabular input falls back to plain text.
    """
    line = col("value")
    file_path = col("_metadata.file_path")
    lines_df = (
        spark.read.text(path).filter(line != "").select(line, file_path.alias("file"))
    )
    header = strip_byte_order_mark(line)
    detected_delimiter = delimited.detect_delimiter(header)
    header_info = (
        lines_df.limit(1)
        .select(detected_delimiter, delimited.count_fields(header, detected_delimiter))
        .first()
    )
    if header_info is None:
        return read_text(spark, path)
    delimiter = lit(header_info[0])
    column_count = lit(header_info[1])
    has_open_quote = delimited.has_open_quote(line, delimiter)
    # Count both the first and last line of a multiline record as well-formed.
    valid_count = count_if(
        delimited.count_fields(line, delimiter) == column_count
    ) + 2 * count_if(has_open_quote)
    is_tabular, multiline_files = lines_df.agg(
        delimited.looks_tabular(column_count, valid_count, count("*")),
        collect_set(when(has_open_quote, col("file"))),
    ).first()
    if or_text and not is_tabular:
        return read_text(spark, path)

    options = {"sep": header_info[0], "header": True, "escape": '"'}
    raw_df = spark.read.csv(path, multiLine=bool(multiline_files), **options)
    if multiline_files:
        splittable_df = spark.read.csv(path, raw_df.schema, **options).filter(
            ~file_path.isin(multiline_files)
        )
        raw_df = raw_df.filter(file_path.isin(multiline_files)).union(splittable_df)
    return _with_inferred_types(raw_df) if infer_types else raw_df


def read_pdf(spark: SparkSession, path: str, max_pages: int | None = None) -> DataFrame:
    """Extract numbered, non-blank lines from PDFs, with an error row for each unreadable file."""
    lines_df = pdf_files.read_documents(
        uploads.read_uploads(spark, path), ["path"], max_pages
    )
    non_empty_df = lines_df.filter(isnotnull("text") | isnotnull("error"))
    return non_empty_df.select("path", "line_number", "text", "error")


def read_xlsx(spark: SparkSession, path: str) -> DataFrame:
    """Read the first sheet of each workbook into one typed DataFrame. All headers must match."""
    workbooks_df = uploads.filter_by_format(uploads.read_uploads(spark, path), "xlsx")
    decoded = decode_files(lit("xlsx"), col("content"), **any_format.table_decoders())
    sheets_df = materialize(workbooks_df.select(inline(array(decoded)))).select(
        "error", "xlsx.*"
    )
    error, distinct_header_count = sheets_df.agg(
        F.max("error"), count_distinct("column_names")
    ).first()
    if error or distinct_header_count != 1:
        raise InputError(
            f"Cannot read {path}: {error or 'the workbooks must share one header'}"
        )
    columns_df = sheets_df.select(
        posexplode(arrays_zip("column_names", "column_types")), "row_count"
    )
    column_types_df = columns_df.groupBy(
        "pos", col("col.column_names").alias("name")
    ).agg(collect_set(when(col("row_count") > 0, col("col.column_types"))))
    columns = {}
    for index, name, types in sorted(column_types_df.collect()):
        widened_types = ["double"] if sorted(types) == ["bigint", "double"] else types
        value = get("row", index).try_cast(
            widened_types[0] if len(widened_types) == 1 else "string"
        )
        is_valid_name = name and name.lower() not in map(str.lower, columns)
        columns[name if is_valid_name else f"{name}_{index}"] = value
    rows_df = sheets_df.select(explode("rows").alias("row"))
    return rows_df.select(*(value.alias(name) for name, value in columns.items()))


def open_dataset(
    spark: SparkSession, path: str, *, by_content: bool = False
) -> Dataset:
    """Open a dataset for analysis, choosing the reader by file extension.

    Unknown extensions are read as plain text. With ``by_content``, ``.csv`` and ``.txt`` files are
    read as tables if their content is tabular, and as plain text otherwise.

    The analyses make several passes over a few columns each, so non-Parquet formats are parsed
    once and staged as Parquet.
    """
    file_type = detect_dataset_format(spark, path)
    if file_type == "parquet":
        return Dataset(spark.read.parquet(path))
    if file_type == "json":
        return open_json(spark, path)
    if file_type == "csv" or (by_content and file_type == "txt"):
        return Dataset(read_delimited(spark, path, or_text=by_content))
    reader = {"pdf": read_pdf, "xlsx": read_xlsx}.get(file_type, read_text)
    return Dataset(_stage_as_parquet(reader(spark, path)))


def read_dataset(
    spark: SparkSession, path: str, *, by_content: bool = False
) -> DataFrame:
    """Open a dataset with ``open_dataset`` and return only its DataFrame."""
    return open_dataset(spark, path, by_content=by_content).frame
