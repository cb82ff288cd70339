"""Read plain text as one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from assayer.functions.columns import column
from assayer.functions.text import (
    decode_text,
    nonblank_lines,
    split_lines,
    strip_byte_order_mark,
)
from assayer.sources.uploads import file_format, filter_received

# File extensions that have a dedicated reader.
STRUCTURED_FORMATS = ("csv", "json", "pdf", "xlsx", "parquet")


def explode_lines(files: DataFrame, text: Column) -> DataFrame:
    """Explode each upload's text into untrimmed lines numbered from 0."""
    lines = posexplode(split_lines(text)).alias("line_no", "text_content")
    return files.select("upload_id", lines).withColumn(
        "line_no", col("line_no").cast("bigint")
    )


def read_lines(uploads: DataFrame) -> DataFrame:
    """Read the lines of text uploads and of uploads with an unknown format."""
    files = filter_received(uploads).filter(~file_format().isin(*STRUCTURED_FORMATS))
    return explode_lines(files, strip_byte_order_mark(decode_text(col("content"))))


def number_nonblank_lines(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return each document's stripped, non-blank lines, numbered consecutively from 0.

    Blank lines are dropped before the array is exploded, so numbering needs no window function.
    """
    lines = posexplode(nonblank_lines(column(text_column))).alias("line_number", "text")
    return documents.select(column(id_column), lines).withColumn(
        "line_number", col("line_number").cast("bigint")
    )
