"""Read PDF uploads as numbered lines of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from assayer.functions.text import strip
from assayer.sources.decoding import Decoder, decode_files
from assayer.sources.pdf_text import page_lines
from assayer.sources.uploads import FILE_TOO_LARGE_MESSAGE, file_format, filter_received

PDF_ERROR = "PDF Processing Error"

PageDecoder = Callable[[bytes], Iterable[list[str]]]


def pages_decoder(
    max_pages: int | None = None, decoder: PageDecoder = page_lines
) -> Decoder:
    """Build a decoder that extracts the raw lines of each PDF page."""
    return Decoder(
        lambda data: list(islice(decoder(data), max_pages)), "array<array<string>>"
    )


def document_lines(pages: Column) -> Column:
    """Flatten pages into stripped, non-blank lines, each a struct of ``page`` and ``text``."""

    def build_page_lines(lines: Column, page_index: Column) -> Column:
        nonblank_lines = array_remove(transform(lines, strip), "")
        return transform(
            nonblank_lines,
            lambda text: struct((page_index + 1).alias("page"), text.alias("text")),
        )

    return flatten(transform(pages, build_page_lines))


def read_documents(
    uploads: DataFrame,
    keep_columns: Sequence[str],
    max_pages: int | None = None,
    decoder: PageDecoder = page_lines,
) -> DataFrame:
    """Return one row per PDF line with ``keep_columns``. A PDF without text gets one null line.

    ``error`` holds the reason a document could not be opened.
    """
    pages = decode_files(
        lit("pdf"), col("content"), pdf=pages_decoder(max_pages, decoder)
    )
    size_error = when(isnull("content"), FILE_TOO_LARGE_MESSAGE).alias("absent")
    decoded = uploads.filter(file_format() == "pdf").select(
        *keep_columns, pages.alias("decoded"), size_error
    )
    lines = decoded.select(
        *keep_columns,
        posexplode_outer(document_lines(col("decoded.pdf"))).alias(
            "line_number", "line"
        ),
        coalesce("decoded.error", "absent").alias("error"),
    )
    return lines.select(
        *keep_columns,
        col("line_number").cast("bigint"),
        "line.page",
        "line.text",
        "error",
    )


def read_lines(
    uploads: DataFrame, max_pages: int | None = None, decoder: PageDecoder = page_lines
) -> DataFrame:
    """Read the lines of every PDF upload, with one error row per file that cannot be opened.

    ``max_pages`` limits the pages read per document. ``decoder`` converts a file's bytes into
    the lines of each page; pass one backed by a PDF library to support more kinds of PDF.
    """
    lines = read_documents(filter_received(uploads), ["upload_id"], max_pages, decoder)
    lines_and_errors = lines.filter(isnotnull("text") | isnotnull("error"))
    return lines_and_errors.withColumn("error", when(isnotnull("error"), PDF_ERROR))
