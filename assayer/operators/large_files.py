"""Validation of CSV and JSON Lines files of any size, across any number of input splits.

A quoted field may span lines, so a task cannot tell whether its split starts inside one. Each split
is summarized for both cases, then each file's summaries are merged in order. No lines are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from assayer.errors import InputError
from assayer.execution import evaluate_once, union_all
from assayer.functions import delimited, json_text
from assayer.functions.filenames import file_extension
from assayer.functions.text import has_text, is_utf8
from assayer.operators.group_models import fit_each
from assayer.operators.validation import Policy
from assayer.sources import uploads

# Added to the field count of a non-UTF-8 line so that its record fails the field count check.
_UNDECODABLE_SENTINEL = 1 << 32

_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "starts_quoted": pa.bool_(),
        "first": pa.int64(),
        "widths": pa.map_(pa.int64(), pa.int64()),
        "unfinished": pa.int64(),
    }
)


@dataclass
class _RecordFieldCounts:
    """Field counts for the first, subsequent and unterminated records in a sequence of lines."""

    unfinished: int | None = None
    first: int | None = None
    widths: Counter = field(default_factory=Counter)

    def add(self, field_count: int, stays_open: bool) -> None:
        field_count += self.unfinished or 0
        self.unfinished = field_count if stays_open else None
        if stays_open:
            return
        if self.first is None:
            self.first = field_count
        else:
            self.widths[field_count] += 1


def validate_folder(
    spark: SparkSession,
    folder: str,
    delimiter: str = ",",
    max_bytes: int = Policy.max_bytes,
) -> DataFrame:
    """Validate every ``.csv`` and ``.json`` file under a folder, returning one row per file.

    Returns ``path``, ``filename``, ``format``, ``size_bytes``, ``outcome``, and the counts of valid
    records, malformed records and columns. A CSV record is malformed if it has more fields than
    the header or an unclosed quote. A JSON line is malformed unless it is exactly one object.
    Non-UTF-8 records are always malformed. Files with a malformed record or no content are
    ``invalid``. Files over ``max_bytes`` are ``too_large`` and are not opened.
    """
    if delimiter not in delimited.DELIMITERS.values():
        raise InputError(
            f"The delimiter must be one of: {', '.join(delimited.DELIMITERS)}"
        )

    def read_lines(file_type: str) -> DataFrame:
        text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        matches_type = file_extension(col("_metadata.file_name")) == file_type
        return text_df.where(
            matches_type & (col("_metadata.file_size") <= max_bytes)
        ).select(
            uploads.location("_metadata.file_path"),
            col("_metadata.file_block_start").alias("start"),
            "value",
        )

    counts_df = union_all(
        [
            _count_csv_records(read_lines("csv"), delimiter),
            _count_json_records(read_lines("json")),
        ]
    )
    files_df = uploads.list_folder(spark, folder).withColumn(
        "format", uploads.file_format()
    )
    within_limit = col("size_bytes") <= max_bytes
    outcome = (
        when(~within_limit, "too_large")
        .when(col("is_valid"), "valid")
        .otherwise("invalid")
    )
    return (
        files_df.where(col("format").isin("csv", "json"))
        .join(counts_df, "path", "left")
        .select(
            "path",
            "filename",
            "format",
            "size_bytes",
            outcome.alias("outcome"),
            *(
                when(within_limit, coalesce(name, lit(0))).alias(name)
                for name in ("row_count", "bad_count", "column_count")
            ),
        )
    )


def _count_json_records(lines: DataFrame) -> DataFrame:
    line = col("value")
    parsed = json_text.parse_object(when(is_utf8(line), line))
    records_df = evaluate_once(lines.where(has_text(line)), record=parsed)
    keys_df = records_df.selectExpr(
        "path", "isnull(record) is_bad", "posexplode_outer(map_keys(record))"
    )
    # Count each record only on its first key to avoid double counting after the explode.
    counts_df = keys_df.groupBy("path", "col").agg(
        expr("count_if(NOT is_bad AND coalesce(pos, 0) = 0) AS good"),
        expr("count_if(is_bad) bad"),
    )
    agg_exprs = (
        "sum(good) row_count",
        "sum(bad) bad_count",
        "int(count(col)) column_count",
    )
    return counts_df.groupBy("path").agg(
        *map(expr, agg_exprs), expr("sum(bad) = 0 AS is_valid")
    )


def _count_csv_records(lines: DataFrame, delimiter: str) -> DataFrame:
    line, separator = col("value"), lit(delimiter)
    continuation = when(line.contains('"'), concat(lit('"'), line))
    encoding_penalty = when(is_utf8(line), 0).otherwise(_UNDECODABLE_SENTINEL)
    extra_fields = coalesce(delimited.count_fields(continuation, separator) - 1, lit(0))
    line_stats_df = lines.select(
        "path",
        "start",
        line.isin("", "\r").alias("is_empty"),
        (delimited.count_fields(line, separator) + encoding_penalty).alias("fields"),
        delimited.has_open_quote(line, separator).alias("opens"),
        (extra_fields + encoding_penalty).alias("more"),
        coalesce(delimited.has_open_quote(continuation, separator), lit(True)).alias(
            "stays_open"
        ),
    )
    output_schema = (
        "row_count bigint, bad_count bigint, column_count int, is_valid boolean"
    )
    summaries = line_stats_df.mapInArrow(
        _summarize_splits, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    )
    return fit_each(summaries, "path", _merge_split_summaries, output_schema)


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(c.to_numpy(False).tolist() for c in batch))
    )
    for (path, start), lines in groupby(rows, lambda row: row[:2]):
        counts_by_state = {
            False: _RecordFieldCounts(),
            True: _RecordFieldCounts(unfinished=0),
        }
        for _, _, is_empty, field_count, opens_quote, extra_fields, stays_open in lines:
            for counts in counts_by_state.values():
                if counts.unfinished is not None:
                    counts.add(extra_fields, stays_open)
                elif not is_empty:
                    counts.add(field_count, opens_quote)
        summaries = [
            {
                "path": path,
                "start": start,
                "starts_quoted": starts_quoted,
                **vars(counts),
            }
            for starts_quoted, counts in counts_by_state.items()
        ]
        yield pa.RecordBatch.from_pylist(summaries, _SPLIT_SUMMARY_SCHEMA)


def _merge_split_summaries(summaries: pa.Table) -> tuple[int, int, int, bool]:
    splits = {
        (row["start"], row["starts_quoted"]): row for row in summaries.to_pylist()
    }
    merged = _RecordFieldCounts()
    for start in sorted({start for start, _ in splits}):
        split = splits[start, merged.unfinished is not None]
        if split["first"] is not None:
            merged.add(split["first"], stays_open=False)
        merged.widths.update(dict(split["widths"]))
        if split["unfinished"] is not None:
            merged.add(split["unfinished"], stays_open=True)
    if merged.first is None:
        return 0, 0, (merged.unfinished or 0) % _UNDECODABLE_SENTINEL, False
    column_count = merged.first % _UNDECODABLE_SENTINEL
    valid_count = sum(
        count for width, count in merged.widths.items() if width <= column_count
    )
    bad_count = merged.widths.total() - valid_count + (merged.unfinished is not None)
    return (
        valid_count,
        bad_count,
        column_count,
        bad_count == 0 and merged.first == column_count,
    )
