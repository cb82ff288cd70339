"""Read JSON uploads: a single object, an array of objects, or JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from assayer.functions import json_text
from assayer.functions.columns import let
from assayer.functions.text import is_utf8, split_lines
from assayer.functions.values import infer_common_type
from assayer.sources.uploads import filter_by_format


def parse_lines(text: Column) -> Column:
    """Parse each non-blank line into ``line_no`` and ``record``, or ``bad_text`` if malformed."""

    def parse_line(line: Column, line_no: Column) -> Column:
        return let(
            json_text.parse_object(line),
            lambda record: struct(
                line_no.cast("bigint").alias("line_no"),
                record.alias("record"),
                when(isnull(record) & line.rlike("[^ \t]"), line).alias("bad_text"),
            ),
        )

    lines = transform(split_lines(text), parse_line)
    return F.filter(
        lines, lambda line: isnotnull(line["record"]) | isnotnull(line["bad_text"])
    )


def _infer_field_types(objects: Column) -> Column:
    """Return each distinct ``key`` with its inferred ``type``, sorted by key.

    Map lookups take linear time, so all entries are grouped by sorting on the key instead.
    """

    def to_typed_entry(entry: Column) -> Column:
        type_bits = json_text.compatible_type_bits(entry["value"])
        return struct(entry["key"].alias("key"), type_bits.alias("bits"))

    def infer_types_by_key(entries: Column) -> Column:
        def is_key_boundary(index: Column) -> Column:
            return ~get(entries, index)["key"].eqNullSafe(
                get(entries, index - 1)["key"]
            )

        def infer_field(start: Column, end: Column) -> Column:
            data_type = infer_common_type(
                F.slice(entries, start + 1, end - start), lambda e: e["bits"]
            )
            return struct(entries[start]["key"].alias("key"), data_type.alias("type"))

        def aggregate_groups(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, size(bounds))
            return transform(ends, lambda end, index: infer_field(bounds[index], end))

        return let(
            F.filter(sequence(lit(0), array_size(entries)), is_key_boundary),
            aggregate_groups,
        )

    all_entries = flatten(
        transform(objects, lambda obj: transform(map_entries(obj), to_typed_entry))
    )
    return let(sort_array(all_entries), infer_types_by_key)


def as_table(objects: Column, with_rows: bool = True) -> Column:
    """Convert parsed objects to ``FILE_TABLE_SCHEMA``, with one column per key in code point order."""

    def build_table(columns: Column) -> Column:
        def build_row(record: Column) -> Column:
            missing_entries = transform(
                array_except(columns["key"], map_keys(record)),
                lambda key: struct(
                    key.alias("key"), lit(None).cast("string").alias("value")
                ),
            )
            entries = sort_array(concat(map_entries(record), missing_entries))
            return transform(entries["value"], json_text.as_text)

        return struct(
            transform(columns["key"], json_text.plain_name).alias("column_names"),
            columns["type"].alias("column_types"),
            array_size(objects).cast("bigint").alias("row_count"),
            (transform(objects, build_row) if with_rows else lit(None)).alias("rows"),
        )

    return let(_infer_field_types(objects), build_table)


def field_columns() -> list[Column]:
    """Derive ``field_name``, ``kind`` and the typed value columns from ``key`` and ``value``."""
    value = col("value")
    kind = when(isnotnull("key"), json_text.kind(value))
    text = coalesce(json_text.string_value(value), when(kind == "boolean", value))
    return [
        json_text.plain_name(col("key")).alias("field_name"),
        kind.alias("kind"),
        json_text.number_value(value).alias("number_value"),
        text.alias("text_value"),
        json_text.nested_json(value).alias("nested_json"),
    ]


def read_documents(uploads: DataFrame) -> DataFrame:
    """Read uploads that contain a single JSON document into one row per record and field."""
    content = col("content")
    objects = json_text.parse_document(when(is_utf8(content), content.cast("string")))
    fields = (
        filter_by_format(uploads, "json")
        .select("upload_id", posexplode(objects).alias("record_no", "record"))
        .select("upload_id", "record_no", explode("record").alias("key", "value"))
    )
    return fields.select("upload_id", col("record_no").cast("bigint"), *field_columns())
