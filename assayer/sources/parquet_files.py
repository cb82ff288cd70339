"""Read Parquet uploads, each of which may have a different schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.sources.uploads import filter_by_format

_ROWS_PER_BATCH = 65_536
_READ_ERRORS = (pa.ArrowException, OSError, ValueError)


def _read_arrow_table(data: bytes) -> pa.Table:
    table = pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)
    table.validate(full=True)
    return table


def _widened_type_name(data_type: pa.DataType) -> str:
    """Return the name of the widest type in the same type family."""
    if pa.types.is_dictionary(data_type):
        return _widened_type_name(data_type.value_type)
    type_checks = {
        "bigint": pa.types.is_integer(data_type) and data_type != pa.uint64(),
        "double": pa.types.is_floating(data_type)
        or pa.types.is_decimal(data_type)
        or data_type == pa.uint64(),
        "string": pa.types.is_string(data_type) or pa.types.is_large_string(data_type),
        "boolean": pa.types.is_boolean(data_type),
        "date": pa.types.is_date(data_type),
        "timestamp": pa.types.is_timestamp(data_type),
        "struct": pa.types.is_struct(data_type),
        "array": pa.types.is_nested(data_type),
    }
    return next(
        (name for name, matches in type_checks.items() if matches), str(data_type)
    )


def _stored_type_name(data_type: pa.DataType) -> str:
    """Return the stored type name without parameters. Unsigned integers map to the next wider type."""
    if pa.types.is_dictionary(data_type):
        return _stored_type_name(data_type.value_type)
    if pa.types.is_integer(data_type):
        bits = data_type.bit_width * (1 + pa.types.is_unsigned_integer(data_type))
        return {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint", 128: "decimal"}[
            bits
        ]
    type_checks = {
        "float": pa.types.is_floating(data_type) and data_type.bit_width < 64,
        "decimal": pa.types.is_decimal(data_type),
        "map": pa.types.is_map(data_type),
        "binary": pa.types.is_large_binary(data_type)
        or pa.types.is_fixed_size_binary(data_type),
    }
    return next(
        (name for name, matches in type_checks.items() if matches),
        _widened_type_name(data_type),
    )


def _cast_to_strings(values: pa.ChunkedArray) -> list[str | None]:
    try:
        return values.cast(pa.string()).to_pylist()
    except pa.ArrowException:
        items = values.to_pylist()
        return [
            None if item is None else json.dumps(item, default=str) for item in items
        ]


def decode_table(data: bytes, with_rows: bool = True) -> dict:
    """Decode a Parquet file to ``FILE_TABLE_SCHEMA``. Types are widened only if ``with_rows`` is set."""
    table = _read_arrow_table(data)
    get_type_name = _widened_type_name if with_rows else _stored_type_name
    return {
        "column_names": table.column_names,
        "column_types": [get_type_name(field.type) for field in table.schema],
        "row_count": table.num_rows,
        "rows": list(zip(*map(_cast_to_strings, table.columns))) if with_rows else None,
    }


def _conform_column(
    table: pa.Table, target_field: pa.Field
) -> pa.Array | pa.ChunkedArray:
    """Cast the matching column to the target type, or return nulls if missing or incompatible."""
    if target_field.name in table.column_names:
        values = table.column(table.column_names.index(target_field.name))
        source_type = _widened_type_name(values.type)
        target_type = _widened_type_name(target_field.type)
        if pa.types.is_decimal(values.type):
            values = values.cast(pa.string())
        if source_type == target_type or (source_type, target_type) == (
            "bigint",
            "double",
        ):
            return values.cast(target_field.type, safe=False)
    return pa.nulls(table.num_rows, target_field.type)


def read_rows(uploads: DataFrame, schema: str) -> DataFrame:
    """Read all Parquet uploads into one schema, with one ``failed`` row per unreadable file.

    Columns are matched by exact name, and any numeric type can be widened to double. A column
    that is missing from a file or has an incompatible type is null.
    """
    output_schema = StructType.fromDDL(
        f"upload_id bigint, record_no bigint, failed boolean, {schema}"
    )
    arrow_schema = to_arrow_schema(output_schema)
    target_fields = list(arrow_schema)[3:]

    def read_file(upload_id: int, data: bytes) -> pa.Table:
        try:
            table = _read_arrow_table(data)
            columns = [_conform_column(table, field) for field in target_fields]
        except _READ_ERRORS:
            return pa.Table.from_pylist(
                [{"upload_id": upload_id, "failed": True}], arrow_schema
            )
        num_rows = table.num_rows
        meta_columns = [
            pa.repeat(upload_id, num_rows),
            pa.arange(0, num_rows),
            pa.repeat(False, num_rows),
        ]
        return pa.table(meta_columns + columns, schema=arrow_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, buffered_rows = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                tables.append(read_file(file["upload_id"], file["content"]))
                buffered_rows += tables[-1].num_rows
                if buffered_rows >= _ROWS_PER_BATCH:
                    yield from pa.concat_tables(tables).combine_chunks().to_batches()
                    tables, buffered_rows = [], 0
        if buffered_rows:
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    files = filter_by_format(uploads, "parquet").select("upload_id", "content")
    return files.mapInArrow(read_files, output_schema)
