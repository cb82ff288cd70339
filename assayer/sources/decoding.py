"""Per-file decoding in a Python UDF, for binary formats that Spark cannot parse from a column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from assayer.errors import error_message

# Schema of a whole file parsed as a table. Rows may have fewer or more fields than the header.
FILE_TABLE_SCHEMA = (
    "struct<column_names:array<string>,column_types:array<string>,"
    "row_count:bigint,rows:array<array<string>>>"
)

_INPUT_BYTES_PER_BATCH = 4 << 20


class Decoder(NamedTuple):
    """A function that decodes a file's bytes, paired with its Spark return type."""

    decode: Callable[[bytes], Any]
    value_type: str


def decode_files(file_type: Column, content: Column, **decoders: Decoder) -> Column:
    """Decode each file with the decoder keyed by its file type, all in a single Arrow UDF.

    Returns a struct with one field per decoder, at most one of them populated, plus ``error``.
    Decoder exceptions are captured in ``error``, so a corrupt file never fails a task.
    """
    field_ddls = (
        f"{format_name} {decoder.value_type}"
        for format_name, decoder in decoders.items()
    )
    result_type = StructType.fromDDL(f"{', '.join(field_ddls)}, error string")
    arrow_type = to_arrow_type(result_type)

    def try_decode(format_name: str, data: bytes) -> dict[str, Any]:
        try:
            return {format_name: decoders[format_name].decode(data)}
        except Exception as error:
            return {"error": error_message(error)}

    def decode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for format_names, contents in batches:
            results, input_bytes = [], 0
            for format_name, data in zip(
                format_names.to_pylist(), contents.to_pylist()
            ):
                if input_bytes > _INPUT_BYTES_PER_BATCH:
                    yield pa.array(results, arrow_type)
                    results, input_bytes = [], 0
                results.append({} if data is None else try_decode(format_name, data))
                input_bytes += len(data or b"")
            yield pa.array(results, arrow_type)

    decodable_content = when(file_type.isin(*decoders), content)
    return arrow_udf(decode_batches, result_type)(file_type, decodable_content)
