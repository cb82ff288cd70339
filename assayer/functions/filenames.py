"""Helpers for parsing and sanitizing client-supplied filenames and deriving file ids."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat_ws,
    contains,
    lit,
    lower,
    md5,
    regexp_replace,
    replace,
    rpad,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from assayer.functions.text import WHITE_SPACE

FILE_ID_DIGITS = 12


def file_extension(filename: Column) -> Column:
    """Return the lowercase extension, or an empty string if the filename is null or has no dot."""
    extension = lower(substring_index(filename, ".", -1))
    return when(filename.contains("."), extension).otherwise("")


def _normalize_nfkd(names: pa.Array) -> pa.Array:
    return pc.utf8_normalize(names, "NFKD")


def safe_name(filename: Column) -> Column:
    """Return a filesystem-safe name containing only ASCII letters, digits, ``_``, ``.`` and ``-``.

    Accents are removed, and slashes and whitespace become ``_``. Leading and trailing ``.`` and
    ``_`` are trimmed, so the result cannot be used for path traversal.
    """
    decomposed = arrow_udf(_normalize_nfkd, StringType())(coalesce(filename, lit("")))
    ascii_only = regexp_replace(decomposed, r"[^\x00-\x7F]++", "")
    underscored = regexp_replace(ascii_only, f"[/{WHITE_SPACE}]++", "_")
    return btrim(regexp_replace(underscored, "[^A-Za-z0-9_.-]++", ""), lit("._"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp like ``2021-11-04T09:05:00.250000``, omitting the fraction if it is zero.

    Avoids ``date_format``, which would convert a timezone-naive timestamp through the session
    time zone and shift it if it falls in a daylight-saving gap.
    """
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    fraction = rpad(substring_index(text, ".", -1), 6, "0")
    padded = concat_ws(".", substring_index(text, ".", 1), fraction)
    return when(contains(text, lit(".")), padded).otherwise(text)


def file_id(name: Column, uploaded_at: Column) -> Column:
    """Derive a short, deterministic id from the sanitized filename and upload timestamp."""
    return substring(
        md5(concat_ws("", name, format_iso_timestamp(uploaded_at))), 1, FILE_ID_DIGITS
    )
