"""Parsing of delimited text stored in a column, where Spark's file reader cannot be used.

Records end at LF or CRLF, and empty lines are skipped. A double quote at the start of a field
opens a quoted section, in which delimiters and line breaks are literal and ``""`` is an escaped
quote. The section ends at the next unescaped quote or, if unclosed, at the end of the input.
Quotes anywhere else are literal. Whitespace is not trimmed.

The delimiter is also a column, so files with different delimiters can share one scan. All patterns
use possessive quantifiers, so they run in linear time and cannot overflow the stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_size,
    call_function,
    coalesce,
    concat,
    contains,
    create_map,
    lit,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

from assayer.functions.columns import let

# Candidate delimiters, in tie-breaking order.
DELIMITERS = {"semicolon": ";", "comma": ",", "tab": "\t"}

# The tilde in these patterns is a placeholder for the delimiter.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^~\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:~{_FIELD})*+)(?:\r?\n|\z)"
_FIRST_RECORD = rf"\A(?:\r?\n)*+{_RECORD}"
_QUOTED_AND_PLAIN_PART = rf'~(?:"({_QUOTED_TEXT})"?+)?+([^~]*+)'
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_TEXT}"?+)?+[^~]*+~)*+"{_QUOTED_TEXT}\z'


def _build_pattern(template: str, delimiter: Column) -> Column:
    return replace(lit(template), lit("~"), delimiter)


def _has_quote(text: Column) -> Column:
    return contains(text, lit('"'))


def split_records(text: Column, delimiter: Column) -> Column:
    """Split text into records, including the header and preserving quotes."""
    quote_aware = regexp_extract_all(text, _build_pattern(_RECORD, delimiter), 1)
    records = when(_has_quote(text), quote_aware).otherwise(split(text, r"\r?\n"))
    return array_remove(records, "")


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into fields and unquote them."""
    prefixed = concat(delimiter, record)
    pattern = _build_pattern(_QUOTED_AND_PLAIN_PART, delimiter)
    quote_aware = zip_with(
        regexp_extract_all(prefixed, pattern, 1),
        regexp_extract_all(prefixed, pattern, 2),
        lambda quoted, unquoted: concat(replace(quoted, lit('""'), lit('"')), unquoted),
    )
    return when(_has_quote(record), quote_aware).otherwise(split(record, delimiter))


def count_fields(record: Column, delimiter: Column) -> Column:
    """Count the fields in a record."""
    pattern = _build_pattern(_QUOTED_AND_PLAIN_PART, delimiter)
    quote_aware = regexp_extract_all(concat(delimiter, record), pattern, 1)
    fields = when(_has_quote(record), quote_aware).otherwise(split(record, delimiter))
    return array_size(fields)


def has_open_quote(record: Column, delimiter: Column) -> Column:
    """Check whether a record ends inside an unclosed quoted field."""
    return _has_quote(record) & regexp_like(
        record, _build_pattern(_UNCLOSED_QUOTE, delimiter)
    )


def detect_delimiter(text: Column) -> Column:
    """Return the delimiter that splits the first record into the most fields."""
    candidates = array(*map(lit, DELIMITERS.values()))

    def count_header_fields(delimiter: Column) -> Column:
        header = call_function(
            "regexp_extract", text, _build_pattern(_FIRST_RECORD, delimiter)
        )
        return let(header, lambda record: count_fields(record, delimiter))

    def select_delimiter(field_counts: Column) -> Column:
        return try_element_at(
            candidates,
            array_position(field_counts, array_max(field_counts)).cast("int"),
        )

    return let(transform(candidates, count_header_fields), select_delimiter)


def delimiter_name(delimiter: Column) -> Column:
    """Map a delimiter to its name: ``semicolon``, ``comma`` or ``tab``."""
    pairs = (
        lit(text)
        for name, character in DELIMITERS.items()
        for text in (character, name)
    )
    return try_element_at(create_map(*pairs), delimiter)


def looks_tabular(
    header_width: Column, matching_count: Column, record_count: Column
) -> Column:
    """Check that the header has at least two fields and most records match its field count."""
    return coalesce(
        (header_width >= 2) & (matching_count * 2 > record_count), lit(False)
    )
