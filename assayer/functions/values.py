"""Number and timestamp parsing, and type inference for string columns.

Spark's casts trim their input and accept formats such as ``NaN``, ``1d`` or a time zone suffix,
so every cast here is guarded by a regex. These expressions never raise on malformed input.

Type inference represents a value's compatible types as a bitmask. A column's mask is the bitwise
AND of its values' masks, so it can be aggregated in any order across partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    negative,
    regexp_like,
    regexp_substr,
    substring,
    try_element_at,
    when,
)

from assayer.functions.text import strip

INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_OR_TIME = rf"\A{_DATE}(?:{_CLOCK}(?:\.[0-9]++)?)?\z"
_MICROSECOND_TIME = rf"\A{_DATE}{_CLOCK}(?:\.[0-9]{{1,6}})?\z"
_LEADING_DAY = r"\A(?!0000)[0-9]{4}(?:(?:-[0-9]{1,2}){2}(?=[ T]|\z)|(?:-[0-9]{1,2})?\z)"

# Candidate types, most specific first. Only JSON values can be arrays or structs.
TEXT_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")
TYPE_BITS = {
    name: 1 << bit for bit, name in enumerate((*TEXT_TYPES, "array", "struct"))
}
NUMERIC_TYPES = ("int", "bigint", "double")

NO_VALUE_BITS = -1
STRING_ONLY_BITS = 0


def type_bits(*type_names: str) -> int:
    """Return the bitmask for the given types."""
    return sum(TYPE_BITS[name] for name in type_names)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the text contains a match for the regex."""
    return regexp_like(text, lit(pattern))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a double; null if invalid."""
    return when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, type_name: str) -> Column:
    """Parse optionally signed ASCII digits as an integer type; null if invalid or out of range."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast(type_name))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid.

    Also accepts a ``T`` separator and up to six fractional digits.
    """
    return when(matches(text, _MICROSECOND_TIME), text.try_cast("timestamp_ntz"))


def parse_leading_date(text: Column) -> Column:
    """Leniently parse the date at the start of the text; null if there is none.

    Month and day may be single digits, and anything after a space or ``T`` is ignored. A year or
    year-month alone resolves to the first day of that period.
    """
    return regexp_substr(strip(text), lit(_LEADING_DAY)).try_cast("date")


def compatible_type_bits(text: Column) -> Column:
    """Return the type bitmask for untrimmed text. Null and empty strings match every type."""
    as_bigint = text.try_cast("bigint")
    integer_bits = (
        when(
            as_bigint.between(-(2**31), 2**31 - 1), type_bits("int", "bigint", "double")
        )
        .when(isnotnull(as_bigint), type_bits("bigint", "double"))
        .otherwise(type_bits("double"))
    )
    datetime_bits = (
        when(isnull(substring(text, 1, 10).try_cast("date")), STRING_ONLY_BITS)
        .when(length(text) == 10, type_bits("date", "timestamp"))
        .otherwise(type_bits("timestamp"))
    )
    return (
        when(coalesce(text, lit("")) == "", NO_VALUE_BITS)
        .when(matches(text, INTEGER_PATTERN), integer_bits)
        .when(matches(text, DECIMAL_PATTERN), type_bits("double"))
        .when(matches(text, _DATE_OR_TIME), datetime_bits)
        .when(matches(text, r"(?i)\A(?:true|false)\z"), type_bits("boolean"))
        .otherwise(STRING_ONLY_BITS)
    )


def has_type_bit(bits: Column, type_name: str) -> Column:
    """Check whether the bitmask includes the given type."""
    return bits.bitwiseAND(TYPE_BITS[type_name]) != 0


def first_type(bits: Column) -> Column:
    """Return the bitmask's most specific type, or ``string`` if it is 0 or ``NO_VALUE_BITS``."""
    lowest_bit = when(bits > 0, bits.bitwiseAND(negative(bits)))
    name_by_bit = expr(
        f"map({', '.join(f'{bit}, {name!r}' for name, bit in TYPE_BITS.items())})"
    )
    return coalesce(try_element_at(name_by_bit, lowest_bit), lit("string"))


def infer_common_type(
    items: Column, get_type_bits: Callable[[Column], Column]
) -> Column:
    """Infer the most specific type compatible with all array elements from their bitmasks."""

    def intersect_types(acc: Column, item: Column) -> Column:
        return when(acc == STRING_ONLY_BITS, acc).otherwise(
            acc.bitwiseAND(get_type_bits(item))
        )

    return aggregate(items, lit(NO_VALUE_BITS), intersect_types, first_type)
