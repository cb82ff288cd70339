"""Strict, schemaless parsing of JSON objects with Spark's built-in parser.

Parsing an object as ``map<string,string>`` accepts any field names, but cannot distinguish ``"12"``
from ``12`` and ignores trailing content. Prefixing every JSON string with a tag before parsing
solves both problems. The first character of a parsed value identifies its JSON type, and an
untagged end marker, which no input can forge, is parsed only if it directly follows the expected
objects.

Parsed maps and values retain their tags; read them with this module's accessors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    nvl2,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    startswith,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from assayer.functions.columns import let
from assayer.functions.values import (
    INTEGER_PATTERN,
    NO_VALUE_BITS,
    STRING_ONLY_BITS,
    matches,
    type_bits,
)

_STRING_TAG = "s"
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?+)'
_END_MARKER = '{"end":"end"}'
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_KIND_BY_FIRST_CHARACTER = f"map('{_STRING_TAG}', 'string', 't', 'boolean', 'f', 'boolean', '[', 'array', '{{', 'object')"


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_STRING_TAG}$1')


def _is_end_marker(parsed: Column) -> Column:
    return isnotnull(try_element_at(parsed, lit("end")))


def _deduplicate_members(members: Column) -> Column:
    keys, count = map_keys(members), size(members)
    indexed = arrays_zip(
        keys.alias("key"), sequence(lit(1), count), map_values(members).alias("value")
    )

    def keep_last_per_key(ordered: Column) -> Column:
        deduped = F.filter(
            ordered, lambda e, i: ~e["key"].eqNullSafe(get(ordered, i + 1)["key"])
        )
        return let(
            deduped, lambda entries: map_from_arrays(entries["key"], entries["value"])
        )

    has_duplicates = size(array_distinct(keys)) < count
    return when(has_duplicates, let(sort_array(indexed), keep_last_per_key)).otherwise(
        members
    )


def parse_object(text: Column) -> Column:
    """Parse exactly one standard JSON object into a map, or return null for any other input.

    For duplicate keys, the last value is kept.
    """
    wrapped = concat(lit("["), _tag_strings(text), lit(f",{_END_MARKER}]"))

    def extract_object(parsed: Column) -> Column:
        is_complete = (array_size(parsed) == 2) & _is_end_marker(get(parsed, 1))
        return when(is_complete, _deduplicate_members(get(parsed, 0)))

    parsed = from_json(wrapped, "array<map<string,string>>", _STANDARD_JSON)
    return when(matches(text, r"\A[ \t\r\n]*+\{"), let(parsed, extract_object))


def parse_document(text: Column) -> Column:
    """Parse exactly one JSON object or array of objects into an array of maps; null otherwise."""
    is_array = matches(text, r"\A[ \t\r\n]*+\[")
    as_array = when(is_array, text).when(
        matches(text, r"\A[ \t\r\n]*+\{"), concat(lit("["), text, lit("]"))
    )
    wrapped = concat(lit("["), _tag_strings(as_array), lit(f",[{_END_MARKER}]]"))

    def extract_objects(parsed: Column) -> Column:
        objects = get(parsed, 0)
        is_complete = (array_size(parsed) == 2) & _is_end_marker(get(get(parsed, 1), 0))
        has_valid_shape = forall(objects, isnotnull) & (
            is_array | (array_size(objects) == 1)
        )
        return when(
            is_complete & has_valid_shape, transform(objects, _deduplicate_members)
        )

    return let(
        from_json(wrapped, "array<array<map<string,string>>>", _STANDARD_JSON),
        extract_objects,
    )


def get_member(members: Column, name: str) -> Column:
    """Look up a member by exact name, returning null if it is missing or JSON null."""
    return try_element_at(members, lit(_STRING_TAG + name))


def plain_name(key: Column) -> Column:
    """Strip the string tag from a parsed object's key."""
    return substr(key, lit(len(_STRING_TAG) + 1))


def kind(value: Column) -> Column:
    """Return the type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    json_type = try_element_at(expr(_KIND_BY_FIRST_CHARACTER), substring(value, 1, 1))
    return coalesce(json_type, nvl2(value, lit("number"), lit("null")))


def string_value(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for other types."""
    return when(startswith(value, lit(_STRING_TAG)), plain_name(value))


def number_value(value: Column) -> Column:
    """Return a JSON number as a double, or null for other types.

    Quotes are removed because the parser quotes numbers that overflow to infinity.
    """
    return when(kind(value) == "number", replace(value, lit('"')).try_cast("double"))


def integer_digits(value: Column) -> Column:
    """Return the text of an integer literal (no fraction or exponent), otherwise null."""
    return when(matches(value, INTEGER_PATTERN), value)


def nested_json(value: Column) -> Column:
    """Return an array or object as untagged JSON text, or null for other types."""
    untagged = regexp_replace(value, f'"{_STRING_TAG}?+{_REST_OF_STRING}', '"$1')
    return when(matches(value, r"\A[\[{]"), untagged)


def as_text(value: Column) -> Column:
    """Return decoded text for strings and JSON text for other values."""
    return coalesce(string_value(value), nested_json(value), value)


def compatible_type_bits(value: Column) -> Column:
    """Return the bitmask of compatible column types; see ``assayer.functions.values``."""
    bits_by_type = {
        "null": NO_VALUE_BITS,
        "boolean": type_bits("boolean"),
        "number": type_bits("double"),
        "string": STRING_ONLY_BITS,
        "array": type_bits("array"),
        "object": type_bits("struct"),
    }
    bits_map = expr(
        f"map({', '.join(f'{k!r}, {bits}' for k, bits in bits_by_type.items())})"
    )
    is_bigint = isnotnull(integer_digits(value).try_cast("bigint"))
    return coalesce(
        when(is_bigint, type_bits("bigint", "double")),
        try_element_at(bits_map, kind(value)),
    )


def content_key(value: Column) -> Column:
    """Return a canonical key to use with ``number_value`` when comparing values for equality.

    Escaping, whitespace and key order are ignored, and 2 equals 2.0. The key is null for numbers,
    except for integers that a double cannot represent exactly.
    """
    as_bigint = integer_digits(value).try_cast("bigint")
    is_lossless = coalesce(
        as_bigint.cast("double").try_cast("bigint") == as_bigint, lit(False)
    )
    canonical_json = coalesce(to_json(try_parse_json(_expand_exponents(value))), value)
    return (
        when(kind(value) == "number", when(~is_lossless, integer_digits(value)))
        .when(matches(value, r"\A[\[{]"), canonical_json)
        .otherwise(value)
    )


def _expand_exponents(json_text: Column) -> Column:
    """Expand large numbers in scientific notation, since the parser writes 10000000.0 as 1.0E7."""

    def expand_token(token: Column) -> Column:
        large_number = when(matches(token, r"\A[0-9.]++E[0-9]"), token)
        return coalesce(large_number.try_cast("decimal(38,10)").cast("string"), token)

    tokens = regexp_extract_all(
        json_text, lit(rf'"{_REST_OF_STRING}|[0-9.E]++|[^"0-9]++'), 0
    )
    expanded = array_join(transform(tokens, expand_token), "")
    return when(matches(json_text, "[0-9]E[0-9]"), expanded).otherwise(json_text)
