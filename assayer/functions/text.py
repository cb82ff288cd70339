"""Column expressions for decoding bytes, cleaning text and splitting lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    decode,
    encode,
    is_valid_utf8,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Well-formed UTF-8 byte sequences per RFC 3629, with each byte decoded as one character.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
_VALID_RUN_OR_BAD_BYTE = f"(?s)((?:{'|'.join(_UTF8_SEQUENCES)})++)|."
_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n|\n|\r|\z)"


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def decode_text(content: Column) -> Column:
    """Decode binary content as UTF-8, dropping invalid bytes."""
    repaired = regexp_replace(
        decode(content, "ISO-8859-1"), _VALID_RUN_OR_BAD_BYTE, "$1"
    )
    valid_bytes = when(is_utf8(content), content).otherwise(
        encode(repaired, "ISO-8859-1")
    )
    return valid_bytes.cast("string")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM)."""
    return regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return regexp_like(text, lit(f"[^{WHITE_SPACE}]"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def split_lines(text: Column) -> Column:
    """Split on LF, CRLF or CR, keeping blank lines. A trailing line break adds no extra line."""
    return regexp_extract_all(text, lit(_LINE), 1)


def nonblank_lines(text: Column) -> Column:
    """Split on LF, strip each line and drop empty lines."""
    return array_remove(transform(split(text, "\n"), strip), "")
