"""Extract text from simple PDFs: classic xref table, uncompressed or Flate streams, WinAnsi fonts.

This is the default page decoder for ``pdf_files``, which also accepts a custom decoder.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

CHUNK_BYTES = 1 << 20

_TOKEN_PATTERN = re.compile(
    rb"%[^\r\n]*|<<|<[0-9A-Fa-f\s]*(?:>|\Z)|\(|/?[^\s()<>\[\]/%]+|/"
)
_NUMBER_PATTERN = re.compile(rb"[+-]?(?:\d+\.?\d*|\.\d+)")
_ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", re.S)
_PARENTHESIS_PATTERN = re.compile(rb"\\.|[()]", re.S)
_OBJECT_PATTERN = re.compile(rb"\s*\d+\s+\d+\s+obj(.*?)(?:stream\r?\n|endobj)", re.S)
_XREF_SECTION_PATTERN = re.compile(rb"\s*xref(.*?)trailer(.*?)startxref", re.S)

# Backslash escape letters and the control characters they represent.
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}


def _get_object_refs(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced by a dictionary key."""
    match = re.search(rb"/%b\s*(\[[^\]]*\]|\d+\s+\d+\s+R)" % key, dictionary)
    return [
        int(number)
        for number in re.findall(rb"(\d+)\s+\d+\s+R", match[1] if match else b"")
    ]


class _PdfDocument:
    def __init__(self, data: bytes) -> None:
        self._data = data
        self._offsets: dict[int, int] = {}
        trailers: dict[int, bytes] = {}
        xref_match = re.match(rb"startxref\s+(\d+)", data[data.rfind(b"startxref") :])
        while xref_match and int(xref_match[1]) not in trailers:
            trailers[int(xref_match[1])] = trailer = self._read_offsets(
                int(xref_match[1])
            )
            xref_match = re.search(rb"/Prev\s+(\d+)", trailer)
        self._trailer = b"".join(trailers.values())
        if not trailers or b"/Encrypt" in self._trailer:
            raise ValueError("The PDF is cut off or encrypted")

    def _read_offsets(self, start: int) -> bytes:
        section = _XREF_SECTION_PATTERN.match(self._data, start)
        if not section:
            raise ValueError("The PDF has no classic table of objects")
        number = 0
        for first_field, entry_type in re.findall(rb"(\d+) +\d+ *([nf]?)", section[1]):
            if entry_type == b"n":
                self._offsets.setdefault(number, int(first_field))
            number = number + 1 if entry_type else int(first_field)
        return section[2]

    def _object(self, number: int) -> re.Match[bytes]:
        match = _OBJECT_PATTERN.match(
            self._data, self._offsets.get(number, len(self._data))
        )
        if not match:
            raise ValueError(f"Object {number} of the PDF is missing")
        return match

    def pages(self) -> Iterator[bytes]:
        catalog = self._object(_get_object_refs(self._trailer, b"Root")[0])[1]
        stack = _get_object_refs(catalog, b"Pages")
        visited = set()
        while stack:
            number = stack.pop()
            node = self._object(number)[1]
            if b"/Kids" not in node:
                yield node
            elif number not in visited:
                visited.add(number)
                stack.extend(reversed(_get_object_refs(node, b"Kids")))

    def content(self, page: bytes) -> Iterator[bytes]:
        """Yield a page's streams in chunks, so memory use is independent of decompressed size."""
        for number in _get_object_refs(page, b"Contents"):
            yield from self._stream(number)
            yield b"\n"

    def _stream(self, number: int) -> Iterator[bytes]:
        match = self._object(number)
        length_refs = _get_object_refs(match[1], b"Length")
        length_text = (
            self._object(length_refs[0])[1]
            if length_refs
            else match[1].split(b"/Length")[1]
        )
        raw = self._data[
            match.end() : match.end() + int(re.findall(rb"\d+", length_text)[0])
        ]
        if b"/Filter" not in match[1]:
            yield raw
            return
        decompressor = zlib.decompressobj()
        while chunk := decompressor.decompress(raw, CHUNK_BYTES):
            raw = decompressor.unconsumed_tail
            yield chunk
        if not decompressor.eof:
            raise ValueError("The stream is cut off")


def _unescape(escape: re.Match[bytes]) -> bytes:
    octal, letter = escape.groups(b"")
    return (
        bytes([int(octal, 8) % 256]) if octal else _CONTROL_ESCAPES.get(letter, letter)
    )


def _find_string_end(content: bytes, start: int) -> int:
    """Return the offset just past a string literal, or the content length if it is unterminated."""
    depth = 1
    for match in _PARENTHESIS_PATTERN.finditer(content, start):
        depth += (match[0] == b"(") - (match[0] == b")")
        if depth == 0:
            return match.end()
    return len(content)


def _iter_raw_tokens(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield raw tokens. A token at the end of a chunk is buffered, as it may continue in the next."""
    partial_token = b""
    for chunk in chunks:
        content = partial_token + chunk
        partial_token = b""
        end = 0
        while match := _TOKEN_PATTERN.search(content, end):
            end = (
                _find_string_end(content, match.end())
                if match[0] == b"("
                else match.end()
            )
            if end == len(content):
                partial_token = content[match.start() :]
            else:
                yield content[match.start() : end]
    if partial_token.startswith(b"("):
        raise ValueError("A string is never closed")


def _tokenize(chunks: Iterable[bytes]) -> Iterator[str | float | bytes]:
    """Yield strings as ``str``, numbers as ``float``, and operators and names as ``bytes``."""
    for token in _iter_raw_tokens(chunks):
        if token.startswith(b"("):
            yield _ESCAPE_PATTERN.sub(_unescape, token[1:-1]).decode(
                "cp1252", "replace"
            )
        elif token.startswith(b"<") and token.endswith(b">"):
            digits = b"".join(token[1:-1].split()).decode()
            yield bytes.fromhex(digits + "0" * (len(digits) % 2)).decode(
                "cp1252", "replace"
            )
        elif not token.startswith(b"%"):
            yield float(token) if _NUMBER_PATTERN.fullmatch(token) else token


def _extract_text_lines(content: Iterable[bytes]) -> list[str]:
    lines: list[list[str]] = []
    operands: list[str | float] = []
    current_y = 0.0
    leading = 1.0
    last_text_y = float("inf")
    for token in _tokenize(content):
        if not isinstance(token, bytes):
            operands.append(token)
            continue
        if token in (b"BT", b"Tm"):
            current_y = operands[-1] if token == b"Tm" else 0.0
        elif token in (b"Td", b"TD"):
            current_y += operands[-1]
        elif token in (b"T*", b"'", b'"'):
            current_y -= leading
        if token in (b"TL", b"TD"):
            leading = abs(operands[-1]) or leading
        if token in (b"Tj", b"TJ", b"'", b'"'):
            if current_y < last_text_y:
                lines.append([])
            lines[-1].extend(
                operand for operand in operands if isinstance(operand, str)
            )
            last_text_y = current_y
        operands = []
    return ["".join(fragments) for fragments in lines]


def page_lines(data: bytes) -> Iterator[list[str]]:
    """Yield the lines of each page in order, or an empty list for a page that cannot be decoded."""
    document = _PdfDocument(data)
    for page in document.pages():
        try:
            yield _extract_text_lines(document.content(page))
        except (ValueError, IndexError, TypeError, zlib.error):
            yield []
