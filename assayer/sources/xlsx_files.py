"""Read XLSX uploads. Only the first sheet is read, with its first row as the header."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    inline_outer,
    isnotnull,
    lit,
    when,
)

from assayer.execution import evaluate_once
from assayer.sources.decoding import Decoder, decode_files
from assayer.sources.uploads import filter_by_format

_CELLS_SCHEMA = "array<struct<row_no:bigint,position:int,data_type:string,text:string>>"

# Maximum sheet dimensions allowed by the XLSX format.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384


def _read_xml(archive: zipfile.ZipFile, member: str) -> Element:
    return ElementTree.fromstring(archive.read(member))


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[Element]:
    """Stream ``tag`` elements from an archive member, discarding each after use to limit memory."""
    ancestors = []
    with archive.open(member) as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                ancestors.append(element)
            elif ancestors.pop().tag.rpartition("}")[2] == tag:
                yield element
                ancestors[-1].remove(element)


def _read_relationships(archive: zipfile.ZipFile, member: str) -> dict[str, str]:
    """Return an archive member's relationship targets, keyed by both relationship id and type."""
    folder, name = posixpath.split(member)
    targets = {}
    for relation in _read_xml(archive, posixpath.join(folder, "_rels", f"{name}.rels")):
        target = posixpath.normpath(
            posixpath.join(folder, relation.get("Target"))
        ).lstrip("/")
        targets[relation.get("Id")] = targets[
            posixpath.basename(relation.get("Type"))
        ] = target
    return targets


def _extract_rich_text(element: Element) -> str:
    runs = element.findall("{*}t") + element.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell(cell: Element, shared: list[str]) -> tuple[str, str] | None:
    cell_type = cell.get("t", "n")
    inline_string = cell.find("{*}is")
    raw_value = cell.findtext("{*}v")
    if inline_string is not None:
        return "string", _extract_rich_text(inline_string)
    if not raw_value:
        return None
    if cell_type == "n":
        number = Decimal(raw_value)
        is_bigint = (
            number.is_finite() and -(2**63) <= number < 2**63 and number == int(number)
        )
        return ("bigint", str(int(number))) if is_bigint else ("double", raw_value)
    if cell_type == "b":
        return "boolean", "true" if raw_value in ("1", "true") else "false"
    return "string", shared[int(raw_value)] if cell_type == "s" else raw_value


def iter_sheet_cells(data: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Yield the row, column, type and text of each populated cell in the first sheet."""
    archive = zipfile.ZipFile(io.BytesIO(data))
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    first_sheet = _read_xml(archive, workbook_path).findall("{*}sheets/{*}sheet")[0]
    (sheet_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    strings_path = relationships.get("sharedStrings")
    shared = (
        [
            _extract_rich_text(item)
            for item in _iter_elements(archive, strings_path, "si")
        ]
        if strings_path
        else []
    )
    row_no = 0
    for row in _iter_elements(archive, relationships[sheet_id], "row"):
        row_no = int(row.get("r", row_no + 1))
        position = 0
        for cell in row:
            position = _parse_column_number(cell.get("r", "")) or position + 1
            if not (0 < row_no <= _MAX_ROWS and 0 < position <= _MAX_COLUMNS):
                raise ValueError("A cell lies outside the sheet")
            if value := _parse_cell(cell, shared):
                yield row_no, position, *value


def decode_table(data: bytes, with_rows: bool = True) -> dict:
    """Decode a workbook to ``FILE_TABLE_SCHEMA``, up to the last populated row and column.

    If ``with_rows`` is false, only sheet metadata is returned and empty header cells are null.
    """
    rows: list[list[str | None]] = [[]]
    types_by_position: dict[int, set[str]] = {}
    for row_no, position, data_type, text in iter_sheet_cells(data):
        rows.extend([] for _ in range(row_no - len(rows)))
        row = rows[row_no - 1]
        row.extend([None] * (position - len(row)))
        row[position - 1] = text
        if row_no > 1:
            types_by_position.setdefault(position, set()).add(data_type)

    def infer_column_type(position: int) -> str:
        cell_types = types_by_position.get(position, set())
        if cell_types == {"bigint", "double"}:
            return "double"
        return cell_types.pop() if len(cell_types) == 1 else "string"

    num_columns = max(map(len, rows))
    header = rows[0] + [None] * (num_columns - len(rows[0]))
    return {
        "column_names": [name or "" for name in header] if with_rows else header,
        "column_types": [
            infer_column_type(position) for position in range(1, num_columns + 1)
        ],
        "row_count": len(rows) - 1,
        "rows": rows[1:] if with_rows else None,
    }


def read_cells(uploads: DataFrame) -> DataFrame:
    """Read the cells below each workbook's header, with one ``failed`` row per unreadable file."""
    decoder = Decoder(lambda data: list(iter_sheet_cells(data)), _CELLS_SCHEMA)
    decoded = decode_files(lit("xlsx"), col("content"), xlsx=decoder)
    sheets = evaluate_once(filter_by_format(uploads, "xlsx"), decoded=decoded)
    sheets = evaluate_once(
        sheets,
        header=F.filter("decoded.xlsx", lambda cell: cell["row_no"] == 1),
        failed=isnotnull("decoded.error"),
    )
    data_cells = F.filter("decoded.xlsx", lambda cell: cell["row_no"] > 1)
    cells = sheets.select("upload_id", "header", "failed", inline_outer(data_cells))
    header_index = array_position("header.position", col("position")).cast("int") - 1
    is_number = col("data_type").isin("bigint", "double")
    return cells.filter(isnotnull("row_no") | col("failed")).select(
        "upload_id",
        "row_no",
        "position",
        get("header.text", header_index).alias("column_name"),
        when(is_number, col("text").try_cast("double")).alias("number_value"),
        when(~is_number, col("text")).alias("text_value"),
        "failed",
    )
