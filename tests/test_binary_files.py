"""Tests for PDF, XLSX and Parquet uploads, and for loading all formats into one table."""

import html
import io
import re
import tracemalloc
import zipfile
import zlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayer.operators.validation import Policy, column_types, screen, validate
from assayer.plans.intake import load_cells
from assayer.queries import uploads as queries
from assayer.queries.tables import ANALYSIS_SCHEMA
from assayer.sources import parquet_files, pdf_files, pdf_text, xlsx_files
from assayer.storage.tables import Table
from tests import brute_force as brute
from tests.made_up_files import (
    PRICE_WORKBOOK,
    make_parquet,
    make_pdf,
    make_uploads_df,
    make_workbook,
)
from tests.support import NAN, assert_rows_equal, collect_by_key, read_table_rows

FIRST_PAGE = (
    rb"BT /F1 11 Tf 14 TL 50 780 Td ( one ) Tj 30 0 Td (\(a (b) c\)) Tj % (comment) Tj"
    b"\n"
    rb"0 -14 Td [(tw) -250 (o \351\200)] TJ T* (  ) Tj T* <7468 726565> Tj (four\\) ' ET"
)


def page(text):
    return b"BT 50 780 Td (%b) Tj ET" % text


def load_uploaded_files(sf_dir, extension):
    return {
        row["upload_id"]: row["content"]
        for row in read_table_rows(sf_dir, "uploads")
        if row["content"] is not None
        and brute.get_extension(row["filename"]) == extension
    }


def test_reads_pdf_lines(spark):
    document = make_pdf(FIRST_PAGE, None, page(b"endobj endstream"))
    uploads = make_uploads_df(
        spark,
        ("a.PDF", document),
        ("b.pdf", make_pdf(b"50 50 300 200 re S", compress=True)),
        ("c.pdf", document[:200]),
        ("d.pdf", b""),
        ("e.pdf", None),
    )
    assert_rows_equal(
        pdf_files.read_lines(uploads),
        [
            (1, 0, 1, "one (a (b) c)", None),
            (1, 1, 1, "two é€", None),
            (1, 2, 1, "three", None),
            (1, 3, 1, "four\\", None),
            (1, 4, 3, "endobj endstream", None),
            (3, None, None, None, "PDF Processing Error"),
            (4, None, None, None, "PDF Processing Error"),
        ],
    )


def test_pdf_page_limit_and_custom_decoder(spark):
    uploads = make_uploads_df(
        spark, ("a.pdf", make_pdf(*[page(b"x")] * 7, compress=True))
    )
    assert pdf_files.read_lines(uploads).count() == 7
    assert pdf_files.read_lines(uploads, max_pages=5).count() == 5
    lines = pdf_files.read_lines(
        uploads, decoder=lambda data: [[], [data[:4].decode()]]
    )
    assert_rows_equal(lines, [(1, 0, 2, "%PDF", None)])


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7])
def test_parses_pdf_tokens_across_chunk_boundaries(monkeypatch, chunk_bytes):
    expected = list(pdf_text.page_lines(make_pdf(FIRST_PAGE)))
    monkeypatch.setattr(pdf_text, "CHUNK_BYTES", chunk_bytes)
    assert list(pdf_text.page_lines(make_pdf(FIRST_PAGE, compress=True))) == expected


def test_pdf_page_decompression_uses_bounded_memory():
    document = make_pdf(b" " * (32 << 20) + page(b"end"), compress=True)
    tracemalloc.start()
    lines = list(pdf_text.page_lines(document))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lines == [["end"]] and peak_bytes < 8 << 20


def test_pdf_query_preserves_letter_order_per_page(spark, sf_dir):
    def extract_letters(text):
        return "".join(re.findall("[A-Za-z]", text))

    actual = {upload_id: {} for upload_id in load_uploaded_files(sf_dir, "pdf")}
    for row in queries.read_pdf_lines(spark, sf_dir).orderBy("line_number").collect():
        pages = actual[row.upload_id]
        pages[row.page] = pages.get(row.page, "") + (
            row.error or extract_letters(row.text)
        )
    for upload_id, content in load_uploaded_files(sf_dir, "pdf").items():
        if b"%%EOF" not in content:
            assert actual[upload_id] == {None: "PDF Processing Error"}
            continue
        objects = dict(re.findall(rb"(\d+) 0 obj(.*?)endobj", content, re.S))
        page_ids = re.findall(rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", content)[1])
        for page_number, page_id in enumerate(page_ids, start=1):
            content_object = objects[
                re.search(rb"/Contents (\d+)", objects[page_id])[1]
            ]
            header, stream = re.search(
                rb"(.*?)stream\n(.*)endstream", content_object, re.S
            ).groups()
            try:
                decompressed = zlib.decompress(stream) if b"Flate" in header else stream
            except zlib.error:
                decompressed = b""
            strings = re.findall(
                r"\(([^)]*)\)", re.sub(r"\\.", "", decompressed.decode("latin-1"))
            )
            assert actual[upload_id].pop(page_number, "") == extract_letters(
                "".join(strings)
            )
        assert not actual[upload_id]


def test_reads_workbook_cells(spark):
    uploads = make_uploads_df(
        spark,
        ("a.xlsx", PRICE_WORKBOOK),
        ("b.xlsx", make_workbook("")),
        ("c.XLSX", b"PK"),
    )
    assert_rows_equal(
        xlsx_files.read_cells(uploads),
        [
            (1, 2, 1, "item", None, " a & b ", False),
            (1, 2, 2, "price", 2.5, None, False),
            (1, 4, 2, "price", 3.0, None, False),
            (1, 4, 27, None, None, "true", False),
            (3, None, None, None, None, None, True),
        ],
    )
    assert_rows_equal(
        validate(uploads).drop("format", "details"),
        [(1, True, 3, 27), (2, True, 0, 0), (3, False, None, None)],
    )


def test_xlsx_query_returns_first_sheet_cells(spark, sf_dir):
    def extract_text(xml):
        return html.unescape(re.sub("<.*?>", "", xml))

    expected = []
    for upload_id, content in load_uploaded_files(sf_dir, "xlsx").items():
        if not zipfile.is_zipfile(io.BytesIO(content)):
            expected.append((upload_id, None, None, None, None))
            continue
        read_entry = zipfile.ZipFile(io.BytesIO(content)).read
        rel_id = re.search(rb'r:id="(\w+)"', read_entry("xl/workbook.xml"))[1]
        target = re.search(
            rb'Id="%b".*?Target="(.*?)"' % rel_id,
            read_entry("xl/_rels/workbook.xml.rels"),
        )
        sheet = read_entry(f"xl/{target[1].decode()}").decode()
        for column_letter, row, attributes, cell_xml in re.findall(
            r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet, re.S
        ):
            text = extract_text(cell_xml)
            if 't="s"' in attributes:
                shared_strings = read_entry("xl/sharedStrings.xml").decode()
                text = extract_text(
                    re.findall("<si>(.*?)</si>", shared_strings, re.S)[int(text)]
                )
            elif 't="b"' in attributes:
                text = "true" if text == "1" else "false"
            value = (
                (None, text)
                if re.search('t="[^n]', attributes)
                else (float(text), None)
            )
            expected += [(upload_id, int(row), ord(column_letter) - 64, *value)] * (
                row != "1"
            )
    assert_rows_equal(
        queries.read_xlsx_rows(spark, sf_dir).drop("column_name", "failed"), expected
    )


def test_column_types_of_binary_files(spark):
    arrow_types = {
        "tinyint": pa.int8(),
        "int": pa.int32(),
        "float": pa.float32(),
        "binary": pa.binary(),
        "decimal": pa.decimal128(9, 2),
        "timestamp": pa.timestamp("ms", "UTC"),
        "array": pa.list_(pa.int8()),
        "map": pa.map_(pa.string(), pa.int8()),
    }
    rows_xml = f"<row><c><v>7</v></c></row><row><c><v>{2**63 - 1}</v></c><c><v>{2**63}</v></c></row>"
    empty_parquet = make_parquet(
        **{name: pa.array([], dtype) for name, dtype in arrow_types.items()}
    )
    uploads = make_uploads_df(
        spark,
        ("a.parquet", empty_parquet),
        ("b.xlsx", make_workbook(rows_xml)),
        ("c.xlsx", b"PK"),
    )
    expected = [
        (1, "parquet", position, name, name)
        for position, name in enumerate(arrow_types, 1)
    ]
    expected += [(2, "xlsx", 1, "7", "bigint"), (2, "xlsx", 2, None, "double")]
    assert_rows_equal(column_types(uploads), expected)


def test_parquet_columns_are_matched_by_name_and_type(spark):
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 5)
    uploads = make_uploads_df(
        spark,
        (
            "a.parquet",
            make_parquet(
                feature2=[2**60 + 1, None],
                timestamp=pa.array(
                    [timestamp.replace(tzinfo=UTC), None], pa.timestamp("ns", "+02:00")
                ),
                value=[Decimal("1.10"), None],
                label=pa.array([0.5, NAN], pa.float32()),
                transactions=pa.array(["a", "a"]).dictionary_encode(),
            ),
        ),
        (
            "b.parquet",
            make_parquet(
                timestamp=["2021-01-01"], Value=[1], label=[True], transactions=[1]
            ),
        ),
        ("c.parquet", make_parquet(value=pa.array([], pa.float64()))),
        ("d.parquet", make_parquet(value=[1])[:-3]),
    )
    assert_rows_equal(
        parquet_files.read_rows(uploads, ANALYSIS_SCHEMA),
        [
            (1, 0, False, timestamp, 1.1, 0.5, None, 2.0**60, "a"),
            (1, 1, False, None, None, NAN, None, None, "a"),
            (2, 0, False, *[None] * 6),
            (4, None, True, *[None] * 6),
        ],
    )


def test_parquet_query_matches_pyarrow(spark, sf_dir):
    actual = queries.read_parquet_uploads(spark, sf_dir)
    expected = []
    for upload_id, content in load_uploaded_files(sf_dir, "parquet").items():
        try:
            rows = pq.read_table(io.BytesIO(content)).to_pylist()
        except pa.ArrowException:
            expected.append((upload_id, None, True, *[None] * 6))
            continue
        for row_index, row in enumerate(rows):
            expected.append(
                (upload_id, row_index, False, *map(row.get, actual.columns[3:]))
            )
    assert_rows_equal(actual, expected)


def test_upload_policy_enforces_formats_and_size_limit(spark):
    uploads = make_uploads_df(
        spark,
        ("a.xlsx", PRICE_WORKBOOK),
        ("b.xlsx", b"PK"),
        ("c.xlsx", b" " * 9000),
        ("d.csv", b"a"),
    )
    outcomes = screen(uploads, Policy(("xlsx",), max_bytes=8999)).select(
        "upload_id", "outcome"
    )
    assert_rows_equal(
        outcomes,
        enumerate(["accepted", "invalid_content", "too_large", "type_not_allowed"], 1),
    )


def test_validation_details_report_schema_or_error(spark):
    results = collect_by_key(
        validate(make_uploads_df(spark, ("a.csv", b"n\n1"), ("b.csv", b'n\n"'))),
        "upload_id",
    )
    assert results[1].details == '[{"name":"n","type":"int"}]'
    assert results[2].details == "A quote is never closed"


def test_loads_all_formats_as_typed_cells_without_duplicates(spark, tmp_path):
    uploads = make_uploads_df(
        spark,
        ("a.txt", b"n;ok\n007;TRUE\n"),
        ("b.json", b'{"n": 1.5, "tags": ["s"]}\nbroken\n'),
        ("c.json", b"[1,"),
        ("d.pdf", make_pdf(page(b"hello"))),
        (
            "e.xlsx",
            make_workbook("<row><c><v>1</v></c></row><row><c><v>2</v></c></row>"),
        ),
        ("f.parquet", make_parquet(day=[date(2021, 3, 14)])),
        ("g.xlsx", b"corrupt"),
    )
    cells_table = Table(spark, str(tmp_path))
    load_cells(uploads.filter("upload_id < 3"), cells_table)
    load_cells(uploads, cells_table)
    nulls = (None,) * 5
    midnight = datetime(2021, 3, 14)
    assert_rows_equal(
        cells_table.read().drop("record_no", "position"),
        [
            (1, "delimited", "n", "int", "007", 7, 7.0, None, None, None),
            (1, "delimited", "ok", "boolean", "TRUE", None, None, True, None, None),
            (2, "json_lines", "n", "double", "1.5", None, 1.5, None, None, None),
            (2, "json_lines", "tags", "array", '["s"]', *nulls),
            (
                2,
                "json_lines",
                None,
                None,
                "broken",
                *nulls[1:],
                "Line 1 is not one JSON object",
            ),
            (3, "text", "text_content", "string", "[1,", *nulls),
            (4, "pdf", "line_number", "bigint", "0", 0, 0.0, None, None, None),
            (4, "pdf", "text", "string", "hello", *nulls),
            (5, "xlsx", "1", "bigint", "2", 2, 2.0, None, None, None),
            (
                6,
                "parquet",
                "day",
                "date",
                "2021-03-14",
                None,
                None,
                None,
                midnight,
                None,
            ),
            (7, "xlsx", None, None, *nulls, "File is not a zip file"),
        ],
    )
