"""Synthetic test files, many of them deliberately malformed."""

import io
import json
import random
import zipfile
import zlib
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from assayer.execution import create_local_df

UPLOADS_SCHEMA = "upload_id bigint, filename string, job_type string, uploaded_at timestamp_ntz, content binary"

# This timestamp falls in a DST gap, so it does not exist in the test session's time zone.
UPLOAD_TIME = datetime(2021, 3, 14, 2, 30)

# Synthetic boundary values, both matching and non-matching, for every type inference rule.
EDGE_CASE_VALUES = (
    "0|+7|-0|007|2147483647|2147483648|-2147483648|9223372036854775808|1.5|.5|5.|1e3|-1E-2|1e|.|"
    "NaN|Infinity|1d| 7|7 |0x1F|٣|TRUE|false|yes|2020-02-29|2021-02-29|0000-01-01|2021-1-05|"
    "2021-03-14 02:30:00|2021-03-14T02:30:00.1234567|2021-03-14 24:00:00|2021-03-14 02:30|"
    "2021-03-14 02:30:00Z|null|é|"
).split("|")

# Synthetic JSON samples, both valid and malformed.
EDGE_CASE_JSON = (
    "{}",
    ' {"value": 1} ',
    '{"value": 1} x',
    '{"value": 1}{"value": 2}',
    '{"value": 1},{"value": 2}',
    '{"value": 1}]',
    '{"value": 1},{"end":"end"}]',
    '[{"value": 1}],[{"end":"end"}]]',
    '{"value": 1, "value": "two", "label": "1", "label": 2}',
    '{"value": 1, "value": null}',
    '{"nested": {"a": 1, "a": 2}, "value": 2.50}',
    '{"value": NaN}',
    '{"value": "NaN"}',
    '{"value": -Infinity}',
    '{"value": 01}',
    '{"value": 1,}',
    "{'value': 1}",
    '{"value": 1 /* note */}',
    '{"value": 1e2, "label": -0.0, "feature1": 12345678901234567890123, "feature2": 1E-3}',
    '{"transactions": 17}',
    '{"transactions": -0}',
    '{"transactions": 1.0}',
    '{"transactions": true, "label": [], "feature1": {}}',
    '{"transactions": "s\\"\\\\ \\u00e9\\ud83d\\ude00 \\n:\\":"}',
    '{"transactions": "raw\ttab"}',
    '{"transactions": "bad \\x escape"}',
    '{"transactions": "", "timestamp": ""}',
    '{"timestamp": "2021-03-14T02:30:00.123456"}',
    '{"timestamp": "2021-03-14 02:30:00.1234567"}',
    '{"timestamp": "2021-02-30 00:00:00"}',
    '{"timestamp": "2021-03-14"}',
    '{"timestamp": 20210314}',
    '{"\\u0076alue": 3, "Value": 4, "": 5, "a.b": 6, "end": "end"}',
    '{"same": {"a": [2, "x"], "b": 10000000}}',
    '{"same": {"b": 1e7, "a": [2.0, "\\u0078"]}}',
    '{"big": 9007199254740992}',
    '{"big": 9007199254740993}',
    '{"big": 9007199254740992.0}',
    '{"mixed": 2}',
    '{"mixed": 2.0}',
    '{"mixed": "2"}',
    '{"mixed": 0}',
    '{"mixed": ""}',
    '{"mixed": true}',
    '{"mixed": "true"}',
    "[]",
    "[{}]",
    "[{}, null]",
    "[{}, 1]",
    '[{}, ""]',
    "[{}, []]",
    "[[{}]]",
    "null",
    '"text"',
    "\N{BYTE ORDER MARK}{}",
    "\N{NO-BREAK SPACE}",
    "",
)


def make_uploads_df(spark, *files):
    """Build an uploads DataFrame from (filename, content) pairs, with IDs starting at 1."""
    rows = [
        (upload_id, name, None, UPLOAD_TIME, content)
        for upload_id, (name, content) in enumerate(files, 1)
    ]
    return create_local_df(spark, rows, UPLOADS_SCHEMA)


def corrupt_text(text, rng):
    """Delete a random character or replace it with a JSON syntax character."""
    position = rng.randrange(len(text) + 1)
    replacement = rng.choice(['"', "\\", ",", "}", "]", "{", ""])
    return text[:position] + replacement + text[position + 1 :]


def generate_fuzzed_json_lines(count=400):
    rng = random.Random(1)
    seed_texts = [
        text for text in EDGE_CASE_JSON if "ud83d" not in text and "nested" not in text
    ]
    return [
        *EDGE_CASE_JSON,
        *(corrupt_text(rng.choice(seed_texts), rng) for _ in range(count)),
    ]


def generate_fuzzed_uploads(count=150):
    """Generate upload rows with random CSV and JSON, invalid UTF-8 and edge-case filenames."""
    rng, files = random.Random(2), []
    fragments = [
        *'""",,,;;\t\n\n\r ab1',
        "\r\n",
        '""',
        "\N{BYTE ORDER MARK}",
        "\ufffd",
        "\x85",
        "~",
    ]
    invalid_utf8 = [
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xf4\x90\x80\x80",
    ]
    for _ in range(count):
        noise = [
            fragment.encode()
            for fragment in rng.choices(fragments, k=rng.randrange(30))
        ]
        noise.insert(len(noise) // 2, rng.choice(invalid_utf8 + [b""] * 20))
        files.append((rng.choice(["a.csv", "b.CSV", "c.txt", "d"]), b"".join(noise)))

        names = rng.choices(["item name", "unit.price", "count", "", "x"], k=2)
        names += rng.sample(["item name", "unit.price", "count"], rng.choice([2, 3]))
        value_pools = [rng.sample(EDGE_CASE_VALUES, 2) for _ in names]
        rows = [
            names,
            *(
                [rng.choice(pool) for pool in value_pools]
                for _ in range(rng.randrange(4))
            ),
        ]
        delimiter = rng.choice(";,\t")
        text = rng.choice(["\n", "\r\n"]).join(map(delimiter.join, rows))
        files.append(("table.csv", text.encode()))

        lines = rng.sample(EDGE_CASE_JSON, rng.choice([1, 2]))
        text = rng.choice(
            ["\n".join(lines), "\r\n\r\n".join(lines), f"[{','.join(lines)}]"]
        )
        files.append(
            ("data.json", text.encode() + rng.choice(invalid_utf8 + [b""] * 50))
        )
    files += [("odd.json", text.encode()) for text in EDGE_CASE_JSON]
    files.append(
        ("pretty.json", json.dumps([{"a": [1, {"b": None}]}, {}], indent=2).encode())
    )
    files.append(("long.csv", b'a,b\n"' + b'x""\n' * 50_000 + b'",1\n'))
    names = [
        None,
        "",
        ".",
        "csv",
        ".csv",
        "a.csv.",
        "../ü ﬁ/x\x1f\u00a0y.PDF",
        " ルモカ .txt",
        "a\\b",
    ]
    files += [(name, content) for name in names for content in (None, b"", b"a,b\n")]
    job_types = [None, "stats", "ml", "both", "both", "both", "ML", ""]
    return [
        (
            upload_id,
            name,
            rng.choice(job_types),
            UPLOAD_TIME + timedelta(milliseconds=250 * upload_id),
            content,
        )
        for upload_id, (name, content) in enumerate(files)
    ]


def make_pdf(*pages, compress=False):
    """Build a PDF from page content streams, stored in reverse; ``None`` gives a corrupt page."""
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    page_object_ids = range(1 + 2 * len(pages), 2, -2)
    page_refs = b" ".join(b"%d 0 R" % object_id for object_id in page_object_ids)
    objects[2] = b"<< /Type /Pages /Kids [%b] /Count %d >>" % (page_refs, len(pages))
    for object_id, content in zip(page_object_ids, pages):
        stream = (
            b"broken"
            if content is None
            else zlib.compress(content) if compress else content
        )
        stream_filter = b"/Filter /FlateDecode" if compress or content is None else b""
        objects[object_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            object_id + 1
        )
        objects[object_id + 1] = b"<< /Length %d %b >>\nstream\n%b\nendstream" % (
            len(stream),
            stream_filter,
            stream,
        )
    data = b"%PDF-1.4\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_id, body in sorted(objects.items()):
        xref_table += b"%010d 00000 n \n" % len(data)
        data += b"%d 0 obj\n%b\nendobj\n" % (object_id, body)
    return (
        data
        + xref_table
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(data)
    )


def make_workbook(rows_xml, shared=()):
    """Build an XLSX file whose first sheet holds ``rows_xml`` but is stored after the second."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships_xml(*targets):
        entries_xml = "".join(
            f'<Relationship Id="r{rel_id}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{entries_xml}</Relationships>"

    def build_sheet_xml(rows):
        return f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"

    members = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets>'
        '<sheet name="first" r:id="r1"/><sheet name="second" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/other.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            '<row r="9"><c r="Z9"><v>99</v></c></row>'
        ),
        "xl/worksheets/other.xml": build_sheet_xml(rows_xml),
        "xl/strings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


PRICE_WORKBOOK = make_workbook(
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>price</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>2.5</v></c><c r="C2"/></row>'
    '<row r="4"><c r="B4"><v>3</v></c><c r="AA4" t="b"><v>1</v></c></row><row r="7"/>',
    shared=["<t>item</t>", "<r><t> a &amp;</t></r><r><t> b </t></r>"],
)


def make_parquet(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()
