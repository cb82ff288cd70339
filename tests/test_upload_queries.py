"""Test the text upload queries against brute-force references, on provided and fuzzed uploads."""

import hashlib
import io
import json
import re
import time
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayer.execution import create_local_df
from assayer.operators.validation import validate
from assayer.queries import streams
from assayer.queries import uploads as queries
from assayer.sources.any_format import read_tables
from tests import brute_force as brute
from tests.made_up_files import UPLOADS_SCHEMA, generate_fuzzed_uploads, make_uploads_df
from tests.support import assert_rows_equal, compute_summary_stats, read_table_rows


@pytest.fixture(scope="session")
def made_up_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("made-up-uploads")
    create_local_df(spark, generate_fuzzed_uploads(), UPLOADS_SCHEMA).write.parquet(
        f"{folder}/uploads.parquet"
    )
    return str(folder)


@pytest.fixture(params=["given", "made_up"])
def folder(request, sf_dir, made_up_dir):
    return sf_dir if request.param == "given" else made_up_dir


def files(folder, *extensions):
    return [
        (row["upload_id"], row["content"])
        for row in read_table_rows(folder, "uploads")
        if row["content"] is not None
        and brute.get_extension(row["filename"]) in extensions
    ]


def get_field(record, index):
    return (record[index] or None) if index < len(record) else None


def read_csv_columns(folder):
    """Yield (upload_id, position, name, values) for each column of each CSV upload."""
    for upload_id, content in files(folder, "csv"):
        header, *records = brute.parse_with_inferred_delimiter(content)[1] or [[]]
        for index, name in enumerate(header):
            yield upload_id, index + 1, name, [
                get_field(record, index) for record in records
            ]


def expected_reader(extension, content):
    text = brute.decode(content)
    if extension in ("pdf", "xlsx", "parquet"):
        return extension
    if extension == "json" and brute.json_document(text) is not None:
        return "json_document"
    if extension == "json" and any(
        brute.parse_json_object(x) is not None for x in brute.split_lines(text)
    ):
        return "json_lines"
    if extension in ("csv", "txt") and brute.is_tabular(
        brute.parse_with_inferred_delimiter(content)[1]
    ):
        return "delimited"
    return "text"


def expected_shape(extension, content):
    """Return the file's (row count, column count), or ``None`` if it is missing or invalid."""
    if content is None:
        return None
    text = brute.decode(content)
    if extension in ("csv", "json") and text.encode() != content:
        return None
    if extension == "csv":
        records, has_unclosed_quote = brute.parse_delimited(text, ",")
        is_valid = (
            records
            and not has_unclosed_quote
            and max(map(len, records)) == len(records[0])
        )
        return (len(records) - 1, len(records[0])) if is_valid else None
    if extension == "json":
        objects = brute.json_document(text)
        if objects is None:
            objects = [
                brute.parse_json_object(x) for x in brute.split_lines(text) if x.strip()
            ] or [None]
        return None if None in objects else (len(objects), len(set().union(*objects)))
    if extension == "parquet":
        try:
            return pq.read_table(io.BytesIO(content)).shape
        except pa.ArrowException:
            return None
    if extension == "txt":
        return sum(bool(line.strip()) for line in text.split("\n")), None
    return 0, 0


def expected_outcome(row):
    extension = brute.get_extension(row["filename"])
    rejection_checks = {
        "no_file": row["content"] is None,
        "no_filename": not row["filename"],
        "type_not_allowed": extension not in ("csv", "json", "txt", "pdf"),
        "invalid_job_type": row["job_type"] not in (None, "stats", "ml", "both"),
        "invalid_content": expected_shape(extension, row["content"]) is None,
    }
    return next(
        (reason for reason, applies in rejection_checks.items() if applies), "accepted"
    )


def test_file_manifest(spark, folder):
    expected = []
    for row in read_table_rows(folder, "uploads"):
        if row["content"] is not None:
            ascii_name = unicodedata.normalize("NFKD", row["filename"] or "").encode(
                "ascii", "ignore"
            )
            underscored_name = "_".join(ascii_name.decode().replace("/", " ").split())
            safe_name = re.sub(r"[^\w.-]", "", underscored_name).strip("._")
            uploaded_at = row["uploaded_at"]
            digest = hashlib.md5(
                (safe_name + uploaded_at.isoformat()).encode()
            ).hexdigest()[:12]
            extension = brute.get_extension(row["filename"])
            size = len(row["content"])
            is_allowed = extension in ("csv", "json", "txt", "pdf")
            expected.append(
                (
                    row["upload_id"],
                    safe_name,
                    digest,
                    extension,
                    size,
                    uploaded_at,
                    is_allowed,
                )
            )
    assert_rows_equal(queries.file_manifest(spark, folder), expected)


def test_upload_validation(spark, folder):
    expected = []
    for row in read_table_rows(folder, "uploads"):
        extension = brute.get_extension(row["filename"])
        shape = expected_shape(extension, row["content"])
        if extension != "xlsx":
            expected.append(
                (row["upload_id"], extension, bool(shape), *(shape or (None, None)))
            )
    validation_df = queries.upload_validation_job(spark, folder)
    assert_rows_equal(
        validation_df.filter("format != 'xlsx' AND details != ''").drop("details"),
        expected,
    )


def test_upload_intake(spark, folder):
    expected = []
    for row in read_table_rows(folder, "uploads"):
        extension = brute.get_extension(row["filename"])
        metadata = (None,) * 4
        if expected_outcome(row) == "accepted":
            row_count, _ = expected_shape(extension, row["content"])
            metadata = (
                extension,
                row["job_type"] or "both",
                len(row["content"]),
                row_count,
            )
        expected.append((row["upload_id"], expected_outcome(row), *metadata))
    assert_rows_equal(queries.upload_intake_job(spark, folder), expected)


def test_streaming_upload_intake(spark, folder):
    expected = [
        (
            row["upload_id"],
            expected_outcome(row),
            None if row["content"] is None else len(row["content"]),
        )
        for row in read_table_rows(folder, "uploads")
    ]
    assert_rows_equal(streams.stream_upload_intake(spark, folder), expected)


def test_reader_selection(spark, folder):
    expected = []
    for row in read_table_rows(folder, "uploads"):
        if row["content"] is not None:
            extension = brute.get_extension(row["filename"])
            reader = expected_reader(extension, row["content"])
            is_fallback = reader == "text" and extension in ("json", "csv", "txt")
            expected.append((row["upload_id"], extension, reader, is_fallback))
    assert_rows_equal(queries.choose_file_readers(spark, folder), expected)


def test_delimiter_detection(spark, folder):
    expected = []
    for upload_id, content in files(folder, "csv", "txt"):
        delimiter, records = brute.parse_with_inferred_delimiter(content)
        detection = "none", None, None, None
        if brute.is_tabular(records):
            ragged_count = sum(len(record) != len(records[0]) for record in records)
            detection = (
                brute.DELIMITERS[delimiter],
                len(records[0]),
                len(records) - 1,
                ragged_count,
            )
        expected.append((upload_id, *detection))
    assert_rows_equal(queries.detect_delimiters(spark, folder), expected)


def test_reads_csv_as_strings(spark, folder):
    expected = []
    for upload_id, content in files(folder, "csv"):
        header, *records = brute.parse_delimited(brute.decode(content), ",")[0] or [[]]
        for record_no, record in enumerate(records):
            for index, name in enumerate(header):
                expected.append(
                    (upload_id, record_no, index + 1, name, get_field(record, index))
                )
    assert_rows_equal(queries.read_csv_strings(spark, folder), expected)


def test_csv_schema_inference(spark, folder):
    expected = [
        (*key, brute.infer_column_type(values))
        for *key, values in read_csv_columns(folder)
    ]
    assert_rows_equal(queries.infer_csv_schemas(spark, folder), expected)


def test_column_projection(spark, folder):
    columns = ["item name", "unit.price", "count"]
    expected = []
    for upload_id, content in files(folder, "csv"):
        header, *records = brute.parse_with_inferred_delimiter(content)[1] or [[]]
        for record_no, record in enumerate(
            records if set(columns) <= set(header) else []
        ):
            expected.append(
                (
                    upload_id,
                    record_no,
                    *(get_field(record, header.index(c)) for c in columns),
                )
            )
    assert_rows_equal(queries.project_columns(spark, folder), expected)


def test_file_profiles(spark, folder):
    expected = []
    for *key, values in read_csv_columns(folder):
        is_numeric = brute.infer_column_type(values) in ("int", "bigint", "double")
        numbers = [float(value) for value in values if value and is_numeric]
        null_count = values.count(None)
        distinct_count = (
            len(set(numbers)) + bool(null_count) if is_numeric else len(set(values))
        )
        expected.append(
            (
                *key,
                len(values),
                null_count,
                distinct_count,
                is_numeric,
                *compute_summary_stats(numbers),
            )
        )
    assert_rows_equal(queries.profile_uploaded_files(spark, folder), expected)


def assert_field(row, value):
    assert row.kind == brute.json_kind(value)
    assert row.number_value == (float(value) if row.kind == "number" else None)
    assert row.text_value == {"string": value, "boolean": json.dumps(value)}.get(
        row.kind
    )
    nested = row.nested_json and json.loads(row.nested_json)
    assert nested == (value if row.kind in ("array", "object") else None)


def test_reads_json_documents(spark, folder):
    expected = {
        (upload_id, record_no, name): value
        for upload_id, content in files(folder, "json")
        if brute.decode(content).encode() == content
        for record_no, record in enumerate(
            brute.json_document(brute.decode(content)) or []
        )
        for name, value in record.items()
    }
    rows = queries.read_json_documents(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        assert_field(row, expected[row[:3]])


def test_reads_json_lines(spark, folder):
    expected_fields, expected_fieldless_rows = {}, []
    for upload_id, content in files(folder, "json"):
        text = brute.decode(content).removeprefix("\ufeff")
        lines = (
            brute.split_lines(text)
            if expected_reader("json", content) == "json_lines"
            else []
        )
        for line_no, line in enumerate(lines):
            record = brute.parse_json_object(line)
            expected_fields |= {
                (upload_id, line_no, name): value
                for name, value in (record or {}).items()
            }
            if not record and line.strip(" \t"):
                bad_record_info = (True, line) if record is None else (False, None)
                expected_fieldless_rows.append(
                    (upload_id, line_no, *[None] * 5, *bad_record_info)
                )
    cells_df = queries.read_json_lines_uploads(spark, folder)
    assert_rows_equal(cells_df.filter("field_name IS NULL"), expected_fieldless_rows)
    rows = cells_df.filter(
        "field_name IS NOT NULL AND NOT bad AND bad_text IS NULL"
    ).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected_fields)
    for row in rows:
        assert_field(row, expected_fields[row[:3]])


def test_infers_csv_and_json_column_types(spark, folder):
    expected = []
    for upload_id, content in files(folder, "csv"):
        if expected_shape("csv", content):
            header, *records = brute.parse_delimited(
                content.decode().removeprefix("\ufeff"), ","
            )[0]
            for index, name in enumerate(header):
                data_type = brute.infer_column_type(
                    [get_field(record, index) for record in records]
                )
                expected.append((upload_id, "csv", index + 1, name, data_type))
    for upload_id, content in files(folder, "json"):
        if expected_shape("json", content):
            objects = brute.json_document(content.decode())
            if objects is None:
                objects = [
                    json.loads(line)
                    for line in brute.split_lines(content.decode())
                    if line.strip()
                ]
            for position, name in enumerate(sorted(set().union(*objects)), start=1):
                data_type = brute.infer_json_type(
                    record.get(name) for record in objects
                )
                expected.append((upload_id, "json", position, name, data_type))
    assert_rows_equal(
        queries.upload_column_types(spark, folder).filter("format IN ('csv', 'json')"),
        expected,
    )


def test_wide_json_runtime_is_not_quadratic(spark):
    def measure_runtime(column_count):
        members = "".join(f'"name{i}": {i}, ' for i in range(column_count))
        uploads_df = make_uploads_df(
            spark, ("wide.json", f'{{{members}"name0": true}}'.encode())
        )
        start_time = time.perf_counter()
        validation = validate(uploads_df).first()
        table = read_tables(uploads_df).first()
        assert validation.column_count == len(table.rows[0]) == column_count
        assert (table.column_types[:2], table.rows[0][:2]) == (
            ["boolean", "bigint"],
            ["true", "1"],
        )
        return time.perf_counter() - start_time

    assert 8 * measure_runtime(5_000) > measure_runtime(40_000)


def test_unparseable_json_falls_back_to_text(spark, folder):
    expected = [
        (upload_id, *line)
        for upload_id, content in files(folder, "json")
        if expected_reader("json", content) == "text"
        for line in enumerate(brute.split_lines(brute.decode(content)))
    ]
    assert_rows_equal(queries.read_fallback_text(spark, folder), expected)


def test_reads_text_lines(spark, folder):
    expected = []
    for row in read_table_rows(folder, "uploads"):
        if brute.get_extension(row["filename"]) not in (
            "csv",
            "json",
            "pdf",
            "xlsx",
            "parquet",
        ):
            text = brute.decode(row["content"] or b"").removeprefix(
                "\N{BYTE ORDER MARK}"
            )
            expected += [
                (row["upload_id"], *line) for line in enumerate(brute.split_lines(text))
            ]
    assert_rows_equal(queries.read_text_lines(spark, folder), expected)


def test_read_any_upload_returns_all_delimited_cells(spark, folder):
    expected = []
    for upload_id, content in files(folder, "csv", "txt"):
        _, rows = brute.parse_with_inferred_delimiter(content)
        for index, name in enumerate(rows[0] if brute.is_tabular(rows) else []):
            values = [get_field(record, index) for record in rows[1:]]
            data_type = brute.infer_column_type(values)
            for record_no, text in enumerate(values):
                number_value = (
                    float(text)
                    if text and data_type in ("int", "bigint", "double")
                    else None
                )
                expected.append(
                    (
                        upload_id,
                        record_no,
                        index + 1,
                        name,
                        data_type,
                        text,
                        number_value,
                    )
                )
    cells_df = queries.read_any_upload(spark, folder).filter("reader = 'delimited'")
    columns = "upload_id record_no position column_name data_type text_value number_value".split()
    assert_rows_equal(cells_df.select(*columns), expected)
