"""Test raw text loading and profiling against brute-force results on sample and synthetic data."""

import random
from collections import defaultdict

import pytest

from assayer.execution import create_local_df
from assayer.plans.loading import LineLoader
from assayer.queries.tables import BANK_SCHEMA
from assayer.sources.text_files import number_nonblank_lines
from tests import brute_force as brute
from tests.made_up_files import EDGE_CASE_VALUES, generate_fuzzed_json_lines
from tests.support import assert_rows_equal, make_df, read_table_rows

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
BANK_TYPES = [column.split()[1] for column in BANK_SCHEMA.split(",")]


def make_lines_df(spark, lines):
    return create_local_df(
        spark, [(1, line_no, line) for line_no, line in enumerate(lines)], LINES_SCHEMA
    )


@pytest.fixture(scope="session")
def made_up_dir(spark, tmp_path_factory):
    # Synthetic bank records, each with one field replaced by an edge-case or malformed value.
    rng = random.Random(3)
    bank_lines = ["header", " \t\N{NO-BREAK SPACE}", ""]
    for edge_case in [
        *EDGE_CASE_VALUES,
        '"7"',
        '""',
        '"a;b"',
        '"a""b"',
        '"a"b"',
        'a"b',
        '"',
        '"a""',
        ";",
    ] * 4:
        fields = [
            "1" if dtype == "int" else rng.choice(["x", '"y"']) for dtype in BANK_TYPES
        ]
        fields[rng.choice([0, 1, 5, 16])] = edge_case
        bank_lines.append(";".join(fields))
    data_dir = tmp_path_factory.mktemp("made-up-lines")
    make_lines_df(spark, bank_lines).write.parquet(f"{data_dir}/bank_lines.parquet")
    make_lines_df(spark, generate_fuzzed_json_lines()).write.parquet(
        f"{data_dir}/record_lines.parquet"
    )
    return str(data_dir)


@pytest.fixture(params=["given", "made_up"])
def folder(request, sf_dir, made_up_dir):
    return sf_dir if request.param == "given" else made_up_dir


def expected_bank_record(line):
    (fields,), has_unclosed_quote = brute.parse_delimited(line, ";")
    typed_fields = list(zip(fields, BANK_TYPES))
    null_fields = [None] * 17
    if has_unclosed_quote:
        return "open_quote", *null_fields
    if len(fields) != 17:
        return "field_count", *null_fields
    if any(
        text and dtype == "int" and "int" not in brute.get_matching_types(text)
        for text, dtype in typed_fields
    ):
        return "bad_integer", *null_fields
    return None, *(
        int(text) if text and dtype == "int" else text or None
        for text, dtype in typed_fields
    )


def expected_json_record(line):
    record = brute.parse_json_object(line)
    if record is None:
        return "corrupt", *[None] * 6
    field_names = "timestamp", "value", "label", "feature1", "feature2", "transactions"
    raw_values = timestamp, *numbers, basket = [
        record.get(name) for name in field_names
    ]
    pattern = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
    parsed_values = [
        (
            brute.parse_datetime(timestamp, pattern)
            if isinstance(timestamp, str)
            else None
        ),
        *(float(x) if brute.json_kind(x) == "number" else None for x in numbers),
        str(basket) if type(basket) in (str, int) else None,
    ]
    return (
        "bad_field" if parsed_values.count(None) > raw_values.count(None) else None
    ), *parsed_values


def read_json_columns(data_dir):
    """Return the record count and a mapping of field names to their non-null values."""
    parsed = (
        brute.parse_json_object(row["line"])
        for row in read_table_rows(data_dir, "record_lines")
    )
    records = [record for record in parsed if record is not None]
    columns = defaultdict(list)
    for name, value in (field for record in records for field in record.items()):
        columns[name] += [] if value is None else [value]
    return len(records), dict(sorted(columns.items()))


def infer_json_type(values):
    if values and all(
        type(value) is int and -(2**63) <= value < 2**63 for value in values
    ):
        return "bigint"
    spark_types = {
        "number": "double",
        "boolean": "boolean",
        "array": "array",
        "object": "struct",
    }
    return spark_types.get("".join(set(map(brute.json_kind, values))), "string")


def content_of(value):
    if isinstance(value, dict):
        return frozenset((name, content_of(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(content_of, value))
    return brute.json_kind(value), value


def test_reload_appends_only_new_lines_to_records_and_quarantine(spark, tmp_path):
    lines_df = make_lines_df(
        spark, ['{"a": 1, "b": "x"}', '{"a": "1", "b": "y"}', "{", '{"a": 4}']
    )
    loader = LineLoader(spark, str(tmp_path))
    for batch_df in (lines_df.filter("line_no < 3"), lines_df, lines_df):
        loader.load_json(batch_df, "a double, b string")
    assert_rows_equal(
        loader.records().drop("file_id"),
        [(0, None, 1.0, "x"), (1, "bad_field", None, "y"), (3, None, 4.0, None)],
    )
    assert_rows_equal(
        loader.quarantine().drop("file_id"),
        [(1, '{"a": "1", "b": "y"}', "bad_field"), (2, "{", "corrupt")],
    )


def test_lines_are_trimmed_of_unicode_whitespace(spark):
    text = "\x1c a\tb\N{NO-BREAK SPACE}\r\n\N{IDEOGRAPHIC SPACE}\n\nc\rd\N{ZERO WIDTH SPACE}"
    documents_df = make_df(spark, "id int, body string", (1, text), (2, None), (3, " "))
    assert_rows_equal(
        number_nonblank_lines(documents_df, "id", "body"),
        [(1, 0, "a\tb"), (1, 1, "c\rd\N{ZERO WIDTH SPACE}")],
    )
