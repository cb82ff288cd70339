"""Tests for folder-level jobs: large file validation, PDF loading and full analysis."""

import json
import random

import pytest

from assayer.errors import InputError
from assayer.operators.large_files import validate_folder
from assayer.plans import full_analysis
from assayer.plans.pdf_folder import load_pdf_folder
from assayer.storage.tables import Table
from tests import brute_force as brute
from tests.made_up_files import generate_fuzzed_json_lines, make_pdf
from tests.support import assert_rows_equal


def test_validation_tracks_quotes_across_input_splits(spark, tmp_path, small_splits):
    rng = random.Random(0)
    tokens = ["a", "é", ";", ";", '"', '""', "\n", "\n", "\r\n", "x" * 20]
    contents = {f"{n}.csv": "".join(rng.choices(tokens, k=n * 6)) for n in range(30)}
    contents |= {
        "one field.CSV": 'a;b\n1;"' + "line;\n" * 99 + '"\n',
        "open header.csv": 'a;"b\n',
    }
    contents |= {
        "a.json": "\n".join(generate_fuzzed_json_lines(60)),
        "b.json": '{"a": 1}\r\n \n{}',
        "c.json": "\n",
    }
    for name, text in {**contents, "other.txt": "a"}.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (
            name,
            len(text.encode()),
            *brute.validate_file(text, brute.get_extension(name), ";"),
        )
        for name, text in contents.items()
    ]
    assert_rows_equal(
        validate_folder(spark, str(tmp_path), ";").drop("path", "format"), expected
    )


def test_oversized_and_undecodable_files_do_not_stop_the_job(spark, tmp_path):
    # The invalid UTF-8 bytes are intentional.
    contents = {
        "a.csv": b"a\n" * 20,
        "b.csv": b"a,b\n\xff,1\n1,2\n",
        "c.json": b'{"a": "\xff"}\n{"b": 1}',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert_rows_equal(
        validate_folder(spark, str(tmp_path), max_bytes=30).drop(
            "path", "format", "size_bytes"
        ),
        [
            ("a.csv", "too_large", None, None, None),
            ("b.csv", "invalid", 1, 1, 2),
            ("c.json", "invalid", 1, 1, 1),
        ],
    )
    with pytest.raises(InputError):
        validate_folder(spark, str(tmp_path), "ab")


def test_pdfs_are_stored_and_summarised_independently(spark, tmp_path):
    folder = tmp_path / "in"
    lines_table = Table(spark, f"{tmp_path}/lines")
    folder.mkdir()
    documents = {
        "a": make_pdf(b"BT (x) Tj T* (y) Tj ET", b"BT (x) Tj ET"),
        "b": make_pdf(b""),
        "c": b"",
    }
    for name, content in documents.items():
        (folder / f"{name}.pdf").write_bytes(content)
    assert_rows_equal(
        load_pdf_folder(spark, str(folder), lines_table).drop("path"),
        [
            ("a.pdf", "ok", 3, 2, "x", None),
            ("b.pdf", "no_text", 0, 0, None, None),
            ("c.pdf", "error", None, None, None, "The PDF is cut off or encrypted"),
        ],
    )
    stored_df = (
        lines_table.read()
        .filter("text IS NOT NULL")
        .select("path", "line_number", "text")
    )
    assert_rows_equal(
        stored_df, [(f"file:{folder}/a.pdf", *line) for line in enumerate("xyx")]
    )


def test_full_analysis_reports_successful_and_failed_algorithms(spark, tmp_path):
    input_path = tmp_path / "a.json"
    report_path = tmp_path / "report"
    input_path.write_text('{"timestamp": "2020-1-2", "value": 1}\n{"value": 3.0}\n[]\n')
    algorithm_names = "time_series_aggregation, linear_regression"
    report = full_analysis.run_full_analysis(
        spark, str(input_path), algorithm_names, str(report_path)
    )
    assert "label" in json.loads(report_path.read_text())["ml_results"][1]["error"]
    metrics = {
        row[1:3]: row.exact_value
        for row in full_analysis.build_metrics_table(spark, report).collect()
    }
    assert metrics == {
        ("all", "row_count"): 2,
        ("all", "column_count"): 2,
        ("all", "bad_lines"): 1,
        ("timestamp", "null_count"): 1,
        ("value", "null_count"): 0,
        ("value", "min"): 1,
        ("value", "max"): 3,
        ("value", "mean"): 2,
        ("value", "stddev"): pytest.approx(2**0.5),
        ("time_series_aggregation", "samples"): 2,
        ("time_series_aggregation", "result_count"): 2,
        ("linear_regression", "samples"): None,
        ("linear_regression", "score"): None,
    }
