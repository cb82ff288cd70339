"""Tests for reading datasets and folders of files by path."""

from datetime import date, datetime

import pytest

from assayer.errors import InputError
from assayer.operators.validation import build_manifest, screen
from assayer.plans.auto_analysis import run_auto_analysis
from assayer.plans.statistics import run_statistics
from assayer.sources import datasets, uploads
from tests.made_up_files import PRICE_WORKBOOK, make_parquet, make_pdf
from tests.support import NAN, assert_rows_equal

ZONED_TIME = datetime(2020, 1, 2, 3, 4, 5)


def read(spark, folder, name, content, **options):
    (folder / name).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    return datasets.read_dataset(spark, str(folder / name), **options)


@pytest.mark.parametrize("delimiter", ";,\t")
def test_delimiter_and_types_are_detected(spark, tmp_path, delimiter):
    text = '"a;b,c"|unit.price|listed on\n"x|""y"""|1.5|2020-01-31\n'.replace(
        "|", delimiter
    )
    df = read(spark, tmp_path, "prices.CSV", text)
    assert df.columns == ["a;b,c", "unit.price", "listed on"]
    assert_rows_equal(df, [(f'x{delimiter}"y"', 1.5, date(2020, 1, 31))])
    untyped_df = datasets.read_delimited(
        spark, str(tmp_path / "prices.CSV"), infer_types=False
    )
    assert untyped_df.first()[1:] == ("1.5", "2020-01-31")


@pytest.mark.parametrize(
    "name, content, columns, rows",
    [
        ("a.csv", 'a,b\n"two\nlines",1\n', ["a", "b"], [("two\nlines", 1)]),
        ("a.csv", "a,b\n2020-01-02T03:04:05.000Z,\n", ["a", "b"], [(ZONED_TIME, None)]),
        ("a.csv", "a,b\n", ["a", "b"], []),
        ("a.csv", "", ["text_content"], []),
        ("a.txt", "a;b\n1;2\n", ["a", "b"], [(1, 2)]),
        (
            "a.txt",
            "one, two\n\nthree\n",
            ["text_content"],
            [("one, two",), ("",), ("three",)],
        ),
        ("notes", "a,b\n1,2", ["text_content"], [("a,b",), ("1,2",)]),
        ("a.json", '{"a": 1}\n{"a": 2}\n', ["a"], [(1,), (2,)]),
        ("a.json", '[\n  {"a": 1},\n  {"a": 2}\n]', ["a"], [(1,), (2,)]),
        ("a.json", '{\n  "a": 1\n}', ["a"], [(1,)]),
        ("a.json", '{"a": 1}\nbad\n', ["a"], [(1,)]),
        ("a.json", '[{"a": 0}]\n{"a": 1, "A": 2}\n', ["A", "a"], [(2, 1)]),
        ("a.json", "prose", ["text_content"], [("prose",)]),
        ("a.parquet", make_parquet(a=[1]), ["a"], [(1,)]),
    ],
    ids=lambda value: value if isinstance(value, str) and len(value) < 10 else "",
)
def test_formats_and_fallbacks(spark, tmp_path, name, content, columns, rows):
    df = read(spark, tmp_path, name, content, by_content=True)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def test_format_is_inferred_from_extension_by_default(spark, tmp_path):
    assert read(spark, tmp_path, "a.txt", "a;b\n1;2\n").columns == ["text_content"]
    assert read(spark, tmp_path, "a.csv", "only\n1\n").dtypes == [("only", "int")]


def test_folder_format_is_inferred_from_file_extensions(spark, tmp_path):
    spark.range(10).selectExpr("id", "'x' AS tag").write.csv(
        f"{tmp_path}/parts", header=True
    )
    assert_rows_equal(
        datasets.read_dataset(spark, f"{tmp_path}/parts"), [(n, "x") for n in range(10)]
    )


def test_reads_workbook_and_rejects_corrupt_file(spark, tmp_path):
    df = read(spark, tmp_path, "a.xlsx", PRICE_WORKBOOK)
    assert_rows_equal(
        df.select("item", "price"), [(" a & b ", 2.5), (None, None), (None, 3.0)]
    )
    with pytest.raises(InputError):
        read(spark, tmp_path, "b.xlsx", b"corrupt")


def test_read_uploads_includes_empty_files(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "a+b 100%.csv").write_bytes(b"a\n")
    (tmp_path / "é é.exe").write_bytes(b"")
    files = uploads.read_uploads(spark, str(tmp_path))
    assert_rows_equal(
        files.select("filename", "content"),
        [("a+b 100%.csv", b"a\n"), ("é é.exe", b"")],
    )
    manifest = build_manifest(files).select("safe_name", "size_bytes", "allowed")
    assert_rows_equal(manifest, [("ab_100.csv", 2, True), ("e_e.exe", 0, False)])


def test_oversized_file_is_listed_but_not_loaded(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(b"a\n" * 10)
    (tmp_path / "small.csv").write_bytes(b"a\n")
    files = screen(uploads.read_uploads(spark, str(tmp_path), max_bytes=10))
    expected = [(20, None, "too_large"), (2, b"a\n", "accepted")]
    assert_rows_equal(files.select("size_bytes", "content", "outcome"), expected)


def test_pdf_lines_include_source_path(spark, tmp_path):
    df = read(spark, tmp_path, "a.pdf", make_pdf(b"BT (hi) Tj ET"))
    assert df.columns == ["path", "line_number", "text", "error"]
    assert_rows_equal(df, [(f"file:{tmp_path}/a.pdf", 0, "hi", None)])


def test_only_files_with_multiline_records_are_read_unsplit(
    spark, tmp_path, small_splits
):
    (tmp_path / "a b.csv").write_text('text,x\n"two\nlines",NaN\n"",\n')
    (tmp_path / "plain.csv").write_text("text,x\n" + " 7,1\n" * 100)
    untyped_df = datasets.read_delimited(spark, str(tmp_path), infer_types=False)
    assert untyped_df.rdd.getNumPartitions() > 4
    expected = [("two\nlines", NAN), (None, None), *[(" 7", 1.0)] * 100]
    assert_rows_equal(datasets.read_dataset(spark, str(tmp_path)), expected)


def test_malformed_json_lines_are_quarantined_and_excluded_from_analysis(
    spark, tmp_path
):
    path = tmp_path / "contacts.json"
    path.write_text(
        '{"job": "cook", "marital": "single", "tags": [1]}\n' * 30 + '\n{"job": "co\n'
    )
    report = run_auto_analysis(spark, str(path), pad=True)
    assert (report["bad_lines"], report["patterns"]["inputs"]) == (
        1,
        ("job", "marital"),
    )
    assert report["kmeans"]["inputs"] == ("synthetic_feature_1", "synthetic_feature_2")
    assert_rows_equal(
        spark.read.parquet(report["bad_lines_folder"]),
        [(f"file:{path}", '{"job": "co')],
    )
    basic_stats = run_statistics(spark, str(path)).report()["basic_stats"]
    assert (basic_stats["rows"], basic_stats["column_names"]) == (
        30,
        ["job", "marital", "tags"],
    )


def test_existing_report_path_fails_fast(spark, tmp_path):
    with pytest.raises(InputError, match="exists already"):
        run_statistics(spark, f"{tmp_path}/never opened.csv", str(tmp_path))
