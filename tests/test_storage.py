"""Tests for idempotency and failure handling in tables, the result store, exports and ingestion."""

import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from assayer.errors import InputError, NotFoundError
from assayer.operators import requests
from assayer.plans.intake import UploadStore, submit_requests
from assayer.queries import service
from assayer.queries.tables import load
from assayer.storage import files
from assayer.storage.exports import Export
from assayer.storage.results import ResultStore
from assayer.storage.tables import UpsertTable, Table
from tests.made_up_files import make_uploads_df
from tests.support import INF, NAN, assert_rows_equal, make_df

EARLY = datetime(2021, 3, 14, 2, 30, 0, 1)
LATE = datetime(2021, 3, 14, 3, 0)

# Synthetic strings with characters that could split a record or misalign its fields.
EDGE_CASE_STRINGS = [
    ' a,"b" \\',
    "x\ny",
    "x\r\ny\r",
    "#é\N{LINE SEPARATOR}",
    '"',
    '""',
    "\\N",
    "null",
    "\t",
]

SAVES_SCHEMA = (
    "job_id string, save_id bigint, saved_at timestamp_ntz, status string, "
    "descriptive_stats array<struct<column_name:string,metric:string,value:double>>, "
    "ml_results array<struct<algorithm:string,execution_time:double,error:string,"
    "metrics:array<struct<metric:string,value:double>>>>"
)
REQUESTS_SCHEMA = (
    "job_id string, upload_id bigint, job_type string, ml_algorithms array<string>, "
    "submitted_at timestamp_ntz"
)


def test_failed_append_is_not_visible_and_can_be_retried(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        table.append(spark.range(8).filter("assert_true(id < 7) IS NULL"), "a/b-c")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *args: 1 / 0)
        table.append(spark.range(8), "a/b-c")
    with pytest.raises(NotFoundError):
        table.read()
    for _ in range(2):
        table.append(spark.range(8), "a/b-c")
    assert_rows_equal(table.read(), zip(range(8)))


def test_replace_preserves_existing_snapshots_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = Table(spark, str(tmp_path))
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(1))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_compaction_preserves_sums_and_load_history(spark, tmp_path):
    def merge(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    table = UpsertTable(spark, str(tmp_path), merge, fan_in=2)
    folder_counts = []
    for load_id in "abcdeab":
        table.upsert(spark.range(2).selectExpr("id", "1L AS n"), load_id)
        folder_counts.append(len(table.folders()))
    assert_rows_equal(table.read_merged(), [(0, 5), (1, 5)])
    assert folder_counts == [1, 1, 2, 1, 2, 2, 2]
    assert len(files.list_names(spark, f"{tmp_path}/_commits")) == 2
    assert_rows_equal(table.read("a"), [(0, 1), (1, 1)])


def test_upsert_keeps_entire_latest_save_regardless_of_arrival_order(spark, tmp_path):
    ml_results = [
        ("broken", None, "why", None),
        None,
        ("fine", 1.0, None, [("m", NAN), None]),
    ]
    store = ResultStore(spark, str(tmp_path))
    store.upsert(make_df(spark, SAVES_SCHEMA, ("j", 2, LATE, None, [None], ml_results)))
    stale_rows = [
        ("j", save_id, ts, "old", [("c", "m", 1.0)] * 2, [])
        for save_id, ts in [(1, LATE), (9, EARLY)]
    ]
    store.upsert(make_df(spark, SAVES_SCHEMA, *stale_rows))
    overview_df = store.overview()
    assert_rows_equal(
        overview_df.select("save_id", "status", *overview_df.columns[-3:]),
        [(2, None, 1, 3, 1)],
    )
    assert_rows_equal(
        store.fetch("j", "ml").drop("job_id", "section"),
        [
            (0, 0, "broken", None, None, "why"),
            (1, 0, None, None, None, None),
            (2, 0, "fine", "m", NAN, None),
            (2, 1, "fine", None, None, None),
        ],
    )
    assert [
        store.fetch(*args).count() for args in [("j", "stats"), ("j",), ("x",)]
    ] == [1, 5, 0]


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_export_round_trips_edge_cases_and_overwrites_previous_export(
    spark, tmp_path, file_format
):
    rows = [
        (text, text, EARLY, value)
        for text, value in zip(EDGE_CASE_STRINGS, [NAN, -INF, 0.1] * 3)
    ]
    rows.append(("", None, None, None))
    df = make_df(
        spark, "job_id string, status string, at timestamp_ntz, x double", *rows
    )
    export = Export(spark, str(tmp_path), file_format)
    export.write(df.selectExpr("'gone' AS job_id", "1 AS other"))
    export.write(df, shard_digits=2)
    assert_rows_equal(export.read().drop("document"), rows, tolerance=0)
    assert export.fetch("x\ny").at == EARLY
    with pytest.raises(NotFoundError):
        export.fetch("gone")
    export.write(df.limit(0))
    assert export.read().count() == 0


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_external_readers_see_only_last_successful_export(spark, tmp_path, file_format):
    def make_jobs_df(count):
        return spark.range(count).selectExpr("string(id) AS job_id")

    export_dir = tmp_path / "export"
    export = Export(spark, str(export_dir), file_format)
    export.write(make_jobs_df(3))
    export.write(make_jobs_df(2))
    with pytest.raises(PySparkException):
        export.write(make_jobs_df(8).filter("assert_true(job_id != '7') IS NULL"))
    assert_rows_equal(
        spark.read.load(str(export_dir), file_format, header=True).select("job_id"),
        ["0", "1"],
    )
    assert len(list(export_dir.rglob(f"*.{file_format}"))) <= 2


def test_export_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(InputError):
        Export(spark, str(tmp_path), "xml")


def test_export_queries_round_trip_all_values(spark, sf_dir):
    def normalize(value):
        text = json.dumps(
            value, default=lambda ts: ts.isoformat(timespec="microseconds")
        )
        return json.loads(text, parse_constant=str)

    saves = load(spark, sf_dir, "result_saves").orderBy("saved_at", "save_id").collect()
    latest_by_job = {
        save.job_id: normalize(save.asDict(recursive=True)) for save in saves
    }
    documents = service.export_results_json(spark, sf_dir).collect()
    assert {row.job_id: json.loads(row.document) for row in documents} == latest_by_job

    records = [
        row.asDict() for row in service.export_results_csv(spark, sf_dir).collect()
    ]
    assert len(documents) == len(records) == len(latest_by_job)
    for record in records:
        for name in ("data_shape", "algorithms_run", "descriptive_stats", "ml_results"):
            record[name] = record[name] and json.loads(record[name])
        save = latest_by_job[record["job_id"]]
        assert normalize(record) == save | {"status": save["status"] or None}


def test_ingestion_stores_files_metadata_and_rejections_idempotently(spark, tmp_path):
    uploads_df = make_uploads_df(
        spark, ("../é x.csv", b"n\n1\n"), ("b.json", b"{"), ("c.txt", b"\xff\n")
    )
    store = UploadStore(spark, str(tmp_path))
    store.take_in(uploads_df.filter("upload_id < 3"))
    store.take_in(uploads_df)
    assert_rows_equal(
        store.files().drop("file_id"),
        [(1, "e_x.csv", b"n\n1\n"), (3, "c.txt", b"\xff\n")],
    )
    record = store.records().filter("upload_id = 1").first()
    assert (record.row_count, record.columns, record.job_type) == (
        1,
        [("n", "int")],
        "both",
    )
    parquet_path, filename = record.location.split("#")
    assert filename == f"{record.file_id}_e_x.csv"
    assert (
        spark.read.parquet(parquet_path).filter("upload_id = 1").first().content
        == b"n\n1\n"
    )
    assert_rows_equal(
        store.rejections().select("upload_id", "outcome", "problem"),
        [(2, "invalid_content", "The file is not made of JSON objects")],
    )


def test_request_submission_is_idempotent(spark, tmp_path):
    algorithm_names = [
        "\tfpgrowth_mining ",
        None,
        "",
        "KMEANS_CLUSTERING",
        "fpgrowth_mining",
    ]
    request_rows = [
        ("a", 1, None, algorithm_names),
        ("b", 1, "stats", algorithm_names),
        ("c", 9, "x", None),
        ("d", 1, "x", []),
    ]
    requests_df = make_df(
        spark, REQUESTS_SCHEMA, *((*request, EARLY) for request in request_rows)
    )
    runs_table = Table(spark, str(tmp_path))
    for _ in range(2):
        validated_df = submit_requests(
            requests_df, make_uploads_df(spark, ("f", None)), runs_table
        )
    assert_rows_equal(
        validated_df.drop("upload_id", "submitted_at"),
        [
            ("a", "both", "submitted", True, ["fpgrowth_mining"] * 2, 3),
            ("b", "stats", "submitted", True, [], 3),
            ("c", "x", "unknown_file", False, [], 0),
            ("d", "x", "invalid_job_type", False, [], 0),
        ],
    )
    registered_df = runs_table.read().select("job_id", "status", "progress")
    assert_rows_equal(registered_df, [("a", "submitted", 0), ("b", "submitted", 0)])


def test_list_runs_pagination(spark):
    requests_df = make_df(
        spark, REQUESTS_SCHEMA, *((job_id, 1, None, None, EARLY) for job_id in "abcd")
    )
    polls_df = make_df(
        spark,
        "poll_id bigint, job_id string, polled_at timestamp_ntz, status string, progress int",
        (1, "b", LATE, None, None),
        (2, "b", EARLY, "running", 50),
        (3, "unknown job", LATE, "running", 50),
    )
    page_df = requests.list_runs(requests_df, polls_df, limit=2, offset=1)
    assert_rows_equal(
        page_df.select("job_id", "position", "status", "progress", "total"),
        [("b", 2, "unknown", 0, 4), ("c", 3, "submitted", 0, 4)],
    )
