"""Tests for live tables: reads between micro-batches, late data and checkpoint recovery."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from assayer.operators.regression import LinearModel
from assayer.plans.incremental import RunningProfile
from assayer.streaming import live_tables
from assayer.streaming.replay import replay
from tests.support import NAN, assert_rows_equal, make_df

POLLS_SCHEMA = "poll_id bigint, job_id string, polled_at timestamp_ntz, status string, progress int"


def append_to_file_stream(spark, source_dir, schema, *rows):
    """Append one Parquet file to `source_dir` and return a stream reading one file per trigger."""
    make_df(spark, schema, *rows).coalesce(1).write.mode("append").parquet(
        str(source_dir)
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(source_dir))
    )


@pytest.mark.parametrize("files, batch_count", [(1, 3), (4, 4), (9, 3)])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, tmp_path, files, batch_count
):
    spark.range(0, 100, 1, files).write.parquet(f"{tmp_path}/table")
    batches = []
    stream_df = replay(spark, f"{tmp_path}/table", f"{tmp_path}/landing")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    assert len(batches) == batch_count
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))
    assert (tmp_path / "landing").exists() == (files == 1)


def test_statuses_reflect_latest_poll_across_restarts(spark, tmp_path):
    cases = [
        ((1, "j", datetime(2022, 1, 2), "completed", 100), ("completed", 100)),
        ((2, "j", datetime(2001, 1, 1), "running", 5), ("completed", 100)),
        ((3, "j", datetime(2022, 1, 2), None, None), ("unknown", 0)),
    ]
    for poll, expected in cases:
        polls_df = append_to_file_stream(
            spark, tmp_path / "inbox", POLLS_SCHEMA, poll, poll
        )
        statuses_df = live_tables.start_job_statuses(
            polls_df, f"{tmp_path}/live"
        ).result()
        assert_rows_equal(statuses_df.select("status", "progress"), [expected])


def test_batch_retry_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    for value in (1.0, NAN, 5.0):
        stream_df = append_to_file_stream(
            spark, tmp_path / "inbox", "x double", (value,)
        )
    original_add = RunningProfile.add

    def add_then_crash(profile, batch_df, load_id):
        original_add(profile, batch_df, load_id)
        assert load_id != "1"

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunningProfile, "add", add_then_crash)
        live_tables.start_column_profile(stream_df, f"{tmp_path}/live", ["x"]).result()
    profile_df = live_tables.start_column_profile(
        stream_df, f"{tmp_path}/live", ["x"]
    ).result()
    assert_rows_equal(
        profile_df.select("row_count", "missing_count", "mean", "stddev"),
        [(3, 1, 3.0, 8**0.5)],
    )


def test_live_table_is_readable_between_batches(spark, tmp_path):
    schema = "file_id bigint, line_no bigint, line string"
    line = '{"timestamp": "2020-01-01 00:00:00", "value": 2}'
    lines_df = append_to_file_stream(
        spark, tmp_path / "inbox", schema, (1, 0, line), (1, 1, "{")
    )
    live_table = live_tables.start_json_daily_totals(
        lines_df, f"{tmp_path}/live", interval="100 milliseconds"
    )
    try:
        for expected_total in (2.0, 4.0):
            live_table.query.processAllAvailable()
            assert_rows_equal(
                live_table.read().select("sum_value"), [(expected_total,)]
            )
            append_to_file_stream(spark, tmp_path / "inbox", schema, (2, 0, line))
    finally:
        live_table.query.stop()


def test_predictions_are_appended_exactly_once(spark, tmp_path):
    model_path = f"{tmp_path}/model.json"
    LinearModel(("x",), (2.0,), 1.0).save(spark, model_path)
    for row in [(1, 3.0), (2, NAN)]:
        stream_df = append_to_file_stream(
            spark, tmp_path / "inbox", "id int, x double", row
        )
        scored_df = live_tables.start_scoring(
            stream_df, f"{tmp_path}/live", model_path, ["id"]
        ).result()
    assert_rows_equal(scored_df, [(1, 7.0), (2, None)])
