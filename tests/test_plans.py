"""Tests for the physical plan properties that job scalability depends on."""

import re
from unittest.mock import Mock

import pytest

from assayer import execution
from assayer.operators import requests, validation
from assayer.plans import request_queue
from assayer.queries.tables import load
from assayer.sources import any_format, delimited_files, json_files, text_files
from assayer.storage.results import ResultStore


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "table, step",
    [
        ("uploads", any_format.choose_readers),
        ("uploads", delimited_files.read_cells),
        ("uploads", json_files.read_documents),
        ("uploads", text_files.read_lines),
        ("uploads", validation.screen),
    ],
)
def test_text_is_parsed_in_one_scan_without_shuffle_or_python_udfs(
    spark, sf_dir, plan_of, table, step
):
    operator_names = operators(plan_of(step(load(spark, sf_dir, table))))
    assert operator_names.count("Scan") == 1
    assert set(operator_names) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


def test_all_formats_share_one_scan(spark, sf_dir, plan_of):
    cells = any_format.explode_typed_cells(
        any_format.read_tables(load(spark, sf_dir, "uploads"))
    )
    operator_names = operators(plan_of(cells))
    assert [
        operator_names.count(name) for name in ("Scan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_validation_decodes_each_file_once(spark, sf_dir, plan_of):
    assert (
        plan_of(validation.validate(load(spark, sf_dir, "uploads"))).count(
            "decode_batches"
        )
        == 1
    )


def test_fetch_prunes_partitions_and_pushes_down_job_filter(
    spark, sf_dir, tmp_path, plan_of
):
    store = ResultStore(spark, str(tmp_path))
    saves = load(spark, sf_dir, "result_saves")
    for parity in (0, 1):
        store.upsert(saves.filter(f"save_id % 2 = {parity}"))
    plan = plan_of(store.fetch("some job"))
    assert re.search(r"PartitionFilters: .*StartsWith\(x\w+, shard", plan)
    assert "EqualTo(job_id,some job)" in plan


def test_request_queue_does_not_shuffle_file_contents(
    spark, sf_dir, plan_of, either_join
):
    uploads = load(spark, sf_dir, "uploads")
    work_list = request_queue.build_work_list(
        requests.validate_requests(load(spark, sf_dir, "job_requests"), uploads)
    )
    plan_nodes = plan_of(request_queue.read_requested_tables(uploads, work_list)).split(
        "\n\n"
    )
    exchanges = [
        node for node in plan_nodes if re.match(r"\s*\(\d+\) \w*Exchange", node)
    ]
    assert exchanges and not any("content" in node for node in exchanges)


def test_only_small_scans_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(1000, numPartitions=parallelism + 1)
    assert execution.repartition_small_scan(large_df) is large_df
    assert (
        execution.repartition_small_scan(
            spark.range(1000, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    work_dir = execution.new_work_dir(spark, "test")
    assert work_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert work_dir != execution.new_work_dir(spark, "test")


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(mock_spark)
