"""End-to-end tests for single-dataset jobs, run through the library API and the CLI."""

import json

import pytest

from assayer import cli
from assayer.errors import InputError
from assayer.operators import clustering
from assayer.plans import algorithms, auto_analysis, runs
from assayer.queries import jobs, patterns
from assayer.storage.results import ResultStore
from tests.support import assert_rows_equal, collect_by_key


@pytest.fixture
def dataset(tmp_path):
    rows = (
        f"2020-01-{1 + n % 3:02d};{n};{2 * n + n % 7};{n};{n % 7};{'a,b' if n % 2 else 'a'};x"
        for n in range(40)
    )
    header = "timestamp;value;label;feature1;feature2;transactions;odd.name"
    (tmp_path / "data.csv").write_text("\n".join([header, *rows, ";NaN;;;;;"]))
    return str(tmp_path / "data.csv")


def run_job(capsys, *args):
    assert cli.main(list(map(str, args))) == 0
    return json.loads(capsys.readouterr().out, parse_constant=pytest.fail)


@pytest.mark.parametrize(
    "arguments",
    [[], ["stats"], ["ml", "data.csv"], ["run", "id", "data", "store", "--mode", "x"]],
)
def test_missing_or_invalid_arguments_print_usage(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_statistics_report(spark, capsys, dataset, tmp_path):
    report = run_job(capsys, "stats", dataset, "--report", tmp_path / "report.json")
    assert report == json.loads((tmp_path / "report.json").read_text())
    assert report["basic_stats"]["rows"] == 41
    assert report["numerical_stats"]["feature1"]["median"] == 19
    assert report["numerical_stats"]["value"]["mean"] == "NaN"
    assert report["categorical_stats"]["odd.name"]["top_values"] == [
        {"value": "x", "frequency": 40},
        {"value": None, "frequency": 1},
    ]
    assert "top_values" not in report["categorical_stats"]["value"]
    assert report["missing_data_analysis"]["overall_missing_percentage"] == 2.09
    assert cli.main(["stats", dataset, "--report", f"{tmp_path}/report.json"]) == 1


def test_algorithm_failures_are_isolated(spark, capsys, dataset, monkeypatch):
    monkeypatch.setattr(clustering, "fit_kmeans", lambda *args: 1 / 0)
    algorithm_names = " fpgrowth_mining,kmeans_clustering , nope,time_series_aggregation,linear_regression"
    mining, *failed, regression = run_job(
        capsys, "ml", dataset, algorithm_names, "--time", "absent"
    )["ml_results"]
    assert mining["metrics"]["frequent_itemsets"][1] == {
        "items": ["a", "b"],
        "frequency": 20,
    }
    assert [entry["error"][:17] for entry in failed] == [
        "division by zero",
        "Unknown algorithm",
        "Columns not found",
    ]
    assert regression["metrics"]["coef_feature1"] == pytest.approx(2)
    assert regression["training_samples"] + regression["test_samples"] == 40
    assert regression["execution_time"] > 0


def test_algorithm_reports_error_without_valid_rows(spark):
    df = spark.range(3).selectExpr("id AS feature1", "double(NULL) AS feature2")
    outcomes = algorithms.run_algorithms(df, ["kmeans_clustering"])
    expected = [("kmeans_clustering", 1, "error", None, None, None)]
    assert_rows_equal(algorithms.build_summary_table(spark, outcomes), expected)


def test_auto_analysis_report(spark, capsys, dataset):
    report = run_job(capsys, "auto", dataset)
    assert report["profile"]["columns"]["value"]["missing_count"] == 1
    assert report["kmeans"]["inputs"] == ["value", "label"]
    assert sum(report["kmeans"]["sizes"]) == 40
    assert report["regression"]["strength"] == "reasonable"
    assert report["patterns"]["leading_itemsets"][0]["items"] == ["x"]
    assert [group["record_count"] for group in report["grouping"]["groups"]] == [
        1,
        14,
        13,
        13,
    ]


def test_auto_analyses_skip_or_fail_independently(spark, monkeypatch):
    monkeypatch.setattr(clustering, "fit_kmeans", lambda *args, **kwargs: 1 / 0)
    report = auto_analysis.analyze(
        spark.range(10).selectExpr("id", "id AS b", "'x' c", "'y' d")
    )
    statuses = dict(
        auto_analysis.summary_table(spark, {"": report})["analysis", "status"].collect()
    )
    assert statuses.pop("kmeans") == "error"
    assert set(statuses.values()) == {"skipped"}
    assert report["grouping"]["groups"][0] == {
        "id": 9,
        "record_count": 1,
        "placeholder_mean": 1,
    }


def test_rerun_overwrites_only_its_own_results(spark, capsys, dataset, tmp_path):
    store_path = f"{tmp_path}/store"
    for run_id, mode in [("first", "both"), ("second", "stats"), ("first", "ml")]:
        options = ("--mode", mode, "--algorithms", "linear_regression")
        run_job(capsys, "run", run_id, dataset, store_path, *options)
    results = collect_by_key(ResultStore(spark, store_path).read(), "job_id")
    assert (results["first"].descriptive_stats, results["second"].ml_results) == (
        None,
        [],
    )
    assert results["first"].algorithms_run == ["linear_regression"]
    assert results["second"].data_shape == (41, 7)
    metrics = run_job(capsys, "fetch", store_path, "second")["figures"]
    assert {metric["section"] for metric in metrics} == {"descriptive_stats"}
    run_job(capsys, "export", store_path, tmp_path / "export", "--format", "csv")
    assert list(tmp_path.glob("export/*/*/*.csv"))


def test_invalid_mode_or_algorithm_fails_fast():
    for mode, algorithm_names in [("all", []), ("both", ["nope"])]:
        with pytest.raises(InputError):
            runs.analyze_dataset(
                None, "id", "no such path", None, mode, algorithm_names
            )


def test_folder_commands(spark, capsys, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text("a\n1\n")
    (tmp_path / "in" / "empty.csv").write_text("")
    assert run_job(capsys, "validate", tmp_path / "in", tmp_path / "findings") == {
        "valid": {"true": 1, "false": 1}
    }
    for _ in range(2):
        outcomes = run_job(capsys, "intake", tmp_path / "in", tmp_path / "store")
        assert outcomes == {"accepted": 1, "invalid_content": 1}
    assert run_job(capsys, "audit", tmp_path / "in", tmp_path / "audit") == {
        "valid": 1,
        "invalid": 1,
    }
    assert run_job(capsys, "pdf", tmp_path / "in", tmp_path / "lines") == {}
