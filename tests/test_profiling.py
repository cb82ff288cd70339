"""Tests for column profiling, missing values, quartiles and sketches."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.operators import group_profile, grouping, missing, selection
from assayer.operators.quantiles import QUARTILES, exact_quartiles
from assayer.operators.sketches import approx_distinct_counts, approx_frequent_values
from assayer.plans.statistics import describe
from assayer.queries import jobs, profiling
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    collect_by_key,
    make_df,
    compute_summary_stats,
    same,
    read_table_rows,
)

STAT_COLUMNS = ("min_value", "max_value", "mean", "stddev", "q1", "median", "q3")


@pytest.fixture
def small(spark):
    values = [1.0, 2.0, 3.0, 4.0, NAN, None]
    tags = ["a", "a", "b", "b", None, "c"]
    rows = zip(range(1, 7), values, tags, [None] * 6)
    return make_df(
        spark, "count bigint, `a.b` double, `it's ${x}` string, `e``` string", *rows
    )


def distinct_count(values):
    return len(
        {repr(value + 0.0 if isinstance(value, float) else value) for value in values}
    )


def assert_quartiles(row, values):
    """Assert that each quartile is an input value within n / 10000 + 1 of the exact rank."""
    sorted_values = sorted(values, key=lambda value: (math.isnan(value), value))
    for name, probability in QUARTILES.items():
        rank = probability * len(values)
        tolerance = len(values) / 10_000 + 1
        allowed = sorted_values[
            max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
        ]
        assert any(same(row[name], value, 0) for value in allowed or [None])


def test_profile_handles_special_column_names_and_missing_values(spark, small):
    null_stats = (None,) * 7
    base_columns = (
        "column_name",
        "data_type",
        "null_count",
        "null_percentage",
        "unique_values",
    )
    assert_rows_equal(
        describe(small).to_frame(spark).select(*base_columns, *STAT_COLUMNS),
        [
            (
                "count",
                "bigint",
                0,
                0.0,
                6,
                1.0,
                6.0,
                3.5,
                math.sqrt(3.5),
                2.0,
                3.0,
                5.0,
            ),
            ("a.b", "double", 1, 16.67, 6, 1.0, NAN, NAN, NAN, 2.0, 3.0, 4.0),
            ("it's ${x}", "string", 1, 16.67, 4, *null_stats),
            ("e`", "string", 6, 100.0, 1, *null_stats),
        ],
    )


def test_profile_preserves_infinity_and_nan_ordering(spark):
    columns = [1.0, INF, NAN, NAN], [NAN] * 4, [-INF, 0.0, -0.0, 1.0]
    profile_df = describe(
        make_df(spark, "a double, b float, c double", *zip(*columns))
    ).to_frame(spark)
    assert_rows_equal(
        profile_df.select("column_name", "unique_values", *STAT_COLUMNS),
        [
            ("a", 3, 1.0, NAN, NAN, NAN, 1.0, INF, NAN),
            ("b", 1, *[NAN] * 7),
            ("c", 3, -INF, 1.0, -INF, NAN, -INF, 0.0, 0.0),
        ],
    )


def test_missing_value_analysis_handles_special_column_names(small):
    assert missing.count_missing_by_column(small).first()[4:] == (24, 8, 9, 33.33, 37.5)
    assert_rows_equal(
        missing.find_incomplete_rows(small, "count").filter("count > 4"),
        [(5, "it's ${x},e`", "a.b", 3), (6, "a.b,e`", "", 2)],
    )
    assert missing.filter_missing_rows(small, "a.b").count() == 2
    assert missing.filter_missing_rows(small, "a.b", include_nan=False).count() == 1


def test_percentages_round_half_to_even(spark):
    df = make_df(spark, "a int", (None,), *[(1,)] * 31)
    assert_rows_equal(
        missing.count_missing_patterns(df), [("a", 1, 1, 3.12), ("", 0, 31, 96.88)]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[st.none() | st.floats()] * 3), max_size=60))
def test_exact_quartiles_of_arbitrary_doubles(spark, rows):
    expected = []
    for index, name in enumerate("abc"):
        values = sorted(
            row[index]
            for row in rows
            if row[index] == row[index] and row[index] is not None
        )
        ranks = (
            math.ceil(probability * len(values)) for probability in QUARTILES.values()
        )
        expected.append(
            ("t", name, len(values), *(values[r - 1] if r else None for r in ranks))
        )
    df = make_df(spark, "a double, b double, c double", *rows)
    assert_rows_equal(exact_quartiles({"t": df}), expected, tolerance=0)


def test_exact_quartiles_distinguish_adjacent_doubles(spark):
    values = [1 + step * 2**-52 for step in range(12)] + [
        1 + 2**-bits for bits in (44, 28, 12, 9)
    ]
    df = make_df(spark, "a double", *zip(random.Random(0).sample(values, 16)))
    assert_rows_equal(
        exact_quartiles({"t": df}), [("t", "a", 16, *values[3:12:4])], tolerance=0
    )


def test_group_quartiles_are_exact_for_any_group_size(spark, either_join):
    df = spark.range(300).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 2 = 0 THEN -1 ELSE id % 7 END AS key",
        "if(id % 5 = 0, double('nan'), 1000 + sin(id)) AS x",
        "if(id % 3 = 0, NULL, id) AS y",
    )
    rows, expected = df.collect(), []
    for key, size in Counter(row.key for row in rows).items():
        for name in "xy":
            values = (
                row[name] for row in rows if row.key == key and row[name] is not None
            )
            values = sorted(float(value) for value in values if math.isfinite(value))
            ranks = (
                math.ceil(probability * len(values))
                for probability in QUARTILES.values()
            )
            quartiles = (values[rank - 1] if rank else None for rank in ranks)
            expected.append(
                (
                    key,
                    name,
                    size,
                    len(values),
                    *compute_summary_stats(values),
                    *quartiles,
                )
            )
    assert_rows_equal(group_profile.profile_by_group(df, "key", ["x", "y"]), expected)


def test_sketches_handle_empty_input(small):
    empty_df = small.filter("count < 0")
    assert_rows_equal(
        approx_distinct_counts(empty_df).select("unique_estimate"), [(0,)] * 4
    )
    assert approx_frequent_values(empty_df, ["count"]).collect() == []


def test_sketches_count_null_as_a_value(spark, small):
    assert [row.unique_estimate for row in approx_distinct_counts(small).collect()] == [
        6,
        6,
        4,
        1,
    ]
    keys_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN NULL WHEN id % 500 = 1 THEN -1 WHEN id % 3 = 2 THEN -2 "
        "ELSE id END AS key"
    )
    actual = collect_by_key(approx_frequent_values(keys_df, ["key"]), "value")
    assert set(actual) == {None, "-2"}
    assert abs(actual[None].frequency_estimate - 1000) <= 500


def test_analysis_inputs_are_inferred_from_schema(spark):
    df = make_df(spark, "`a b` int, at date, count string", (1, date(2020, 1, 1), "x"))
    assert selection.choose_inputs(df) == selection.AnalysisInputs((), (), "at")
    assert selection.pad_constant_columns(df).first()[3:] == (1.0, 2.0, "A", "B")
    assert selection.project(df, {"count": "n", "a b": "a.b"}).first().asDict() == {
        "n": "x",
        "a.b": 1,
    }
    assert_rows_equal(grouping.top_groups(df, "count"), [(1, "x", 1)])


@pytest.mark.parametrize(
    "rows, choices", [(10, (None, None, None)), (11, ("id", "b", "c,d"))]
)
def test_overview_requires_more_than_ten_rows_for_models(spark, rows, choices):
    df = spark.range(rows).selectExpr("id", "1.5 AS b", "'x' AS c", "'y' AS d")
    expected = (
        "t",
        rows,
        4,
        2,
        2,
        rows * 4,
        rows * 32 / 1024**2,
        "id,b",
        *choices,
        None,
    )
    assert_rows_equal(selection.overview({"t": df}), [expected])


def test_overview_of_sample_tables(spark, sf_dir):
    actual = collect_by_key(profiling.dataset_overview(spark, sf_dir), "dataset")
    assert actual["bank_contacts"][7:] == (
        "age,balance",
        "age",
        "balance",
        "job,marital",
        "day",
    )
    assert actual["device_checks"].time_column == "checked_at"
    assert actual["events"].row_count == len(read_table_rows(sf_dir, "events"))


def test_preview_values_round_trip(spark, sf_dir):
    expected_rows = sorted(
        read_table_rows(sf_dir, "observations"), key=lambda row: row["row_id"]
    )[:10]
    parsers = [int, int, datetime.fromisoformat, *[float] * 4, str, date.fromisoformat]
    for (row_number, *fields), row in zip(
        profiling.preview_rows(spark, sf_dir).collect(), expected_rows, strict=True
    ):
        values = (
            None if text is None else parse(text)
            for parse, text in zip(parsers, fields)
        )
        assert expected_rows[row_number - 1] is row
        assert all(map(same, values, row.values()))


def test_statistics_job_matches_python_reference(spark, sf_dir):
    checks = read_table_rows(sf_dir, "device_checks")
    actual = jobs.descriptive_stats_job(spark, sf_dir).collect()
    assert [(row.position, row.column_name) for row in actual] == list(
        enumerate(checks[0], 1)
    )
    for row in actual:
        values = [check[row.column_name] for check in checks]
        assert (row.null_count, row.unique_values) == (
            values.count(None),
            distinct_count(values),
        )
        numbers = [
            float(value) for value in values if type(value) in (int, float, Decimal)
        ]
        min_value, max_value, mean, stddev = compute_summary_stats(
            [x for x in numbers if not math.isnan(x)]
        )
        expected = (
            (min_value, NAN, NAN, NAN)
            if any(map(math.isnan, numbers))
            else (min_value, max_value, mean, stddev)
        )
        assert all(
            same(row[name], value) for name, value in zip(STAT_COLUMNS, expected)
        ), row
        assert_quartiles(row, numbers)


def test_profile_by_group_matches_python_reference(spark, sf_dir):
    rows_by_account = defaultdict(list)
    for row in read_table_rows(sf_dir, "observations"):
        rows_by_account[row["account_id"]].append(row)
    actual = profiling.profile_by_group(spark, sf_dir).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 4 * len(rows_by_account)
    for row in actual:
        values = [
            observation[row.column_name]
            for observation in rows_by_account[row.account_id]
        ]
        finite_values = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        assert all(
            map(
                same,
                row[2:8],
                (
                    len(values),
                    len(finite_values),
                    *compute_summary_stats(finite_values),
                ),
            )
        )
        assert_quartiles(row, finite_values)


def test_sketch_estimates_are_within_error_bounds(spark, sf_dir):
    observations = read_table_rows(sf_dir, "observations")
    for row in profiling.approx_distinct_counts(spark, sf_dir).collect():
        values = [observation[row.column_name] for observation in observations]
        assert row.null_count == values.count(None)
        assert row.unique_estimate == pytest.approx(
            distinct_count(values), rel=0.05, abs=2
        )

    total = len(observations)
    counts = Counter(
        (name, None if row[name] is None else str(row[name]))
        for row in observations
        for name in ("account_id", "transactions")
    )
    estimates = {
        row[:2]: row[2]
        for row in profiling.approx_frequent_values(spark, sf_dir).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert abs(estimate - counts[key]) <= 0.0025 * total <= counts[key]
