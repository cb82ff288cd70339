"""Tests for calendar periods, timestamp string parsing and persisted incremental aggregates."""

from datetime import date, datetime

import pytest

from assayer.operators import timeseries
from assayer.plans.algorithms import Settings, time_series_aggregation
from assayer.plans.incremental import DailyTotals
from tests.support import NAN, assert_rows_equal, make_df


@pytest.fixture
def readings(spark):
    timestamps = [
        "2021-01-01 00:00:00",
        "2024-01-01 08:00",
        "2024-1-1",
        "2024-12-30T12:00:00Z",
        "junk",
    ]
    values = ["1", " 2e0\t", "12,5", "+4.", "8"]
    return make_df(spark, "timestamp string, value string", *zip(timestamps, values))


@pytest.mark.parametrize(
    "frequency, expected",
    [
        ("weekly", [(None, 8.0), (1, 6.0), (53, 1.0)]),
        (
            "iso_weekly",
            [(None, None, 8.0), (2020, 53, 1.0), (2024, 1, 2.0), (2025, 1, 4.0)],
        ),
        (
            "monthly",
            [
                (None, 8.0),
                (date(2021, 1, 1), 1.0),
                (date(2024, 1, 1), 2.0),
                (date(2024, 12, 1), 4.0),
            ],
        ),
    ],
)
def test_periods_are_sorted_across_year_boundaries(readings, frequency, expected):
    report_df = timeseries.build_period_report(readings, frequency=frequency)
    assert (
        report_df.select(*timeseries.FREQUENCIES[frequency], "sum_value").collect()
        == expected
    )


def test_date_parsing_handles_valid_and_invalid_strings(spark):
    expected_dates = {
        "2021": date(2021, 1, 1),
        "2021-3": date(2021, 3, 1),
        "\N{NO-BREAK SPACE}2021-03-04 anything\nat all": date(2021, 3, 4),
        "2021-03-05T23:59:59-11:00": date(2021, 3, 5),
    }
    invalid_dates = [
        "2021-02-29",
        "14/03/2021",
        "21-03-04",
        "2021-03-041",
        "2021-03 x",
        "20210304",
        "",
        None,
    ]
    expected_dates |= dict.fromkeys(invalid_dates)
    df = make_df(
        spark, "text string, value int", *((text, 1) for text in expected_dates)
    )
    actual_df = timeseries.aggregate_by_period(df, "text", series=["text"]).select(
        "text", "day"
    )
    assert dict(actual_df.collect()) == expected_dates


@pytest.mark.parametrize(
    "settings", [Settings(time="absent"), Settings(frequency="hourly")]
)
def test_invalid_settings_return_error_record(readings, settings):
    record = time_series_aggregation(readings, settings).first()
    assert record.algorithm == "time_series_aggregation"
    assert "absent" in record.error or "hourly" in record.error


def test_daily_totals_merge_late_data_and_skip_duplicate_loads(spark, tmp_path):
    schema = "timestamp timestamp_ntz, value double"
    event_time = datetime(2021, 3, 14, 23, 30)
    first_batch_df = make_df(
        spark, schema, (event_time, 1.0), (None, None), (datetime(2020, 1, 1), 5.0)
    )
    second_batch_df = make_df(spark, schema, (event_time, NAN), (event_time, 3.0))
    for load_id, batch_df in [
        (1, first_batch_df),
        (2, second_batch_df),
        (1, first_batch_df),
        (3, first_batch_df.limit(0)),
    ]:
        DailyTotals(spark, str(tmp_path)).add(batch_df, load_id)
    assert_rows_equal(
        DailyTotals(spark, str(tmp_path)).read(),
        [
            (event_time.date(), 3, NAN, NAN, 1.0, NAN, 3, 2),
            (None, 1, None, None, None, None, 0, 1),
            (date(2020, 1, 1), 1, 5.0, 5.0, 5.0, 5.0, 1, 1),
        ],
    )
