"""Time series aggregations by calendar period or by the raw values of a time column."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import new_work_dir
from assayer.operators import grouping, timeseries
from assayer.plans.algorithms import time_series_aggregation
from assayer.plans.incremental import DailyTotals
from assayer.queries.tables import OBSERVATION_SETTINGS, YEARLY_LOADS, load

_AGGREGATES_SQL = """
    sum(value) AS sum_value, avg(value) AS avg_value, min(value) AS min_value,
    max(value) AS max_value, count(value) AS count_value
"""


def _build_period_report(spark: SparkSession, sf_dir: str, frequency: str) -> DataFrame:
    settings = replace(OBSERVATION_SETTINGS, frequency=frequency)
    return time_series_aggregation(load(spark, sf_dir, "observations"), settings)


def time_series_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate observation values by calendar day."""
    return _build_period_report(spark, sf_dir, "daily")


DAILY_VALUES_SQL = f"""
SELECT "timestamp"::DATE AS day, {_AGGREGATES_SQL}, count(*) OVER () AS num_periods
FROM observations GROUP BY 1
"""


def time_series_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate observation values by ISO week number across all years."""
    return _build_period_report(spark, sf_dir, "weekly")


WEEKLY_VALUES_SQL = f"""
SELECT weekofyear("timestamp")::INT AS week, {_AGGREGATES_SQL}, count(*) OVER () AS num_periods
FROM observations GROUP BY 1
"""


def time_series_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate observation values by calendar month."""
    return _build_period_report(spark, sf_dir, "monthly")


MONTHLY_VALUES_SQL = f"""
SELECT date_trunc('month', "timestamp")::DATE AS month, {_AGGREGATES_SQL},
       count(*) OVER () AS num_periods
FROM observations GROUP BY 1
"""


def time_series_per_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate observation values by account, ISO year and ISO week."""
    observations_df = load(spark, sf_dir, "observations")
    weekly_df = timeseries.aggregate_by_period(
        observations_df, frequency="iso_weekly", series=["account_id"]
    )
    return weekly_df.drop("row_count")


ACCOUNT_WEEKS_SQL = f"""
SELECT account_id, isoyear("timestamp")::INT AS iso_year, weekofyear("timestamp")::INT AS week,
       {_AGGREGATES_SQL}
FROM observations GROUP BY ALL
"""


def time_series_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate raw-text meter readings by day, grouping unparseable timestamps under null."""
    return timeseries.aggregate_by_period(load(spark, sf_dir, "meter_readings"))


DAILY_READINGS_SQL = rf"""
WITH stripped AS (
    SELECT regexp_replace(COLUMNS(['timestamp', 'value']), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM meter_readings
), completed AS (
    SELECT CASE WHEN regexp_full_match("timestamp", '\d{{4}}') THEN "timestamp" || '-1-1'
                WHEN regexp_full_match("timestamp", '\d{{4}}-\d\d?') THEN "timestamp" || '-1'
                ELSE regexp_extract("timestamp", '^(\d{{4}}-\d\d?-\d\d?)([ T]|$)', 1) END AS text,
           if(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              try_cast(value AS DOUBLE), NULL) AS value
    FROM stripped
)
SELECT try_cast(text AS DATE) AS day, count(*) AS row_count, {_AGGREGATES_SQL}
FROM completed GROUP BY ALL
"""


def time_series_daily_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three loads with late-arriving rows into a daily aggregate table and return it."""
    observations_df = load(spark, sf_dir, "observations")
    daily_totals = DailyTotals(spark, new_work_dir(spark, "daily-totals"))
    for load_number, load_predicate in enumerate(YEARLY_LOADS, start=1):
        daily_totals.add(observations_df.filter(load_predicate), load_number)
    return daily_totals.read().drop("row_count")


DAILY_VALUES_WITH_LAST_LOAD_SQL = f"""
SELECT "timestamp"::DATE AS day, {_AGGREGATES_SQL},
       max(2 + sign(year(load_date) - 2021))::INT AS last_load
FROM observations GROUP BY ALL
"""


def aggregate_by_time_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the first numeric column of ``bank_contacts`` for the ten earliest time keys."""
    return grouping.auto_group(load(spark, sf_dir, "bank_contacts"))


AGE_BY_DAY_SQL = """
SELECT day AS time_key, count(*) AS record_count,
       avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM bank_contacts GROUP BY day ORDER BY day NULLS FIRST LIMIT 10
"""


def busiest_time_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent raw time keys in ``meter_readings``, as no column is numeric."""
    return grouping.auto_group(load(spark, sf_dir, "meter_readings"))


BUSIEST_READING_TIMES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, "timestamp" NULLS FIRST)::INT AS key_rank,
       "timestamp" AS time_key, count(*) AS record_count
FROM meter_readings GROUP BY "timestamp" QUALIFY key_rank <= 10
"""


def group_first_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count turns for the ten highest conversation IDs, as there is no time column to group by."""
    return grouping.auto_group(load(spark, sf_dir, "conversations"))


LAST_CONVERSATIONS_SQL = """
SELECT conv_id, count(*) AS record_count, 1::DOUBLE AS placeholder_mean
FROM conversations GROUP BY conv_id ORDER BY conv_id DESC LIMIT 10
"""
