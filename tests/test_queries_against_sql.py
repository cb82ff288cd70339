"""Compare every query expressible in plain SQL against its reference SQL in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from assayer.queries import (
    clustering,
    patterns,
    profiling,
    service,
    streams,
    time_series,
)
from tests.support import assert_rows_equal

SQL_BY_QUERY = {
    profiling.pad_constant_columns: profiling.PADDED_READINGS_SQL,
    profiling.top_values: profiling.TOP_VALUES_SQL,
    profiling.top_groups: profiling.TOP_ACCOUNTS_SQL,
    profiling.missing_data_analysis: profiling.MISSING_BY_COLUMN_SQL,
    profiling.incomplete_rows: profiling.INCOMPLETE_ROWS_SQL,
    profiling.missing_patterns: profiling.MISSING_PATTERNS_SQL,
    profiling.profile_many_tables: profiling.TABLE_PROFILES_SQL,
    profiling.profile_incremental: profiling.MEASURE_PROFILE_SQL,
    profiling.exact_quartiles: profiling.EXACT_QUARTILES_SQL,
    time_series.time_series_daily: time_series.DAILY_VALUES_SQL,
    time_series.time_series_weekly: time_series.WEEKLY_VALUES_SQL,
    time_series.time_series_monthly: time_series.MONTHLY_VALUES_SQL,
    time_series.time_series_per_account: time_series.ACCOUNT_WEEKS_SQL,
    time_series.time_series_from_text: time_series.DAILY_READINGS_SQL,
    time_series.time_series_daily_upsert: time_series.DAILY_VALUES_WITH_LAST_LOAD_SQL,
    time_series.aggregate_by_time_key: time_series.AGE_BY_DAY_SQL,
    time_series.busiest_time_keys: time_series.BUSIEST_READING_TIMES_SQL,
    time_series.group_first_column: time_series.LAST_CONVERSATIONS_SQL,
    clustering.scale_features: clustering.SCALED_FEATURES_SQL,
    patterns.itemset_mining_job: patterns.TOP_ITEMSETS_SQL,
    patterns.basket_itemsets: patterns.BASKET_ITEMSETS_SQL,
    patterns.basket_rules: patterns.BASKET_RULES_SQL,
    patterns.itemsets_by_month: patterns.MONTHLY_ITEMSETS_SQL,
    patterns.column_itemsets: patterns.CONTACT_ITEMSETS_SQL,
    patterns.column_rules: patterns.CONTACT_RULES_SQL,
    patterns.category_itemsets: patterns.CATEGORY_ITEMSETS_SQL,
    patterns.order_basket_rules: patterns.ORDER_RULES_SQL,
    service.submit_requests_job: service.REQUEST_VALIDATION_SQL,
    service.run_statuses: service.RUN_STATUSES_SQL,
    service.list_runs: service.COMPLETED_RUNS_SQL,
    service.store_results_job: service.STORED_RESULTS_SQL,
    service.results_lookup: service.REQUESTED_METRICS_SQL,
    service.run_summaries: service.RUN_SUMMARIES_SQL,
    streams.stream_json_daily: streams.DAILY_RECORDS_SQL,
    streams.stream_column_profile: streams.RUNNING_PROFILE_SQL,
    streams.stream_job_status: streams.JOB_STATUSES_SQL,
    streams.stream_result_store: streams.LATEST_RESULTS_SQL,
    streams.stream_score_rows: streams.PREDICTIONS_FROM_FIRST_LOAD_SQL,
}


@pytest.fixture(scope="session")
def database(sf_dir):
    connection = duckdb.connect()
    for path in Path(sf_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    yield connection
    connection.close()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sf_dir, database, query):
    actual_df = query(spark, sf_dir)
    expected = database.sql(SQL_BY_QUERY[query])
    assert sorted(actual_df.columns) == sorted(expected.columns)
    assert_rows_equal(actual_df.select(*expected.columns), expected.fetchall())
