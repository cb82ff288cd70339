"""Data profiling queries: table shape, column statistics and missing values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, DoubleType, IntegralType, StringType

from assayer.execution import run_concurrently, union_all, new_work_dir
from assayer.functions.columns import columns_of_type, quote
from assayer.operators import (
    group_profile,
    grouping,
    missing,
    profile,
    quantiles,
    selection,
    sketches,
)
from assayer.plans.incremental import DistinctProfile
from assayer.queries.tables import MEASURES, YEARLY_LOADS, load, load_all


def _select_by_type(df: DataFrame, *types: type) -> DataFrame:
    return df.selectExpr(*map(quote, columns_of_type(df, *types)))


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten observations with all values as strings."""
    return selection.preview(load(spark, sf_dir, "observations"), ["row_id"])


def dataset_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dataset's shape, size and the input columns auto-analysis would select."""
    datasets = ("observations", "bank_contacts", "device_checks", "meter_readings")
    return selection.overview(load_all(spark, sf_dir, *datasets, "events", "documents"))


def pad_constant_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add two constant numeric columns to the meter readings, which have only string columns."""
    return selection.pad_constant_columns(load(spark, sf_dir, "meter_readings"))


PADDED_READINGS_SQL = """
SELECT *, 1::DOUBLE AS synthetic_feature_1, 2::DOUBLE AS synthetic_feature_2 FROM meter_readings
"""


def top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most frequent values per low-cardinality string, integer or boolean column."""

    def get_top_values(name: str) -> DataFrame:
        candidates = _select_by_type(
            load(spark, sf_dir, name), StringType, IntegralType, BooleanType
        )
        return profile.top_values(candidates).select(lit(name).alias("dataset"), "*")

    tasks = {
        name: partial(get_top_values, name)
        for name in ("bank_contacts", "device_checks")
    }
    return union_all(run_concurrently(spark, tasks).values())


TOP_VALUES_SQL = """
WITH cells AS (
    SELECT 'bank_contacts' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_contacts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'device_checks', * FROM (
        SELECT COLUMNS(['check_id', 'site', 'model', 'firmware', 'passed', 'grade', 'retries',
                        'cycles', 'ticks', 'revision', 'note', 'spare'])::VARCHAR
        FROM device_checks
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name, value, count(*) AS frequency,
       row_number() OVER (PARTITION BY dataset, column_name
                          ORDER BY count(*) DESC, value NULLS FIRST)::INT AS value_rank
FROM cells GROUP BY dataset, column_name, value
QUALIFY value_rank <= 5 AND count(*) OVER (PARTITION BY dataset, column_name) <= 20
"""


def top_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten accounts with the most observations."""
    return grouping.top_groups(load(spark, sf_dir, "observations"), "account_id")


TOP_ACCOUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, account_id NULLS FIRST)::INT AS group_rank,
       account_id, count(*) AS row_count
FROM observations GROUP BY account_id QUALIFY group_rank <= 10
"""


def missing_data_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values in the device checks per column and overall, with and without NaN."""
    return missing.count_missing_by_column(load(spark, sf_dir, "device_checks"))


def _missing_cells_sql(table: str, key: str) -> str:
    return f"""
    SELECT id, column_name, position, state FROM (
        SELECT {key} AS id,
               CASE WHEN COLUMNS(*) IS NULL THEN 'null'
                    WHEN typeof(COLUMNS(*)) IN ('FLOAT', 'DOUBLE')
                         AND COLUMNS(*)::VARCHAR IN ('nan', '-nan') THEN 'nan'
                    ELSE 'present' END
        FROM {table}
    ) UNPIVOT (state FOR column_name IN (COLUMNS(* EXCLUDE id)))
    JOIN (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE {table}))
    USING (column_name)
    """


MISSING_BY_COLUMN_SQL = f"""
WITH counts AS (
    SELECT column_name, count(*) AS cells, count(*) FILTER (state = 'null') AS null_count,
           count(*) FILTER (state != 'present') AS missing_count
    FROM ({_missing_cells_sql("device_checks", "check_id")}) GROUP BY ALL
)
SELECT column_name, null_count, missing_count,
       round_even(missing_count * 10000 / cells, 0) / 100 AS missing_percentage,
       (sum(cells) OVER ())::BIGINT AS total_cells,
       (sum(null_count) OVER ())::BIGINT AS null_cells,
       (sum(missing_count) OVER ())::BIGINT AS missing_cells,
       round_even(null_cells * 10000 / total_cells, 0) / 100 AS overall_null_percentage,
       round_even(missing_cells * 10000 / total_cells, 0) / 100 AS overall_missing_percentage
FROM counts
"""


def incomplete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the observations that contain a null or NaN, with the affected columns."""
    return missing.find_incomplete_rows(load(spark, sf_dir, "observations"), "row_id")


INCOMPLETE_ROWS_SQL = f"""
SELECT id AS row_id,
       coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (state = 'null'), '')
           AS null_columns,
       coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (state = 'nan'), '')
           AS nan_columns,
       count(*)::INT AS missing_count
FROM ({_missing_cells_sql("observations", "row_id")}) WHERE state != 'present' GROUP BY id
"""


def missing_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the device checks for each combination of columns with missing values."""
    return missing.count_missing_patterns(load(spark, sf_dir, "device_checks"))


MISSING_PATTERNS_SQL = f"""
SELECT missing_columns, column_count, count(*) AS row_count,
       round_even(count(*) * 10000 / sum(count(*)) OVER (), 0) / 100 AS percentage
FROM (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (state != 'present'), '')
               AS missing_columns,
           (count(*) FILTER (state != 'present'))::INT AS column_count
    FROM ({_missing_cells_sql("device_checks", "check_id")}) GROUP BY id
) GROUP BY missing_columns, column_count
"""


_PROFILED_TABLES = (
    "customer",
    "orders",
    "lineitem",
    "events",
    "documents",
    "observations",
)


def profile_many_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile six tables in one run, treating NaN as missing."""
    tables = load_all(spark, sf_dir, *_PROFILED_TABLES)
    return profile.profile_tables(tables, nan_as_null=True).selectExpr(
        "dataset",
        "column_name",
        "position",
        "role",
        "row_count",
        "null_count AS missing_count",
        "unique_values",
        *profile.MOMENTS,
    )


TABLE_PROFILES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, column_name, position, role, count(*) AS row_count,
           count(*) - count(text) AS missing_count,
           count(DISTINCT (number, if(role = 'numeric', NULL, text))) AS unique_values,
           min(finite) AS min_value, max(finite) AS max_value,
           avg(finite) AS mean, stddev_samp(finite) AS stddev
    FROM (
        SELECT column_name, position,
               CASE WHEN regexp_matches(column_type, 'INT|DOUBLE|FLOAT|DECIMAL') THEN 'numeric'
                    WHEN column_type = 'VARCHAR' THEN 'string' ELSE 'other' END AS role,
               if(role = 'numeric' AND cell IN ('nan', '-nan'), NULL, cell) AS text,
               if(role = 'numeric', try_cast(text AS DOUBLE), NULL) AS number,
               if(isfinite(number), number, NULL) AS finite
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
            UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN (SELECT *, (row_number() OVER ())::INT AS position FROM (DESCRIBE {table}))
        USING (column_name)
    ) GROUP BY ALL
    """ for table in _PROFILED_TABLES)


def profile_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics and quartiles of each measure per account."""
    observations = load(spark, sf_dir, "observations")
    return group_profile.profile_by_group(observations, "account_id", MEASURES)


def profile_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a stored profile of the measures from three incremental batches, reading each once."""
    observations = load(spark, sf_dir, "observations")
    stored_profile = DistinctProfile(spark, new_work_dir(spark, "profile"), MEASURES)
    for batch_id, batch_filter in enumerate(YEARLY_LOADS, start=1):
        stored_profile.add(
            observations.filter(batch_filter).select(*MEASURES), str(batch_id)
        )
    return stored_profile.read().select(
        "column_name",
        "row_count",
        "null_count",
        "value_count",
        "unique_values",
        *profile.MOMENTS,
    )


MEASURE_PROFILE_SQL = """
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(finite) AS value_count, count(DISTINCT finite) AS unique_values,
       min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean, stddev_samp(finite) AS stddev
FROM (
    SELECT *, if(isfinite(cell), cell, NULL) AS finite FROM observations
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (value, label, feature1, feature2))
) GROUP BY ALL
"""


def exact_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact quartiles for the double columns of the two largest tables."""
    tables = load_all(spark, sf_dir, "observations", "lineitem")
    return quantiles.exact_quartiles(
        {name: _select_by_type(df, DoubleType) for name, df in tables.items()}
    )


EXACT_QUARTILES_SQL = """
WITH cells AS (
    SELECT 'observations' AS dataset, column_name, cell FROM observations
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (value, label, feature1, feature2))
    UNION ALL
    SELECT 'lineitem', column_name, cell FROM lineitem UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (l_quantity, l_extendedprice, l_discount, l_tax))
)
SELECT dataset, column_name, value_count, sorted[ceil(0.25 * value_count)::BIGINT] AS q1,
       sorted[ceil(0.5 * value_count)::BIGINT] AS median,
       sorted[ceil(0.75 * value_count)::BIGINT] AS q3
FROM (
    SELECT dataset, column_name, count(*) FILTER (NOT isnan(cell)) AS value_count,
           list(cell ORDER BY cell) FILTER (NOT isnan(cell)) AS sorted
    FROM cells GROUP BY ALL
)
"""


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the observations."""
    return sketches.approx_distinct_counts(load(spark, sf_dir, "observations"))


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which accounts and baskets appear in at least 0.5% of the observations."""
    observations = load(spark, sf_dir, "observations")
    return sketches.approx_frequent_values(observations, ["account_id", "transactions"])
