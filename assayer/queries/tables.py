"""Table loaders, schemas and column metadata shared by the queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import run_concurrently, repartition_small_scan
from assayer.operators.features import Holdout
from assayer.plans.algorithms import Settings

# Input schema expected by the algorithms.
ANALYSIS_SCHEMA = (
    "timestamp timestamp_ntz, value double, label double, feature1 double, feature2 double, "
    "transactions string"
)
BANK_SCHEMA = (
    "age int, job string, marital string, education string, defaulted string, balance int, "
    "housing string, loan string, contact string, day int, month string, duration int, "
    "campaign int, pdays int, previous int, poutcome string, y string"
)

# Analysis settings for the observations table.
OBSERVATION_SETTINGS = Settings(holdout=Holdout(key=("row_id",)))
LABEL = OBSERVATION_SETTINGS.label
FEATURES = OBSERVATION_SETTINGS.features
MEASURES = ("value", LABEL, *FEATURES)

# Predicates for the three incremental loads of observations: before, during and after 2021.
YEARLY_LOADS = (
    "load_date < DATE '2021-01-01'",
    "load_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'",
    "load_date > DATE '2021-12-31'",
)

# The 16 measurement columns of a device check.
DEVICE_MEASUREMENTS = tuple(f"m{index:02d}" for index in range(1, 17))


def table_path(sf_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{str(sf_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Load a Parquet table by name."""
    return spark.read.parquet(table_path(sf_dir, name))


def load_for_parsing(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Load a table, repartitioning a small one so that expensive per-row work runs in parallel."""
    return repartition_small_scan(load(spark, sf_dir, name))


def load_all(spark: SparkSession, sf_dir: str, *names: str) -> dict[str, DataFrame]:
    """Load several tables into a dict keyed by name, reading their schemas concurrently."""
    return run_concurrently(
        spark, {name: partial(load, spark, sf_dir, name) for name in names}
    )
