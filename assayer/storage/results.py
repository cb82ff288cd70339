"""Storage for the latest results of each job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from assayer.operators.requests import DEFAULT_MODE
from assayer.operators.results import (
    ML_SECTION,
    STATS_SECTION,
    count_entries,
    flatten,
    latest_saves,
)
from assayer.storage.shards import SHARD_COLUMN, build_job_filter, sharded
from assayer.storage.tables import UpsertTable

RESULT_SCHEMA = """
    job_id string,
    save_id bigint,
    saved_at timestamp_ntz,
    status string,
    data_shape struct<row_count:bigint,column_count:int>,
    processing_time double,
    algorithms_run array<string>,
    completion_time timestamp_ntz,
    descriptive_stats array<struct<column_name:string,metric:string,value:double>>,
    ml_results array<struct<algorithm:string,execution_time:double,error:string,
        metrics:array<struct<metric:string,value:double>>>>,
    attempts int,
    error string,
    report string
"""


class ResultStore:
    """Results keyed by job id. A newer save fully replaces an older one, regardless of arrival order.

    Each load is partitioned into ``16 ** shard_digits`` shards, and a fetch reads only one of them.
    """

    def __init__(self, spark: SparkSession, path: str, shard_digits: int = 1) -> None:
        shard_rows = partial(sharded, digits=shard_digits)
        self._table = UpsertTable(
            spark, path, latest_saves, partition_by=[SHARD_COLUMN], arrange=shard_rows
        )

    def exists(self) -> bool:
        """Return whether anything has been stored."""
        return self._table.exists()

    def upsert(self, saves: DataFrame, load_id: str | None = None) -> None:
        """Upsert a batch of saves, filling missing ``RESULT_SCHEMA`` columns with nulls."""
        cast_exprs = (
            f"CAST({field.name if field.name in saves.columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(RESULT_SCHEMA)
        )
        self._table.upsert(latest_saves(saves.selectExpr(*cast_exprs)), load_id)

    def read(self) -> DataFrame:
        """Return one row per job, in ``RESULT_SCHEMA``."""
        return self._table.read_merged(lambda saves: saves.drop(SHARD_COLUMN))

    def overview(self) -> DataFrame:
        """Return one row per job, with entry counts instead of the large result columns."""
        return self._table.read_merged(
            lambda saves: count_entries(saves).drop(
                STATS_SECTION, ML_SECTION, "report", SHARD_COLUMN
            )
        )

    def fetch(self, job_id: str, mode: str = DEFAULT_MODE) -> DataFrame:
        """Return a job's metrics as flat rows: statistics, ML results or both, depending on ``mode``."""
        job_results = self._table.read_merged(
            lambda saves: saves.filter(build_job_filter(job_id))
        )
        return flatten(job_results.withColumn("job_type", lit(mode)))
