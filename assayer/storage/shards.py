"""Partition results by a hash of the job id, so that a fetch reads only one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, md5, substring

SHARD_COLUMN = "shard"


def _hash_job_id(job_id: Column) -> Column:
    # The "x" prefix stops other readers from inferring some partition values as numeric.
    return concat(lit("x"), md5(job_id))


def sharded(results: DataFrame, digits: int) -> DataFrame:
    """Add a ``shard`` column (``16 ** digits`` values), then rebalance and sort for a partitioned write."""
    shard = substring(_hash_job_id(col("job_id")), 1, digits + 1)
    rebalanced = results.withColumn(SHARD_COLUMN, shard).hint("rebalance", SHARD_COLUMN)
    return rebalanced.sortWithinPartitions(SHARD_COLUMN, "job_id")


def build_job_filter(job_id: str) -> Column:
    """Build a filter for one job that enables partition pruning for any number of shards."""
    return _hash_job_id(lit(job_id)).startswith(col(SHARD_COLUMN)) & (
        col("job_id") == job_id
    )
