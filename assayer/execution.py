"""Execution helpers for checkpointing, parallelism and small local DataFrames."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_checkpoint_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster no such default
    would be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="assayer-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so wide DataFrames benefit from column pruning."""
    spark = df.sparkSession
    staging_dir = new_work_dir(spark, "staged")
    df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, for rows that are expensive to process.

    A scan that already has enough partitions or files is returned unchanged to avoid shuffling
    large inputs. Pass only file scans and checkpoints: counting the partitions of any other
    plan would trigger its execution.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if (
        scan_df.rdd.getNumPartitions() > parallelism
        or len(scan_df.inputFiles()) >= parallelism
    ):
        return scan_df
    return scan_df.repartition(parallelism)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key at full parallelism, for steps that are compute-heavy for their size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a regular column's expression into every filter and lambda that references
    it. Generator output is never inlined, so the columns are wrapped in a single-row generator.
    """
    fields = F.struct(*(expression.alias(name) for name, expression in columns.items()))
    return df.select("*", inline(array(fields)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent jobs concurrently so that short stages do not leave the cluster idle."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {key: pool.submit(wrap_target(task)) for key, task in tasks.items()}
        return {key: future.result() for key, future in futures.items()}


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model metrics, without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
