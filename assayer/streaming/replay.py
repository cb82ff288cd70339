"""Replay a stored table as a stream to backfill a live table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from assayer.storage.tables import Table


def replay(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    num_batches: int = 3,
    tasks_per_batch: int = 1,
) -> DataFrame:
    """Stream a whole Parquet table, unchanged, in ``num_batches`` micro-batches or a few more.

    The file source cannot split a file across batches. A table with enough files is streamed in
    place; otherwise it is copied once to ``staging_dir``, with ``tasks_per_batch`` files per batch.
    """
    source_df = spark.read.parquet(path)
    file_count = len(source_df.inputFiles())
    if file_count < num_batches:
        rows_per_file = math.ceil(source_df.count() / (num_batches * tasks_per_batch))
        staging_table = Table(
            spark, staging_dir, options={"maxRecordsPerFile": str(rows_per_file)}
        )
        staging_table.append(source_df, "replay")
        (path,), file_count = staging_table.folders(), len(
            staging_table.read().inputFiles()
        )
    reader = spark.readStream.schema(source_df.schema)
    return reader.option(
        "maxFilesPerTrigger", max(file_count // num_batches, 1)
    ).parquet(path)
