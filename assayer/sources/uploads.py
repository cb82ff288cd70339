"""The uploads table: ``upload_id``, ``filename``, ``job_type``, ``uploaded_at``, ``content``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from assayer.functions.filenames import file_extension

# Each upload is held in memory as a single value. Larger files are read by path, in input splits.
MAX_LOADED_BYTES = 512 << 20
FILE_TOO_LARGE_MESSAGE = "The file is too large to be loaded as one value"


def file_format() -> Column:
    """Return an upload's format based on its file extension."""
    return file_extension(col("filename"))


def filter_received(uploads: DataFrame) -> DataFrame:
    """Return uploads with non-null content, including empty files."""
    return uploads.filter(isnotnull("content"))


def filter_by_format(uploads: DataFrame, *formats: str) -> DataFrame:
    """Return received uploads whose file extension, ignoring its case, is one of ``formats``."""
    return filter_received(uploads).filter(file_format().isin(*formats))


def location(uri_column: str) -> Column:
    """Normalize a file URI as ``path``; Spark reports local URIs with either one or three slashes."""
    return regexp_replace(uri_column, r"\Afile:/+", "file:/").alias("path")


def _scan_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def _select_file_metadata(
    files: DataFrame, uri_column: str, *keep_columns: str
) -> DataFrame:
    encoded_name = replace(substring_index(uri_column, "/", -1), lit("+"), lit("%2B"))
    size = col("length").alias("size_bytes")
    return files.select(
        location(uri_column),
        url_decode(encoded_name).alias("filename"),
        size,
        "modificationTime",
        *keep_columns,
    )


def _build_file_listing(scan: DataFrame) -> DataFrame:
    """List file metadata. Spark's scan skips empty files, so they are added from ``inputFiles``."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listed = DataFrame(paths_dataset.toDF(), spark).selectExpr(
        "*", "0L length", "NULL modificationTime"
    )
    nonempty = _select_file_metadata(scan, "_metadata.file_path")
    return nonempty.union(
        _select_file_metadata(listed, "value").join(nonempty, "path", "left_anti")
    )


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """List ``path``, ``filename``, ``size_bytes`` and ``modificationTime`` without opening files."""
    return _build_file_listing(_scan_binary_files(spark, path))


def read_uploads(
    spark: SparkSession, path: str, max_bytes: int = MAX_LOADED_BYTES
) -> DataFrame:
    """Read the files under a path as an uploads table, with their ``path`` and ``size_bytes``.

    A modified file gets a new id. Empty files have a null ``uploaded_at``. Files over ``max_bytes``
    are not opened: they have a size but null content, and checks report them as too large.
    """
    scan = _scan_binary_files(spark, path)
    size = col("size_bytes")
    loaded = _select_file_metadata(
        scan.filter(col("length") <= max_bytes), "_metadata.file_path", "content"
    )
    skipped = _build_file_listing(scan).filter((size == 0) | (size > max_bytes))
    return loaded.union(
        skipped.withColumn("content", when(size == 0, lit(b"")))
    ).select(
        xxhash64("path", "modificationTime").alias("upload_id"),
        "filename",
        lit(None).cast("string").alias("job_type"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("uploaded_at"),
        "content",
        "path",
        "size_bytes",
    )
