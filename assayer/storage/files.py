"""Small-file utilities for any file system Spark can access. Nothing here overwrites or deletes."""

from __future__ import annotations

import json
import math
from typing import Any

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from assayer.errors import InputError


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str | None) -> None:
    """Raise ``InputError`` if the path already exists, so that a job fails fast."""
    if path and exists(spark, path):
        raise InputError(f"{path} exists already")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_path_on_executor(path: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` result to a PyArrow file system and path, without a SparkSession."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    if len(statuses) == 0:
        return []
    # Fetch all paths as a single "{path,path}" string to avoid two Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{joined_paths[1:-1]}".split(f",{paths[0].getParent()}/")[1:]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` if the target already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    target_path = _resolve_hadoop_path(spark, target)[1]
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file, failing if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _to_json_safe(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_safe(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value


def serialize_report(report: dict[str, Any]) -> str:
    """Serialize a report to standard JSON, encoding dates, NaN and infinities as strings."""
    return json.dumps(_to_json_safe(report), indent=2, ensure_ascii=False, default=str)


def write_report(spark: SparkSession, path: str, report: dict[str, Any]) -> None:
    """Write a report to a new JSON file."""
    write_text(spark, path, serialize_report(report) + "\n")
