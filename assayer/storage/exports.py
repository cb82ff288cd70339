"""Export results as JSON or CSV files for use outside Spark.

The export folder contains only the current export, so any tool can read it directly. A new
export is staged in the sibling ``<folder>.versions`` and moved in once it is complete. The
previous export is then archived to that sibling folder; cleanup is left to your retention policy.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from assayer.errors import InputError, NotFoundError
from assayer.functions.columns import column, columns_of_type
from assayer.storage import files
from assayer.storage.shards import SHARD_COLUMN, build_job_filter, sharded

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
FORMATS = tuple(_FORMAT_OPTIONS)

_VERSION_PATTERN = re.compile(r"export=(\d{8})-[0-9a-f]{12}")


class Export:
    """An export folder. Files are sharded by a hash of the job id, so a fetch reads only a few."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "json"
    ) -> None:
        if file_format not in FORMATS:
            raise InputError(
                f"Unknown export format {file_format}; use {' or '.join(FORMATS)}"
            )
        self._spark = spark
        self._path = path.rstrip("/")
        self._format = file_format

    def write(self, results: DataFrame, shard_digits: int = 1) -> None:
        """Replace the export, using ``16 ** shard_digits`` shards. CSV stores nested values as JSON."""
        if self._format == "csv":
            nested_columns = columns_of_type(results, ArrayType, MapType, StructType)
            results = results.withColumns(
                {
                    name: to_json(column(name), _FORMAT_OPTIONS["json"])
                    for name in nested_columns
                }
            )
        old_versions = self._versions()
        versions_dir = f"{self._path}.versions"
        version_number = (
            int(_VERSION_PATTERN.fullmatch(old_versions[-1])[1]) + 1
            if old_versions
            else 1
        )
        version = f"export={version_number:08d}-{uuid.uuid4().hex[:12]}"
        sharded_results = sharded(results, shard_digits)
        sharded_results.write.save(
            f"{versions_dir}/{version}",
            self._format,
            partitionBy=SHARD_COLUMN,
            **_FORMAT_OPTIONS[self._format],
        )
        files.write_text(
            self._spark,
            f"{versions_dir}/{version}/_schema",
            sharded_results.schema.json(),
        )
        files.make_folder(self._spark, self._path)
        files.rename(
            self._spark, f"{versions_dir}/{version}", f"{self._path}/{version}"
        )
        for old_version in old_versions:
            files.rename(
                self._spark,
                f"{self._path}/{old_version}",
                f"{versions_dir}/{old_version}",
            )

    def read(self) -> DataFrame:
        """Read the exported records. JSON exports also include the raw text as ``document``."""
        return self._records().drop(SHARD_COLUMN)

    def fetch(self, job_id: str) -> Row:
        """Return a job's record, or raise ``NotFoundError`` if the job was not exported."""
        record = (
            self._records().filter(build_job_filter(job_id)).drop(SHARD_COLUMN).first()
        )
        if record is None:
            raise NotFoundError(f"No results for job {job_id}")
        return record

    def _versions(self) -> list[str]:
        return sorted(
            filter(
                _VERSION_PATTERN.fullmatch, files.list_names(self._spark, self._path)
            )
        )

    def _records(self) -> DataFrame:
        if not (versions := self._versions()):
            raise NotFoundError(f"Nothing has been exported to {self._path}")
        folder = f"{self._path}/{versions[-1]}"
        reader = self._spark.read
        schema = StructType.fromJson(
            json.loads(files.read_text(self._spark, f"{folder}/_schema"))
        )
        if self._format == "csv":
            return reader.load(folder, "csv", schema, **_FORMAT_OPTIONS["csv"]).fillna(
                {"job_id": ""}
            )
        parsed = from_json("value", schema[:-1], _FORMAT_OPTIONS["json"])
        return reader.load(
            folder, "text", f"value string, {SHARD_COLUMN} string"
        ).select(inline(array(parsed)), col("value").alias("document"), SHARD_COLUMN)
