"""Load large text files into a typed table and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnotnull, isnull, lit, when

from assayer.sources.lines import LINE_KEY, parse_delimited, parse_json
from assayer.storage.tables import Table

_RECORDS, _QUARANTINE = "records", "quarantine"


class LineLoader:
    """Writes a typed table and its quarantine table in a single pass and one atomic commit.

    Lines are keyed by file and line number. Previously loaded lines are skipped, so a rerun does
    not duplicate rows in either output.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tables = Table(spark, path, partition_by=["table"])

    def load_delimited(
        self, lines_df: DataFrame, schema: str, delimiter: str = ";"
    ) -> None:
        """Load delimited lines. Malformed lines are written only to the quarantine table."""
        parsed_df = parse_delimited(
            self._tables.unseen(lines_df, LINE_KEY), schema, delimiter
        )
        self._store(parsed_df, isnull("problem"))

    def load_json(self, lines_df: DataFrame, schema: str) -> None:
        """Load JSON Lines. A record with an invalid field is both loaded and quarantined."""
        parsed_df = parse_json(self._tables.unseen(lines_df, LINE_KEY), schema)
        self._store(parsed_df, expr("problem IS DISTINCT FROM 'corrupt'"))

    def records(self) -> DataFrame:
        """Return the typed records."""
        return (
            self._tables.read().filter(col("table") == _RECORDS).drop("table", "line")
        )

    def quarantine(self) -> DataFrame:
        """Return the position, raw text and parse error of each quarantined line."""
        quarantined_df = self._tables.read().filter(col("table") == _QUARANTINE)
        return quarantined_df.select(*LINE_KEY, "line", "problem")

    def all_lines(self) -> DataFrame:
        """Return one row per loaded line, with any parse error and the values that parsed."""
        is_duplicate = (col("table") == _RECORDS) & isnotnull("problem")
        return self._tables.read().filter(~is_duplicate).drop("table", "line")

    def _store(self, parsed_df: DataFrame, is_parseable: Column) -> None:
        has_error = isnotnull("problem")
        target_tables = (
            when(~has_error, lit([_RECORDS]))
            .when(is_parseable, lit([_RECORDS, _QUARANTINE]))
            .otherwise(lit([_QUARANTINE]))
        )
        output_df = parsed_df.withColumn("line", when(has_error, col("line")))
        self._tables.append(output_df.withColumn("table", explode(target_tables)))
