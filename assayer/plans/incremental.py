"""Persisted aggregates that are updated incrementally, without rescanning earlier loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from assayer.functions.columns import string_sql
from assayer.functions.numbers import finite_sql
from assayer.operators import summaries, timeseries
from assayer.storage.tables import UpsertTable, Table


class DailyTotals:
    """Daily aggregates of a value column. Late rows update their event date, with no cutoff."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str = "timestamp",
        value: str = "value",
    ) -> None:
        self._table = UpsertTable(spark, path, self._merge)
        self._time, self._value = time, value

    @staticmethod
    def _merge(daily_df: DataFrame) -> DataFrame:
        return timeseries.merge_periods(
            daily_df, ["day"], F.max("last_load").alias("last_load")
        )

    def add(self, df: DataFrame, load_number: int) -> None:
        """Merge a load into the aggregates, skipping load numbers that are already merged."""
        daily_df = timeseries.aggregate_by_period(df, self._time, self._value)
        self._table.upsert(
            daily_df.withColumn("last_load", lit(load_number)), str(load_number)
        )

    def read(self) -> DataFrame:
        """Return one row per day. ``last_load`` is the highest load number with data for it."""
        return self._table.read_merged()


class RunningProfile:
    """Running counts for all columns, plus range, mean and stddev of finite measure values."""

    def __init__(
        self, spark: SparkSession, path: str, measure_cols: Sequence[str]
    ) -> None:
        self._summaries = UpsertTable(
            spark, f"{path}/summaries", summaries.merge_summaries
        )
        self._measures = list(measure_cols)

    def add(self, df: DataFrame, load_id: str) -> None:
        """Merge a load into the profile, skipping load IDs that are already merged."""
        self._summaries.upsert(summaries.summarize(df, self._measures), load_id)

    def read(self) -> DataFrame:
        """Return the profile with one row per column."""
        return summaries.finalize_summaries(self._summaries.read_merged())


class DistinctProfile(RunningProfile):
    """A running profile that also tracks the exact distinct count of each measure column.

    Each value is stored once, by the first load that contains it. That load's summary records how
    many new values it added, so reading the profile never scans the values table.
    """

    def __init__(
        self, spark: SparkSession, path: str, measure_cols: Sequence[str]
    ) -> None:
        super().__init__(spark, path, measure_cols)
        self._values = Table(spark, f"{path}/values")

    def add(self, df: DataFrame, load_id: str) -> None:
        """Merge a load. If interrupted between the two writes, a retry performs only the second."""
        summary_df = summaries.summarize(df, self._measures)
        stack_args = ", ".join(
            f"{string_sql(name)}, {finite_sql(name)}" for name in self._measures
        )
        unpivoted_df = df.selectExpr(
            f"stack({len(self._measures)}, {stack_args}) AS (column_name, value)"
        )
        distinct_df = unpivoted_df.filter("value IS NOT NULL").distinct()
        self._values.append(
            self._values.unseen(distinct_df, distinct_df.columns), load_id
        )
        new_values_by_column = self._values.read(load_id).groupBy("column_name")
        counts_df = new_values_by_column.agg(expr("count(*) AS unique_count"))
        self._summaries.upsert(
            summary_df.join(counts_df, "column_name", "left"), load_id
        )

    def read(self) -> DataFrame:
        """Return one row per measure column, with its distinct count in ``unique_values``."""
        measures_df = super().read().filter(col("column_name").isin(self._measures))
        return measures_df.withColumnRenamed("unique_count", "unique_values").fillna(
            {"unique_values": 0}
        )
