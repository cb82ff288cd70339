"""Column means and covariances, the sufficient statistics for fitting a linear model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id

# SQL needs one aggregate per column pair. Above this many columns, a matrix product is faster.
_MAX_COLUMNS_IN_SQL = 4

# Number of tasks that merge partial moments, which bounds the rows collected to the driver.
_MERGE_TASKS = 32

_PARTIAL_MOMENTS_SCHEMA = (
    "is_training boolean, count bigint, mean array<double>, covariance array<double>, "
    "low array<double>, high array<double>"
)


@dataclass(frozen=True)
class Moments:
    """Row count, means, population covariances, minimums and maximums for a set of rows."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix with one row per observation."""
        count = len(matrix)
        mean = matrix.sum(axis=0) / max(count, 1)
        centered = matrix - mean
        covariance = centered.T @ centered / max(count, 1)
        low = matrix.min(axis=0, initial=np.inf)
        high = matrix.max(axis=0, initial=-np.inf)
        return cls(count, mean, covariance, low, high)

    @classmethod
    def from_record(cls, record: dict) -> Moments:
        """Deserialize moments from the format produced by ``to_record``."""
        mean, low, high = (np.array(record[name]) for name in ("mean", "low", "high"))
        covariance = np.reshape(record["covariance"], (len(mean), len(mean)))
        return cls(record["count"], mean, covariance, low, high)

    def to_record(self) -> dict:
        """Serialize the moments to a dict of scalars and flat lists."""
        arrays = {
            name: getattr(self, name) for name in ("mean", "covariance", "low", "high")
        }
        return {"count": self.count} | {
            name: a.ravel().tolist() for name, a in arrays.items()
        }

    @property
    def is_constant(self) -> np.ndarray:
        """Boolean mask of the columns with fewer than two distinct values."""
        return self.low >= self.high

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        count = self.count + other.count
        weight = other.count / max(count, 1)
        delta = other.mean - self.mean
        covariance = (
            (1 - weight) * self.covariance
            + weight * other.covariance
            + weight * (1 - weight) * np.outer(delta, delta)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(count, self.mean + weight * delta, covariance, low, high)


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the ``Moments`` fields, with row-major covariances."""

    def covariance_sql(left: str, right: str) -> str:
        first, second = sorted((left, right))
        return (
            f"var_pop({first})" if first == second else f"covar_pop({first}, {second})"
        )

    field_exprs = {
        "mean": [f"avg({name})" for name in columns],
        "covariance": [
            covariance_sql(left, right) for left in columns for right in columns
        ],
        "low": [f"min({name})" for name in columns],
        "high": [f"max({name})" for name in columns],
    }
    array_exprs = (
        f"array({', '.join(exprs)}) AS {name}" for name, exprs in field_exprs.items()
    )
    return [expr("count(*) AS count"), *map(expr, array_exprs)]


def _to_record_batches(totals: dict[bool, Moments]) -> Iterator[pa.RecordBatch]:
    records = [
        {"is_training": split} | moments.to_record()
        for split, moments in totals.items()
    ]
    yield pa.RecordBatch.from_pylist(records)


def _compute_partial_moments(
    df: DataFrame, columns: Sequence[str], empty_moments: Moments
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {True: empty_moments, False: empty_moments}
        for batch in batches:
            matrix = np.column_stack([batch[name].to_numpy() for name in columns])
            splits = batch["is_training"].to_numpy(zero_copy_only=False)
            for split, total in totals.items():
                totals[split] = total.merge(Moments.of(matrix[splits == split]))
        yield from _to_record_batches(totals)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {True: empty_moments, False: empty_moments}
        for record in (record for batch in batches for record in batch.to_pylist()):
            split = record["is_training"]
            totals[split] = totals[split].merge(Moments.from_record(record))
        yield from _to_record_batches(totals)

    partials_df = df.select("is_training", *columns).mapInArrow(
        aggregate_partition, _PARTIAL_MOMENTS_SCHEMA
    )
    partition_key = pmod(spark_partition_id(), lit(_MERGE_TASKS))
    return (
        partials_df.repartition(partition_key)
        .mapInArrow(merge_partials, _PARTIAL_MOMENTS_SCHEMA)
        .filter("count > 0")
    )


def collect_moments(df: DataFrame, columns: Sequence[str]) -> tuple[Moments, Moments]:
    """Compute the training and test moments in a single pass, splitting on ``is_training``."""
    empty_moments = Moments.of(np.empty((0, len(columns))))
    if len(columns) <= _MAX_COLUMNS_IN_SQL:
        partials_df = df.groupBy("is_training").agg(*moment_aggregates(columns))
    else:
        partials_df = _compute_partial_moments(df, columns, empty_moments)
    records = [row.asDict() for row in partials_df.collect()]

    def merge_split(is_training: bool) -> Moments:
        partials = (
            Moments.from_record(r) for r in records if r["is_training"] == is_training
        )
        return reduce(Moments.merge, partials, empty_moments)

    return merge_split(True), merge_split(False)
