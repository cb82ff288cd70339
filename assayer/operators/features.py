"""Feature preprocessing: invalid row filtering, scaling and train/test splitting.

All randomness comes from hashing a seed with the data, so results are deterministic regardless
of row order, file partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, when

from assayer.errors import InputError
from assayer.execution import repartition_by_keys
from assayer.functions.columns import column, quote, require_columns, require_numeric
from assayer.functions.numbers import all_finite, double_sql

SEED = 42

_COPIES_PER_BLOCK = 100_000


def filter_finite_rows(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given numeric columns.

    With ``strict``, a null or NaN raises ``InputError`` instead.
    """
    if not columns:
        raise InputError("At least one column is needed")
    require_numeric(df, columns)
    is_missing = " OR ".join(
        f"nanvl(double({quote(name)}), NULL) IS NULL" for name in columns
    )
    if strict and not df.filter(is_missing).isEmpty():
        raise InputError(f"Null or NaN in the columns {', '.join(columns)}")
    return df.filter(all_finite(columns))


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns into an MLlib vector, replacing nulls with NaN."""
    values = (f"coalesce(double({quote(name)}), double('nan'))" for name in features)
    return array_to_vector(expr(f"array({', '.join(values)})"))


def deterministic_uniform(seed: int, columns: Sequence[str]) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and column values."""
    hash_sql = f"xxhash64({int(seed)}L, {', '.join(map(quote, columns))})"
    return expr(f"shiftrightunsigned({hash_sql}, 11) / {2**53}D")


def assign_split(
    df: DataFrame,
    key_cols: Sequence[str],
    weights: Mapping[str, float],
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: a name from ``weights``, sampled per key in proportion to its weight."""
    require_columns(df, key_cols)
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise InputError(
            "Weights must not be negative, and at least one must be positive"
        )
    uniform = deterministic_uniform(seed, key_cols)
    bounds = list(accumulate(weights.values()))
    choices = (
        when(uniform < bound / bounds[-1], name) for name, bound in zip(weights, bounds)
    )
    return df.withColumn("split", coalesce(*choices))


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``copy_no`` sequence number to distinguish duplicate rows.

    Duplicates are counted and then regenerated in blocks to avoid skew: no single task has to
    number every copy of a row that dominates the table.
    """
    counts_df = df.groupBy(*map(column, df.columns)).agg(count("*").alias("_copies"))
    blocks_df = counts_df.selectExpr(
        "*", f"explode(sequence(1L, _copies, {_COPIES_PER_BLOCK}L)) AS _first"
    )
    sequence_sql = f"sequence(_first, least(_copies, _first + {_COPIES_PER_BLOCK - 1}))"
    return repartition_by_keys(blocks_df, *map(column, blocks_df.columns)).selectExpr(
        *map(quote, df.columns), f"explode({sequence_sql}) AS copy_no"
    )


@dataclass(frozen=True)
class Holdout:
    """Configuration for a random train/test split.

    ``key`` lists the columns that identify a row. Without a key, duplicate rows are numbered
    first, at the cost of a shuffle, so that each copy is assigned to a split independently.
    """

    train_share: float = 0.8
    seed: int = SEED
    key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.train_share <= 1:
            raise InputError("train_share must lie between 0 and 1")


def coordinate_names(num_features: int) -> list[str]:
    """Return the internal feature column names ``x0``, ``x1``, ..."""
    return [f"x{index}" for index in range(num_features)]


def as_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert a small Arrow table to a matrix with one row per selected column."""
    return np.stack([table[name].to_numpy() for name in columns]).astype(float)


def prepare_examples(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    holdout: Holdout | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the finite rows as doubles ``y``, ``x0``, ``x1``, ... with an ``is_training`` flag."""
    if not features:
        raise InputError("At least one feature is needed")
    source_cols = dict(zip(["y", *coordinate_names(len(features))], [label, *features]))
    valid_df = filter_finite_rows(df, list(source_cols.values()))
    values = [
        expr(f"double({quote(source)}) AS {name}")
        for name, source in source_cols.items()
    ]
    if holdout is None:
        return valid_df.select(*keep, *values, expr("true AS is_training"))
    if holdout.key:
        require_columns(df, holdout.key)
        is_training = (
            deterministic_uniform(holdout.seed, holdout.key) < holdout.train_share
        )
        return valid_df.select(*keep, *values, is_training.alias("is_training"))
    numbered_df = number_duplicates(valid_df.select(*keep, *values))
    is_training = (
        deterministic_uniform(holdout.seed, numbered_df.columns) < holdout.train_share
    )
    return numbered_df.select(*keep, *source_cols, is_training.alias("is_training"))


def deviation_sql(value: str) -> str:
    """Build SQL for the sample standard deviation, exactly 0 for constant or single-value input."""
    return f"if(min({value}) < max({value}), stddev_samp({value}), 0)"


def _reciprocal(divisor: float) -> float:
    return 1 / divisor if divisor else 0.0


@dataclass(frozen=True)
class FeatureSpace:
    """Feature columns and their scaling divisors. A divisor of 0 scales its feature to 0.

    ``mean`` holds the feature means after scaling.
    """

    features: tuple[str, ...]
    divisors: tuple[float, ...]
    row_count: int
    mean: tuple[float, ...]

    @classmethod
    def measure(
        cls, df: DataFrame, features: Sequence[str], scale: bool
    ) -> FeatureSpace:
        """Fit on finite rows in one pass; ``scale`` divides by the sample standard deviation."""
        values = [f"double({quote(name)})" for name in features]
        stats_df = filter_finite_rows(df, features).selectExpr(
            "count(*)",
            f"array({', '.join(f'coalesce(avg({value}), 0)' for value in values)})",
            f"array({', '.join(map(deviation_sql, values))})",
        )
        row_count, means, stddevs = stats_df.first()
        divisors = tuple(stddevs) if scale else (1.0,) * len(values)
        factors = np.array([_reciprocal(divisor) for divisor in divisors])
        return cls(tuple(features), divisors, row_count, tuple(factors * means))

    @property
    def names(self) -> list[str]:
        """The names of the coordinate columns returned by ``points``."""
        return coordinate_names(len(self.features))

    def coordinates(self) -> list[str]:
        """Build SQL for each scaled feature. Nulls become NaN to avoid downstream null checks."""
        factors = (double_sql(_reciprocal(divisor)) for divisor in self.divisors)
        return [
            f"coalesce(double({quote(name)}), double('nan')) * {factor} + 0"
            for name, factor in zip(self.features, factors)
        ]

    def points(self, df: DataFrame, *keep: Column) -> DataFrame:
        """Return the scaled coordinates of the rows whose features are all finite."""
        scaled = (
            expr(f"{sql} AS {name}")
            for sql, name in zip(self.coordinates(), self.names)
        )
        return filter_finite_rows(df, self.features).select(*keep, *scaled)


def scale_features(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Drop non-finite rows and divide each feature by its sample standard deviation.

    The output columns are ``scaled1``, ``scaled2``, ... and are not mean-centered. With
    ``strict``, a null or NaN feature raises ``InputError`` instead of dropping the row.
    """
    valid_df = filter_finite_rows(df, features, strict)
    coordinates = FeatureSpace.measure(df, features, scale=True).coordinates()
    scaled = (
        f"{sql} AS scaled{index}" for index, sql in enumerate(coordinates, start=1)
    )
    return valid_df.selectExpr(*map(quote, keep), *scaled)
