"""Skew-aware joins against a lookup table with one row per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from assayer.execution import materialize

MAX_BROADCAST_BYTES = 32 << 20

_NUM_SLOTS = 4096


def attach_single_row(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a DataFrame with at most one row to ``df`` using a scalar subquery."""
    attached_df = df.withColumn(
        "_single", single_row_df.selectExpr("struct(*)").scalar()
    )
    return attached_df.selectExpr("*", "_single.*").drop("_single")


def _fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    return size_bytes <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes)


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join on unique keys and add a size-based join hint.

    Small inputs are broadcast. Large ones use a shuffle hash join to avoid sorting the wide side.
    """
    df = materialize(df)
    return df.hint("broadcast" if _fits_broadcast(df) else "shuffle_hash")


class Lookup:
    """A lookup table with one row per key, materialized and sized before it is joined.

    A small lookup table is broadcast to avoid shuffling the other side of the join.
    Otherwise the join is salted in proportion to each key's row count.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], max_broadcast_bytes: int | None = None
    ) -> None:
        self.keys = list(keys)
        self.frame = materialize(df)
        self._is_small = not self.keys or _fits_broadcast(
            self.frame, max_broadcast_bytes
        )

    def attach(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Join the given lookup columns onto ``df``. Use a ``left`` join to keep unmatched rows.

        The join is null-safe. Without join keys the lookup table must have at most one row, and
        the added columns are null if it is empty.
        """
        if not self.keys:
            return attach_single_row(df, self.frame.select(*columns))
        join_keys, lookup_df = self.keys, self.frame.select(*self.keys, *columns)
        if not self._is_small:
            num_salts = self._salts(df)
            # Integer columns are cheap to hash and stay deterministic across task retries.
            integer_columns = [
                f.name for f in df.schema if isinstance(f.dataType, IntegralType)
            ]
            row_hash = xxhash64(spark_partition_id(), *integer_columns)
            df = df.withColumn("_salt", pmod(row_hash, num_salts).cast("int"))
            lookup_df = lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
            join_keys = [*join_keys, "_salt"]
        aliases = {key: f"_lookup_{key}" for key in join_keys}
        lookup_df = lookup_df.withColumnsRenamed(aliases)
        condition = expr(
            " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
        )
        joined_df = df.join(
            lookup_df.hint("broadcast" if self._is_small else "merge"), condition, how
        )
        return joined_df.drop("_salt", *aliases.values())

    def _salts(self, df: DataFrame) -> Column:
        """Return an expression for the number of salt values to use for each key.

        Keys are hashed into a fixed number of slots. Each slot's salt count is its row count
        divided by the average, rounded up. This bounds the data collected to the driver and at
        most doubles the lookup table.
        """
        slot = pmod(xxhash64(*self.keys), lit(_NUM_SLOTS)).cast("int")
        counts = dict(df.groupBy(slot).count().collect())
        avg_count = max(sum(counts.values()) / _NUM_SLOTS, 1)
        salt_counts = (
            math.ceil(counts.get(index, 1) / avg_count) for index in range(_NUM_SLOTS)
        )
        return get(expr(f"array({', '.join(map(str, salt_counts))})"), slot)
