"""Deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key.

    Uses an aggregate instead of a window so that each task shuffles only one row for a hot key.
    """
    value_cols = [name for name in df.columns if name != key]
    latest_df = df.groupBy(key).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    )
    return latest_df.select(key, "latest.*")
