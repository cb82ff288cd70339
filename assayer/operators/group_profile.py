"""Per-group summary statistics for numeric columns, robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from assayer.functions.columns import quote, require_columns, require_numeric, unpivot
from assayer.functions.numbers import finite_sql
from assayer.operators.profile import MOMENTS
from assayer.operators.quantiles import QUARTILES, quartiles_by_key


def profile_by_group(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Compute moments and exact quartiles of each measure's finite values, grouped by ``key``.

    Quartiles use iterative histogram refinement, so no task sorts or sketches an entire group.
    """
    require_columns(df, [key])
    require_numeric(df, measures)
    aliases = {index: f"value{index}" for index in range(len(measures))}
    exprs = (
        f"{finite_sql(name)} AS {alias}"
        for name, alias in zip(measures, aliases.values())
    )
    # Wrap the key in a struct to make the join null-safe.
    unpivoted_df = unpivot(
        df.selectExpr(f"struct({quote(key)} AS own) AS key", *exprs), aliases, ["key"]
    )
    group_cols = ["key", "column_id"]
    moments_df = unpivoted_df.groupBy(*group_cols).agg(
        expr("count(*) AS row_count"),
        expr("count(value) AS value_count"),
        *(expr(f"{function}(value) AS {name}") for name, function in MOMENTS.items()),
    )
    return moments_df.join(
        quartiles_by_key(unpivoted_df, group_cols), group_cols, "left"
    ).select(
        col("key.own").alias(key),
        get(lit(list(measures)), "column_id").alias("column_name"),
        "row_count",
        "value_count",
        *MOMENTS,
        *(
            expr(f"quartiles[{index}] AS {name}")
            for index, name in enumerate(QUARTILES)
        ),
    )
