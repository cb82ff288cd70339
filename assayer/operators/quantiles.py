"""Exact quartiles without sorting or shuffling the values.

Each pass builds a bounded histogram and keeps the bucket containing each target rank. The first
histogram is logarithmic, so the value range need not be known in advance. Each later pass splits
the selected bucket into equal-width buckets, gaining 16 bits of precision. A rank is resolved when
its bucket holds a single distinct value, which typically takes two passes and at most four.

Two passes cost about half as much as one ``percentile_approx`` pass, and no single task has to
merge the sketches for an entire column.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from assayer.execution import create_local_df, materialize, union_all
from assayer.functions.columns import rename_by_position, require_numeric, unpivot
from assayer.functions.numbers import double_sql
from assayer.operators.lookup import Lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_BUCKETS_PER_OCTAVE = 128
_BUCKETS_PER_SPLIT = 65_536

# The smallest positive double is 2^-1074, so this offset makes every logarithm positive.
_EXPONENT_OFFSET = 1100


class Quartiles(NamedTuple):
    """A column's value count and quartiles. The quartiles are ``None`` if it has no values."""

    value_count: int = 0
    q1: float | None = None
    median: float | None = None
    q3: float | None = None


def _build_histogram(
    values_df: DataFrame, keys: list[str], bucket_sql: str
) -> DataFrame:
    """Compute each bucket's min, max and size, plus the cumulative count ``below`` it."""
    buckets_df = values_df.groupBy(*keys, expr(f"{bucket_sql} AS bucket")).agg(
        *map(expr, ["sum(weight) AS size", "min(value) AS low", "max(value) AS high"])
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return buckets_df.selectExpr(
        "*",
        f"sum(size) OVER ({partition_clause} ORDER BY bucket) - size AS below",
        f"sum(size) OVER ({partition_clause}) AS total",
    )


def _locate_rank_buckets(histogram_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the bucket containing each target rank, with the rank relative to that bucket."""
    matched_df = histogram_df.filter("rank > below AND rank <= below + size")
    columns = (*keys, "quartile", "low", "high", "size", "total")
    return matched_df.selectExpr(
        *columns, "rank - below AS rank", "low = high AS is_found"
    )


def _find_initial_buckets(values_df: DataFrame, keys: list[str]) -> DataFrame:
    log_sql = f"log2(abs(value)) + {_EXPONENT_OFFSET}"
    bucket_sql = (
        f"coalesce(signum(value) * rint(({log_sql}) * {_BUCKETS_PER_OCTAVE}), 0)"
    )
    ranks_sql = ", ".join(
        f"bigint(ceil({quantile} * total))" for quantile in QUARTILES.values()
    )
    targets_sql = f"posexplode(array({ranks_sql})) AS (quartile, rank)"
    return _locate_rank_buckets(
        _build_histogram(values_df, keys, bucket_sql).selectExpr("*", targets_sql), keys
    )


def _refine_buckets(
    values_df: DataFrame, keys: list[str], ranges_sql: str
) -> DataFrame:
    """Subdivide the buckets in ``ranges_sql``, a SQL array of each group's unresolved ranks."""
    in_range_df = values_df.selectExpr("*", f"inline({ranges_sql})").filter(
        "value >= low AND value <= high"
    )
    bucket_sql = f"floor((value - low) / (high - low) * {_BUCKETS_PER_SPLIT})"
    return _locate_rank_buckets(
        _build_histogram(in_range_df, [*keys, "quartile", "rank"], bucket_sql), keys
    )


def _ranges_sql(targets: list[Row], column_count: int) -> str:
    ranges_by_column = [[] for _ in range(column_count)]
    for target in targets:
        ranges_by_column[target.column_id].append(
            f"struct({target.quartile} AS quartile, {target.rank}L AS rank, "
            f"{double_sql(target.low)} AS low, {double_sql(target.high)} AS high)"
        )
    arrays_sql = ", ".join(f"array({', '.join(ranges)})" for ranges in ranges_by_column)
    return f"get(array({arrays_sql}), column_id)"


def quartiles_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``quartiles`` of non-null ``value`` per key, for any key cardinality."""
    values_df = df.filter("value IS NOT NULL").selectExpr("*", "1L AS weight")
    pass_dfs = [materialize(_find_initial_buckets(values_df, keys))]
    while not (unresolved_df := pass_dfs[-1].filter("NOT is_found")).isEmpty():
        ranges = expr("collect_list(struct(quartile, rank, low, high)) AS ranges")
        lookup = Lookup(unresolved_df.groupBy(*keys).agg(ranges), keys)
        pass_dfs.append(
            materialize(
                _refine_buckets(lookup.attach(values_df, "ranges"), keys, "ranges")
            )
        )
    resolved_df = union_all(pass_dfs).filter("is_found")
    return resolved_df.groupBy(*keys).agg(
        expr("sort_array(collect_list(low)) AS quartiles")
    )


def find_quartiles(
    values_df: DataFrame, column_count: int, rank_error: float = 0.0
) -> list[Quartiles]:
    """Compute quartiles per ``column_id`` from rows with a non-null ``value`` and a ``weight``.

    Ranks are rounded up, so quartiles are never interpolated. NaN sorts above all other values.
    ``rank_error`` is the allowed error in rank as a fraction of the value count. A nonzero
    tolerance can save a pass.
    """
    targets = _find_initial_buckets(values_df, ["column_id"]).collect()
    quartiles = [Quartiles()] * column_count
    for target in targets:
        quartiles[target.column_id] = Quartiles(target.total)
    while True:
        unresolved = []
        for target in targets:
            current = quartiles[target.column_id]
            if target.is_found or target.size <= rank_error * current.value_count:
                name = list(QUARTILES)[target.quartile]
                quartiles[target.column_id] = current._replace(**{name: target.low})
            else:
                unresolved.append(target)
        if not unresolved:
            return quartiles
        targets = _refine_buckets(
            values_df, ["column_id"], _ranges_sql(unresolved, column_count)
        ).collect()


def exact_quartiles(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact quartiles per dataset column, ignoring nulls and NaN."""
    column_keys, unpivoted_dfs = [], []
    for dataset, df in datasets.items():
        require_numeric(df, df.columns)
        renamed_df = rename_by_position(df)
        value_exprs = dict(
            enumerate(
                (f"double({name})" for name in renamed_df.columns), len(column_keys)
            )
        )
        unpivoted_dfs.append(unpivot(renamed_df, value_exprs))
        column_keys += [(dataset, name) for name in df.columns]
    values_df = (
        union_all(unpivoted_dfs)
        .filter("value != double('nan')")
        .selectExpr("*", "1L AS weight")
    )
    rows = (
        (*key, *quartiles)
        for key, quartiles in zip(
            column_keys, find_quartiles(values_df, len(column_keys))
        )
    )
    quartile_fields = ", ".join(f"{name} double" for name in QUARTILES)
    schema = (
        f"dataset string, column_name string, value_count bigint, {quartile_fields}"
    )
    return create_local_df(values_df.sparkSession, rows, schema)
