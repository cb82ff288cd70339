"""Exact silhouette scores under squared Euclidean distance, without pairwise comparisons.

The mean squared distance from a point to a group's points equals its squared distance to the group
mean plus the group variance. Scoring therefore only needs each group's size, mean and variance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, isnotnull

from assayer.execution import materialize
from assayer.functions.columns import column, require_columns, string_sql
from assayer.functions.distances import (
    squared_distance_matrix,
    squared_distance_sql,
    squared_distances_to_centers,
)
from assayer.operators.features import FeatureSpace, as_matrix
from assayer.operators.lookup import Lookup

# Maximum number of groups to collect and inline into the query plan as literals.
MAX_INLINED_GROUPS = 100

# Above that limit, group statistics are broadcast in blocks of roughly this many values.
NUMBERS_PER_BLOCK = 4_000_000

_MAX_DISTANCES_PER_BATCH = 1 << 18


def with_silhouette_score(points: DataFrame) -> DataFrame:
    """Add ``score`` from ``own``, ``nearest_other`` and the ``size`` of the point's own group.

    ``own`` and ``nearest_other`` are mean squared distances to all points in a group. The score is
    null if there is no other group, and 0 for a point in a singleton group.
    """
    with_intra_distance = points.withColumn(
        "to_rest", expr("own * size / greatest(size - 1, 1)")
    )
    score_sql = (
        "CASE WHEN nearest_other IS NULL THEN NULL "
        "WHEN size = 1 OR to_rest = nearest_other THEN 0 "
        "ELSE (nearest_other - to_rest) / greatest(nearest_other, to_rest) END"
    )
    return with_intra_distance.withColumn("score", expr(score_sql))


def score_from_distances(points: DataFrame) -> DataFrame:
    """Add ``score`` from the ``cluster`` index and the ``spreads`` and ``sizes`` arrays."""
    before = "slice(spreads, 1, cluster)"
    after = "slice(spreads, cluster + 2, size(spreads))"
    return with_silhouette_score(
        points.selectExpr(
            "*",
            "sizes[cluster] AS size",
            "spreads[cluster] AS own",
            f"least(array_min({before}), array_min({after})) AS nearest_other",
        )
    )


def score_points(
    spreads: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute silhouette scores within a task, as the NumPy version of ``score_from_distances``.

    ``spreads`` holds mean squared distances, with one row per group and one column per point.
    """
    is_own_group = np.arange(len(sizes))[:, None] == labels
    nearest_other = np.where(is_own_group, np.inf, spreads).min(axis=0)
    size = sizes[labels]
    intra_distance = spreads.T[is_own_group.T] * size / np.maximum(size - 1, 1)
    diff = nearest_other - intra_distance
    max_distance = np.maximum(nearest_other, intra_distance)
    return np.divide(
        diff, max_distance, out=np.zeros(len(diff)), where=(size > 1) & (diff != 0)
    )


def _score_few_groups(
    points: DataFrame, feature_columns: Sequence[str], groups: list[Row]
) -> DataFrame:
    labels, sizes, means, variances = zip(*groups)
    position_sql = f"array_position(array({', '.join(map(string_sql, labels))}), label)"
    return score_from_distances(
        points.select(
            "label",
            expr(f"int({position_sql}) - 1 AS cluster"),
            expr(f"array({', '.join(map(str, sizes))}) AS sizes"),
            squared_distances_to_centers(feature_columns, means, variances).alias(
                "spreads"
            ),
        )
    )


def _update_nearest_other(
    points: DataFrame, feature_columns: Sequence[str], groups: DataFrame
) -> DataFrame:
    """Update each point's running minimum ``nearest_other`` against one block of groups."""
    mean_exprs = (
        f"mean[{index}] AS {name}" for index, name in enumerate(feature_columns)
    )
    group_stats = groups.selectExpr(
        "unhex(md5(label)) AS digest", "variance", *mean_exprs
    )
    block = points.sparkSession.sparkContext.broadcast(group_stats.toArrow())

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centers = as_matrix(block.value, feature_columns).T
        variances = as_matrix(block.value, ["variance"]).T
        for batch in batches:
            own_indices = (
                pc.index_in(batch["digest"], block.value["digest"])
                .fill_null(-1)
                .to_numpy()
            )
            coordinates = as_matrix(batch, feature_columns)
            step = _MAX_DISTANCES_PER_BATCH // len(batch) + 1
            min_distances = batch["nearest_other"].to_numpy()
            for indices in np.split(
                np.arange(len(centers)), range(step, len(centers), step)
            ):
                distances = (
                    squared_distance_matrix(coordinates, centers[indices])
                    + variances[indices]
                )
                distances[indices[:, None] == own_indices] = np.inf
                min_distances = np.minimum(
                    min_distances, distances.min(axis=0, initial=np.inf)
                )
            yield batch.drop_columns("nearest_other").append_column(
                "nearest_other", pa.array(min_distances)
            )

    return points.mapInArrow(update_batches, points.schema)


def _score_many_groups(
    points: DataFrame, feature_columns: Sequence[str], groups: DataFrame
) -> DataFrame:
    """Score points against all broadcast blocks in one pass, without materializing the points."""
    lookup = Lookup(groups, ["label"])
    num_blocks = math.ceil(
        lookup.frame.count() * (len(feature_columns) + 3) / NUMBERS_PER_BLOCK
    )
    points = points.selectExpr(
        "*", "unhex(md5(label)) AS digest", "double('inf') AS nearest_other"
    )
    for block_id in range(num_blocks):
        block_groups = lookup.frame.filter(
            f"pmod(xxhash64(label), {num_blocks}) = {block_id}"
        )
        points = _update_nearest_other(points, feature_columns, block_groups)
    own_distance = expr(f"{squared_distance_sql(feature_columns, 'mean')} + variance")
    return with_silhouette_score(
        lookup.attach(points, "size", "mean", "variance").withColumn(
            "own", own_distance
        )
    )


def evaluate_grouping(df: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """Evaluate the ``group`` column, cast to string, as cluster labels for the scaled features.

    Returns each group's ``size``, ``wcss`` and mean ``silhouette``, plus the mean over all points.
    """
    require_columns(df, [group])
    labelled_df = df.filter(isnotnull(column(group)))
    space = FeatureSpace.measure(labelled_df, features, scale=True)
    feature_columns = space.names
    points = space.points(labelled_df, column(group).cast("string").alias("label"))
    groups = points.groupBy("label").agg(
        expr("count(*) AS size"),
        expr(f"array({', '.join(f'avg({name})' for name in feature_columns)}) AS mean"),
        expr(
            f"{' + '.join(f'var_pop({name})' for name in feature_columns)} AS variance"
        ),
    )
    groups = materialize(groups)
    group_rows = groups.take(MAX_INLINED_GROUPS + 1)
    if 0 < len(group_rows) <= MAX_INLINED_GROUPS:
        scored_df = _score_few_groups(points, feature_columns, group_rows)
    else:
        scored_df = _score_many_groups(points, feature_columns, groups)
    # A group's mean pairwise squared distance is twice the mean squared distance to its centroid.
    metric_exprs = (
        "count(*) AS size",
        "sum(own) / 2 AS wcss",
        "avg(score) AS silhouette",
    )
    metrics_df = materialize(scored_df.groupBy("label").agg(*map(expr, metric_exprs)))
    overall_score = metrics_df.selectExpr("sum(size * silhouette) / sum(size)").scalar()
    return metrics_df.select(
        col("label").alias(group),
        *metrics_df.columns[1:],
        overall_score.alias("overall_silhouette"),
    )
