"""K-means clustering implemented as a small number of full-table aggregations.

Initial centers are fitted on a weighted coreset of all rows, so they start close to their final
positions and Lloyd's algorithm usually converges within a few passes over the full table.
Each pass uses generated code with the centers inlined, shuffles one row per cluster per task, and
handles multiple values of k at once. Nothing is cached, and the result does not depend on how
the rows are partitioned into files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, when

from assayer.errors import InputError
from assayer.functions.columns import column
from assayer.functions.distances import (
    squared_distance_matrix,
    squared_distances_to_centers,
)
from assayer.functions.numbers import all_finite
from assayer.operators.features import SEED, FeatureSpace
from assayer.operators.seeding import Point, choose_initial_centers, build_table_coreset
from assayer.operators.silhouette import score_from_distances, score_points

CLUSTERS = 3
MAX_ITERATIONS = 20

# Convergence threshold: stop when updating the centers reduces the cost by at most this fraction.
TOLERANCE = 1e-3

_MIN_DRAWS_PER_PASS = 48


@dataclass(frozen=True)
class Cluster:
    """A cluster center with the count, mean and sum of squared distances of its assigned points."""

    center: Point
    size: int
    mean: Point
    cost: float

    @property
    def gain(self) -> float:
        """The cost reduction from moving the center to the cluster mean."""
        return self.size * float(np.square(np.subtract(self.mean, self.center)).sum())

    @property
    def variance(self) -> float:
        """The mean squared distance from the points to the cluster mean."""
        return max(self.cost - self.gain, 0.0) / self.size


@dataclass(frozen=True)
class KMeansModel:
    """A fitted k-means model: its non-empty clusters, with centers in ``space`` coordinates."""

    space: FeatureSpace
    k: int
    clusters: tuple[Cluster, ...] = ()
    silhouette: float | None = None

    @property
    def num_samples(self) -> int:
        """The number of points the model was fitted on."""
        return sum(cluster.size for cluster in self.clusters)

    @property
    def wcss(self) -> float:
        """The within-cluster sum of squared distances to the nearest center."""
        return float(sum(cluster.cost for cluster in self.clusters))

    @property
    def is_settled(self) -> bool:
        """Whether the model has converged to within ``TOLERANCE``."""
        return sum(cluster.gain for cluster in self.clusters) <= TOLERANCE * self.wcss

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster``: the index of the nearest center, or null if a feature is not finite."""
        if not self.clusters:
            return df.withColumn("cluster", expr("int(NULL)"))
        scaled = {
            f"_x{index}": expr(sql)
            for index, sql in enumerate(self.space.coordinates())
        }
        distances = squared_distances_to_centers(
            list(scaled), [cluster.center for cluster in self.clusters]
        )
        is_finite = expr("_distances[0] < double('inf')")
        return (
            df.withColumns(scaled)
            .withColumn("_distances", distances)
            .withColumn("cluster", when(is_finite, nearest_index("_distances")))
            .drop("_distances", *scaled)
        )


def nearest_index(distances: str) -> Column:
    """Return the zero-based argmin of an array column, using the first index on ties."""
    return expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def fit_points(
    points: np.ndarray, weights: np.ndarray, k: int, max_iterations: int, seed: int
) -> tuple:
    """Cluster distinct, weighted points in memory; return centers, sizes, cost and silhouette."""
    next_centers = choose_initial_centers(points, weights, k, seed, starts=1)
    for _ in range(max_iterations):
        centers = np.array(next_centers)
        distances = squared_distance_matrix(points, centers)
        non_empty, labels = np.unique(distances.argmin(axis=0), return_inverse=True)
        membership = (labels == np.arange(len(non_empty))[:, None]) * weights
        sizes = membership.sum(axis=1)
        cost = weights @ distances.min(axis=0)
        means = membership @ points.T / sizes[:, None]
        if (
            not sizes @ np.square(means - centers[non_empty]).sum(axis=1)
            > TOLERANCE * cost
        ):
            break
        next_centers = sorted(means.tolist())
    silhouette = None
    if len(non_empty) > 1:
        mean_sq_distances = squared_distance_matrix(points, means)
        mean_sq_distances += ((membership * mean_sq_distances).sum(axis=1) / sizes)[
            :, None
        ]
        silhouette = np.average(
            score_points(mean_sq_distances, labels, sizes), weights=weights
        )
    return centers[non_empty].tolist(), sizes.tolist(), cost, silhouette


def _assign_for_each_k(
    points: DataFrame, cluster_counts: Mapping[int, int], **arrays: Column
) -> DataFrame:
    """Return one row per point and k, with its ``cluster`` and that k's slice of each array.

    The arrays must include ``distances`` and have one element per cluster across all values of k.
    """
    starts = accumulate(cluster_counts.values(), initial=1)
    slices = (
        f"({k}, {start}, {n})" for (k, n), start in zip(cluster_counts.items(), starts)
    )
    return (
        points.withColumns(arrays)
        .selectExpr("*", f"inline(array({', '.join(slices)})) AS (k, start, length)")
        .selectExpr(
            "k", *points.columns, *(f"slice({a}, start, length) AS {a}" for a in arrays)
        )
        .withColumn("cluster", nearest_index("distances"))
    )


def _run_lloyd_iteration(
    points: DataFrame, space: FeatureSpace, centers: Mapping[int, Sequence[Point]]
) -> dict[int, KMeansModel]:
    assigned_df = _assign_for_each_k(
        points,
        {k: len(k_centers) for k, k_centers in centers.items()},
        distances=squared_distances_to_centers(
            space.names, list(chain(*centers.values()))
        ),
    )
    means_sql = f"array({', '.join(f'sum({name}) / count(*)' for name in space.names)})"
    agg_exprs = map(expr, ["count(*)", means_sql, "sum(distances[cluster])"])
    stats_df = assigned_df.groupBy("k", "cluster").agg(*agg_exprs)
    clusters_by_k = {k: [] for k in centers}
    for k, cluster_id, size, mean, cost in sorted(stats_df.collect()):
        clusters_by_k[k].append(
            Cluster(centers[k][cluster_id], size, tuple(mean), cost)
        )
    return {
        k: KMeansModel(space, k, tuple(clusters))
        for k, clusters in clusters_by_k.items()
    }


def _compute_silhouettes(
    points: DataFrame, models: Sequence[KMeansModel]
) -> dict[int, float | None]:
    names = points.columns
    clusters = [c for model in models for c in model.clusters]
    assigned_df = _assign_for_each_k(
        points,
        {model.k: len(model.clusters) for model in models},
        distances=squared_distances_to_centers(names, [c.center for c in clusters]),
        spreads=squared_distances_to_centers(
            names, [c.mean for c in clusters], [c.variance for c in clusters]
        ),
        sizes=expr(f"array({', '.join(str(c.size) for c in clusters)})"),
    )
    return dict(score_from_distances(assigned_df).groupBy("k").avg("score").collect())


def fit_kmeans_range(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    *,
    scale: bool = True,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
    with_silhouette: bool = True,
) -> list[KMeansModel]:
    """Fit one model per k on the rows whose features are all finite.

    ``scale`` divides each feature by its sample standard deviation, without centering. Clusters
    are numbered in ascending order of their centers.
    """
    if min(k_values, default=0) < 1 or max_iterations < 1:
        raise InputError("k and max_iterations must be at least 1")
    space = FeatureSpace.measure(df, features, scale)
    if space.row_count == 0:
        return [KMeansModel(space, k) for k in k_values]

    points, models = space.points(df), {}
    coreset, weights = build_table_coreset(
        df, space, max(_MIN_DRAWS_PER_PASS, 4 * max(k_values)), seed
    )
    centers = {k: choose_initial_centers(coreset, weights, k, seed) for k in k_values}
    for _ in range(max_iterations):
        models |= _run_lloyd_iteration(points, space, centers)
        centers = {
            k: sorted(cluster.mean for cluster in models[k].clusters)
            for k in centers
            if not models[k].is_settled
        }
        if not centers:
            break
    scores = (
        _compute_silhouettes(points, list(models.values())) if with_silhouette else {}
    )
    return [replace(models[k], silhouette=scores.get(k)) for k in k_values]


def fit_kmeans(
    df: DataFrame, features: Sequence[str], k: int = CLUSTERS, **options
) -> KMeansModel:
    """Fit a model for a single k. See ``fit_kmeans_range`` for the options."""
    return fit_kmeans_range(df, features, [k], **options)[0]


def assign_clusters(
    df: DataFrame, key: str, features: Sequence[str], k: int = CLUSTERS
) -> DataFrame:
    """Cluster the scaled features and return each row's key, ``usable`` flag and ``cluster``.

    Clusters are numbered in order of their minimum key.
    """
    assigned_df = fit_kmeans(df, features, k, with_silhouette=False).assign(df)
    min_keys = (
        assigned_df.groupBy("cluster").agg(F.min(column(key)).alias("first")).collect()
    )
    ranked = sorted(
        (row for row in min_keys if row.cluster is not None), key=lambda row: row.first
    )
    cluster_order = lit([row.cluster for row in ranked]).cast("array<int>")
    return assigned_df.select(
        column(key),
        all_finite(features).alias("usable"),
        (array_position(cluster_order, col("cluster")).cast("int") - 1).alias(
            "cluster"
        ),
    )
