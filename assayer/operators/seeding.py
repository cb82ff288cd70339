"""K-means initialization in which every row contributes, regardless of dataset size.

Rows are summarised by a coreset: a small set of candidates, each the mean of its nearest rows and
weighted by their count. Candidates are sampled in proportion to cost, as in k-means++ and k-means||
(Bahmani et al., 2012). Point matrices have shape ``(num_features, num_points)``.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from assayer.functions.distances import squared_distance_matrix
from assayer.operators.features import FeatureSpace, as_matrix, deterministic_uniform

Point = tuple[float, ...]

_SAMPLING_PASSES = 2
_NUM_INITIALIZATIONS = 4
_MAX_LLOYD_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-4


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: random.Random
) -> np.ndarray:
    """Sample k centers in proportion to weight times squared distance to the nearest center."""
    indices = []
    sample_weights = weights
    min_distances = np.inf
    for _ in range(k):
        cumulative = sample_weights.cumsum()
        indices.append(
            cumulative[:-1].searchsorted(rng.random() * cumulative[-1], "right")
        )
        min_distances = np.minimum(
            min_distances, squared_distance_matrix(points, points.T[indices[-1:]])[0]
        )
        sample_weights = weights * min_distances
    return points.T[indices]


def _refine_centers(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm and return the final cost and centers.

    The center of an empty cluster is moved to the highest-cost point.
    """
    distances = squared_distance_matrix(points, centers)
    cost = np.inf
    point_costs = weights * distances.min(axis=0)
    cluster_ids = np.arange(len(centers))[:, None]
    for _ in range(_MAX_LLOYD_ITERATIONS):
        membership = (distances.argmin(axis=0) == cluster_ids) * weights
        sizes = membership.sum(axis=1, keepdims=True)
        means = membership @ points.T / np.maximum(sizes, 1)
        centers = np.where(sizes > 0, means, points.T[point_costs.argmax()])
        distances = squared_distance_matrix(points, centers)
        point_costs = weights * distances.min(axis=0)
        previous_cost, cost = cost, point_costs.sum()
        if not cost < previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
    return cost, centers


def choose_initial_centers(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    starts: int = _NUM_INITIALIZATIONS,
) -> list[Point]:
    """Return up to k centers in ascending order for a bounded set of distinct, weighted points."""
    centers = points.T
    if len(centers) > k:
        rng = random.Random(seed)
        initializations = (
            _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(starts)
        )
        _, centers = min(
            (_refine_centers(points, weights, init) for init in initializations),
            key=lambda t: t[0],
        )
    return sorted(map(tuple, centers.tolist()))


def _aggregate_by_candidate(
    points: np.ndarray,
    weights: np.ndarray,
    candidates: np.ndarray,
    assignments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the weights and weighted offsets of the points assigned to each candidate."""
    offsets = weights * (points - candidates.T[:, assignments])
    sums = [
        np.bincount(assignments, axis_offsets, len(candidates))
        for axis_offsets in offsets
    ]
    return np.bincount(assignments, weights, len(candidates)), np.array(sums)


def _update_centroids(
    candidates: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and weight of each candidate's points, dropping empty candidates."""
    has_weight = weights > 0
    shifts = np.nan_to_num(
        offsets[:, has_weight] / weights[has_weight], posinf=0, neginf=0
    )
    return candidates.T[:, has_weight] + shifts, weights[has_weight]


def build_block_coreset(
    points: np.ndarray, weights: np.ndarray, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a coreset of at most ``size`` weighted candidates from a single task's points."""
    candidates = _init_kmeans_plus_plus(points, weights, size, random.Random(seed))
    assignments = squared_distance_matrix(points, candidates).argmin(axis=0)
    return _update_centroids(
        candidates, *_aggregate_by_candidate(points, weights, candidates, assignments)
    )


def build_table_coreset(
    df: DataFrame, space: FeatureSpace, num_samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a weighted coreset from all valid rows of a table, which must have at least one.

    Every pass except the last adds up to ``num_samples`` candidates. Input rows are not shuffled.
    """

    def points_with_random(pass_index: int) -> DataFrame:
        return space.points(
            df, deterministic_uniform(seed + pass_index, space.features).alias("lot")
        )

    candidates = np.nan_to_num([space.mean])
    for pass_index in range(_SAMPLING_PASSES):
        means, _, samples = _run_sampling_pass(
            points_with_random(pass_index), candidates, num_samples
        )
        candidates = np.unique(np.hstack([means, samples]).T, axis=0)
    return _run_sampling_pass(points_with_random(0), candidates, 0)[:2]


def _run_sampling_pass(
    points_df: DataFrame, candidates: np.ndarray, num_samples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates' means and weights, plus newly sampled points, in a single pass.

    The uniform random ``lot`` column assigns each point to one of ``num_samples`` buckets and gives
    it an exponentially distributed key whose rate is the point's cost. Taking the smallest key in
    each bucket samples points in proportion to cost, regardless of partitioning.
    """
    columns = points_df.drop("lot").columns

    def aggregate_and_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, (uniforms,) = as_matrix(batch, columns), as_matrix(batch, ["lot"])
            with np.errstate(all="ignore"):
                distances = squared_distance_matrix(points, candidates)
                weights, offsets = _aggregate_by_candidate(
                    points, np.ones(len(uniforms)), candidates, distances.argmin(axis=0)
                )
                buckets, fractions = np.divmod(uniforms * num_samples, 1)
                sample_keys = -np.log(fractions) / distances.min(axis=0)
            eligible_idx = np.flatnonzero(np.isfinite(sample_keys))
            eligible_idx = eligible_idx[sample_keys[eligible_idx].argsort()]
            sample_idx = eligible_idx[
                np.unique(buckets[eligible_idx], return_index=True)[1]
            ]
            candidate_stats = [
                np.arange(len(candidates), dtype=float),
                weights,
                *offsets,
            ]
            for arrays in (
                candidate_stats,
                [
                    -1 - buckets[sample_idx],
                    sample_keys[sample_idx],
                    *points[:, sample_idx],
                ],
            ):
                yield pa.record_batch(arrays, ["slot", "figure", *columns])

    is_candidate = col("slot") >= 0
    merged_df = (
        points_df.mapInArrow(
            aggregate_and_sample,
            ", ".join(f"{name} double" for name in ["slot", "figure", *columns]),
        )
        .groupBy("slot")
        .agg(
            F.sum("figure").alias("weight"),
            *(
                when(is_candidate, F.sum(c)).otherwise(min_by(c, "figure")).alias(c)
                for c in columns
            ),
        )
    )
    matrix = as_matrix(merged_df.toArrow().sort_by("slot"), ["weight", *columns])
    samples, candidate_stats = np.hsplit(matrix, [-len(candidates)])
    return (
        *_update_centroids(candidates, candidate_stats[0], candidate_stats[1:]),
        samples[1:],
    )
