"""Tests for k-means and silhouette scores, checked against brute-force pairwise distances."""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from assayer.operators import clustering, silhouette
from assayer.queries import clustering as queries
from assayer.queries.tables import DEVICE_MEASUREMENTS
from tests import brute_force as brute
from tests.support import INF, NAN, assert_rows_equal, read_finite_matrix, make_df

BLOB_CENTERS = [(0.0, 0.0), (0.0, 100.0), (100.0, 0.0)]
BLOBS = [
    (x + dx, y + dy) for x, y in BLOB_CENTERS for dx, dy in product((-1, 1), repeat=2)
]
INVALID_ROWS = [(None, 1.0), (NAN, 1.0), (1.0, INF)]


def scale_to_unit_variance(points):
    return points / points.std(axis=0, ddof=1)


def assert_converged(points, centers, sizes):
    """Assert that sizes match nearest-center counts and recentering lowers WCSS by at most 1%."""
    distances = brute.squared_distances(points, centers)
    labels = distances.argmin(axis=1)
    cost = distances.min(axis=1).sum()
    assert list(centers) == sorted(centers)
    assert np.bincount(labels).tolist() == list(sizes)
    assert (
        sum(n * points[labels == i].var(axis=0).sum() for i, n in enumerate(sizes))
        >= 0.99 * cost
    )
    return labels, cost


def extract_centers(rows):
    return [
        [value for name, value in row.asDict().items() if "center" in name]
        for row in rows
    ]


def test_kmeans_recovers_blob_centers(spark):
    df = make_df(spark, "`a.b` double, y double", *BLOBS, *INVALID_ROWS)
    model = clustering.fit_kmeans(df, ["a.b", "y"], scale=False)
    assert [(c.center, c.size) for c in model.clusters] == [
        (center, 4) for center in BLOB_CENTERS
    ]
    assert (model.wcss, model.silhouette) == pytest.approx((24, 0.999465), abs=1e-6)
    assert_rows_equal(
        model.assign(df).groupBy("cluster").count(), [(0, 4), (1, 4), (2, 4), (None, 3)]
    )


@pytest.mark.parametrize(
    "points, sizes, score",
    [
        ([], [], None),
        ([(0.1, 0.1)] * 5, [5], None),
        ([(1.0, 0.1)] * 3 + [(2.0, 0.1)], [3, 1], 0.75),
    ],
)
def test_fewer_distinct_points_than_clusters(spark, points, sizes, score):
    model = clustering.fit_kmeans(
        make_df(spark, "x double, y double", *points, *INVALID_ROWS), "xy"
    )
    assert [cluster.size for cluster in model.clusters] == sizes
    assert model.silhouette == pytest.approx(score)


def test_fit_is_independent_of_partitioning_with_many_duplicates(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, sin(id)) x", "if(id % 2 = 0, 0, id) y"
    )
    first_model, second_model = (
        clustering.fit_kmeans(df.repartition(n), "xy") for n in (2, 5)
    )
    assert len(first_model.clusters) == 3
    for left, right in zip(first_model.clusters, second_model.clusters):
        assert (left.size, *left.center) == pytest.approx((right.size, *right.center))


def test_single_outlier_forms_its_own_cluster(spark):
    df = spark.range(200_000).selectExpr("if(id = 77, 1e6, sin(id)) AS x")
    model = clustering.fit_kmeans(df, "x", k=2, with_silhouette=False)
    assert [cluster.size for cluster in model.clusters] == [199_999, 1]


@pytest.mark.parametrize("groups", [3, 40])
def test_evaluate_grouping_with_few_and_many_groups(
    spark, monkeypatch, either_join, groups
):
    monkeypatch.setattr(silhouette, "MAX_INLINED_GROUPS", 10)
    monkeypatch.setattr(silhouette, "NUMBERS_PER_BLOCK", 75)
    rng = np.random.default_rng(groups)
    labels = np.append(rng.integers(1, groups, 99), 0)
    points = rng.normal(size=(100, 2)) + labels[:, None] % 3
    df = make_df(
        spark,
        "g string, x double, y double",
        *zip(map(str, labels), *points.T.tolist()),
    )
    points = scale_to_unit_variance(points)
    scores = brute.silhouette_scores(points, labels)
    expected = [
        (
            str(label),
            int(mask.sum()),
            float(mask.sum() * points[mask].var(axis=0).sum()),
        )
        + (float(scores[mask].mean()), float(scores.mean()))
        for label, mask in ((label, labels == label) for label in set(labels))
    ]
    assert_rows_equal(silhouette.evaluate_grouping(df, "g", "xy"), expected)


def test_single_group_has_no_silhouette(spark):
    df = make_df(spark, "g string, x double", ("a", 0.0), ("a", 2.0), (None, 9.0))
    assert_rows_equal(
        silhouette.evaluate_grouping(df, "g", "x"), [("a", 2, 1.0, None, None)]
    )
    assert silhouette.evaluate_grouping(df.limit(0), "g", "x").count() == 0


def test_scaled_kmeans_queries_converge(spark, sf_dir):
    points = scale_to_unit_variance(
        read_finite_matrix(sf_dir, "observations", ["feature1", "feature2"])
    )
    fits = queries.kmeans_choose_k(spark, sf_dir).collect()
    for k in range(2, 7):
        rows = [row for row in fits if row.k == k]
        _, cost = assert_converged(
            points, extract_centers(rows), [row.size for row in rows]
        )
        assert (len(rows), rows[0].wcss) == (k, pytest.approx(cost))
        assert rows[0].best == (
            rows[0].silhouette == max(row.silhouette for row in fits)
        )
    expected = [(*row[1:6], row.silhouette) for row in fits if row.k == 3]
    assert_rows_equal(queries.kmeans_job(spark, sf_dir), expected)


def test_unscaled_kmeans_query_converges(spark, sf_dir):
    points = read_finite_matrix(sf_dir, "bank_contacts", ["age", "balance"])
    rows = queries.kmeans_unscaled(spark, sf_dir).collect()
    labels, cost = assert_converged(
        points, extract_centers(rows), [row.size for row in rows]
    )
    assert rows[0][-3:] == pytest.approx(
        (len(points), cost, brute.silhouette_scores(points, labels).mean())
    )


def test_cluster_profiles_match_member_statistics(spark, sf_dir):
    feature_cols = ["age", "balance", "duration"]
    contacts = (
        pq.read_table(f"{sf_dir}/bank_contacts.parquet")
        .to_pandas()
        .dropna(subset=feature_cols)
    )
    rows = sorted(queries.cluster_profiles(spark, sf_dir).collect())
    points = scale_to_unit_variance(contacts[feature_cols].to_numpy(float))
    labels, _ = assert_converged(
        points, extract_centers(rows), [row.size for row in rows]
    )
    for row in rows:
        members = contacts[labels == row.cluster]
        assert [row[f"mean_{name}"] for name in feature_cols] == pytest.approx(
            members[feature_cols].mean().tolist()
        )
        assert row.top_job == min(members.job.mode(), default=None)
        assert row.yes_share == pytest.approx((members.y == "yes").mean())


def test_device_queries(spark, sf_dir):
    checks = (
        pq.read_table(f"{sf_dir}/device_checks.parquet")
        .to_pandas()
        .sort_values("check_id")
    )
    values = checks[list(DEVICE_MEASUREMENTS)].to_numpy(float)
    is_finite = np.isfinite(values).all(axis=1)
    assignments = sorted(queries.assign_clusters(spark, sf_dir).collect())
    assert [(row.usable, row.cluster is not None) for row in assignments] == list(
        zip(is_finite, is_finite)
    )
    labels = np.array([row.cluster for row in assignments if row.usable])
    points = scale_to_unit_variance(values[is_finite])
    assert list(dict.fromkeys(labels)) == [0, 1, 2]
    centers = [points[labels == label].mean(axis=0) for label in range(3)]
    assert (
        np.mean(brute.squared_distances(points, centers).argmin(axis=1) != labels)
        <= 0.05
    )

    is_labelled = is_finite & checks.model.notna().to_numpy()
    model_names = checks.model.to_numpy()[is_labelled]
    scores = brute.silhouette_scores(
        scale_to_unit_variance(values[is_labelled]), model_names
    )
    expected = [
        (name, float(scores[model_names == name].mean()), float(scores.mean()))
        for name in set(model_names)
    ]
    assert_rows_equal(
        queries.grouping_quality(spark, sf_dir).drop("size", "wcss"), expected
    )


def test_numpy_fallback_matches_inlined_distances(spark, monkeypatch):
    df = make_df(spark, "x double, y double", *BLOBS, *INVALID_ROWS)
    inlined_model = clustering.fit_kmeans(df, "xy")
    expected = inlined_model.assign(df).collect()
    monkeypatch.setattr("assayer.functions.distances.MAX_INLINED_TERMS", 0)
    model = clustering.fit_kmeans(df, "xy")
    assert (model.wcss, model.silhouette) == pytest.approx(
        (inlined_model.wcss, inlined_model.silhouette)
    )
    assert_rows_equal(model.assign(df), expected)


def test_kmeans_per_account_converges(spark, sf_dir):
    feature_cols = ["feature1", "feature2"]
    observations = pq.read_table(f"{sf_dir}/observations.parquet").to_pandas()
    valid_observations = observations[
        np.isfinite(observations[feature_cols]).all(axis=1)
    ]
    clusters_by_account = defaultdict(list)
    for row in queries.kmeans_per_account(spark, sf_dir).orderBy("cluster").collect():
        clusters_by_account[row.account_id].append(row)
    for account_id, members in valid_observations.groupby("account_id", dropna=False):
        rows = clusters_by_account[None if np.isnan(account_id) else account_id]
        assert bool(rows) == (len(members) > 10)
        if rows:
            points = scale_to_unit_variance(members[feature_cols].to_numpy())
            assert_converged(points, extract_centers(rows), [row.size for row in rows])
