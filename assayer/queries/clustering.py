"""Queries for clustering and cluster evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.operators import clustering, features, group_models, silhouette
from assayer.operators.selection import MIN_ROWS, choose_inputs
from assayer.plans import algorithms, auto_analysis, models
from assayer.queries.tables import (
    DEVICE_MEASUREMENTS,
    FEATURES,
    OBSERVATION_SETTINGS,
    load,
)


def scale_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divide both features of each valid observation by their sample standard deviation."""
    return features.scale_features(
        load(spark, sf_dir, "observations"), FEATURES, keep=["row_id"]
    )


SCALED_FEATURES_SQL = """
SELECT row_id, coalesce(feature1 / nullif(stddev_samp(feature1) OVER (), 0), 0) AS scaled1,
       coalesce(feature2 / nullif(stddev_samp(feature2) OVER (), 0), 0) AS scaled2
FROM observations WHERE isfinite(feature1) AND isfinite(feature2)
"""


def kmeans_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=3) on the scaled observation features and report the silhouette score."""
    return algorithms.kmeans_clustering(
        load(spark, sf_dir, "observations"), OBSERVATION_SETTINGS
    )


def kmeans_unscaled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=3) on the bank contacts' first two numeric columns, without scaling."""
    contacts = load(spark, sf_dir, "bank_contacts")
    model = auto_analysis.fit_unscaled_kmeans(
        contacts, choose_inputs(contacts).numeric_pair
    )
    return algorithms.build_cluster_table(spark, [model]).drop("k")


def kmeans_choose_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means on the observations for k from 2 to 6 and flag the best k."""
    return models.choose_k(load(spark, sf_dir, "observations"), FEATURES, range(2, 7))


def kmeans_per_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=3) for each account with more than ten samples, scaling per account."""
    observations = load(spark, sf_dir, "observations")
    models_df = group_models.kmeans_by_group(observations, "account_id", FEATURES)
    clusters_df = models_df.filter(col("num_samples") >= MIN_ROWS).selectExpr(
        "*", "posexplode(centers) AS (cluster, center)"
    )
    return clusters_df.selectExpr(
        "account_id",
        "cluster",
        *(f"center[{index}] AS center_{name}" for index, name in enumerate(FEATURES)),
        "sizes[cluster] AS size",
        "num_samples",
        "wcss",
        "silhouette",
    )


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each device check to a cluster based on its 16 scaled measurements."""
    checks = load(spark, sf_dir, "device_checks")
    return clustering.assign_clusters(checks, "check_id", DEVICE_MEASUREMENTS)


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return three bank contact segments with their averages, most common job and success rate."""
    return models.describe_segments(
        load(spark, sf_dir, "bank_contacts"),
        ["age", "balance", "duration"],
        category="job",
        shares={"yes_share": col("y") == "yes"},
    )


def grouping_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate how well the device models separate the checks across their 16 measurements."""
    checks = load(spark, sf_dir, "device_checks")
    return silhouette.evaluate_grouping(checks, "model", DEVICE_MEASUREMENTS)
