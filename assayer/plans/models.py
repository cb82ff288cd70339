"""Fit and compare multiple models on a dataset, and summarize fitted models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from assayer.execution import run_concurrently, create_local_df
from assayer.functions.columns import column, require_columns
from assayer.operators import clustering, regression, trees
from assayer.operators.features import Holdout, coordinate_names, filter_finite_rows
from assayer.plans.algorithms import build_cluster_table

RIDGE_PENALTY = 0.3
RIDGE_HOLDOUT = Holdout(train_share=0.7)


class SimpleRidgeResult(NamedTuple):
    """Training statistics, coefficients and test metrics of a single-feature ridge regression."""

    training_samples: int
    test_samples: int
    target_mean: float | None
    feature_mean: float | None
    target_stddev: float | None
    plain_slope: float | None
    slope: float | None
    intercept: float | None
    rmse: float | None
    r2: float | None
    strength: str | None


def fit_simple_ridge(
    df: DataFrame,
    label_col: str,
    feature_col: str,
    penalty: float = RIDGE_PENALTY,
    holdout: Holdout = RIDGE_HOLDOUT,
) -> SimpleRidgeResult:
    """Fit a single-feature ridge regression and evaluate it on the holdout set."""
    train_moments, test_moments = regression.measure(
        df, label_col, [feature_col], holdout
    )
    ols, ridge = (
        regression.fit_from_moments(train_moments, [feature_col], reg_param)
        for reg_param in (0.0, penalty)
    )
    train_stats = (None, None, None)
    if train_moments.count:
        train_stats = (
            *train_moments.mean.tolist(),
            math.sqrt(train_moments.covariance[0, 0]),
        )
    metrics = ridge.errors(test_moments)
    return SimpleRidgeResult(
        train_moments.count,
        test_moments.count,
        *train_stats,
        *ols.coefficients,
        *ridge.coefficients,
        ridge.intercept,
        *metrics,
        metrics.strength,
    )


def fit_ridge_path(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    penalties: Sequence[float],
) -> DataFrame:
    """Compute the intercept and coefficients for each penalty in a single pass over the data."""
    moments, _ = regression.measure(df, label_col, feature_cols)
    rows = []
    for penalty in penalties:
        model = regression.fit_from_moments(
            moments, feature_cols, penalty, zero_constants=True
        )
        terms = zip(
            ["intercept", *feature_cols], [model.intercept, *model.coefficients]
        )
        rmse = model.errors(moments).rmse
        rows += [(penalty, term, value, moments.count, rmse) for term, value in terms]
    schema = "penalty double, term string, coefficient double, training_samples bigint, rmse double"
    return create_local_df(df.sparkSession, rows, schema)


def compare_regressors(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    holdout: Holdout = Holdout(),
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Rank a mean baseline, OLS, ridge and a decision tree by RMSE on the same test set."""
    tasks = {
        "moments": partial(regression.measure, df, label_col, feature_cols, holdout),
        "tree": partial(trees.fit_tree, df, label_col, feature_cols, holdout),
    }
    results = run_concurrently(df.sparkSession, tasks)
    (train_moments, test_moments), tree_metrics = (
        results["moments"],
        results["tree"].figures,
    )
    label_mean = float(train_moments.mean[0]) if train_moments.count else None
    model_metrics = {
        "mean": regression.LinearModel(
            tuple(feature_cols), (0.0,) * len(feature_cols), label_mean
        ).errors(test_moments),
        "linear": regression.fit_from_moments(
            train_moments, feature_cols, zero_constants=True
        ).errors(test_moments),
        "ridge": regression.fit_from_moments(
            train_moments, feature_cols, penalty, zero_constants=True
        ).errors(test_moments),
        "tree": regression.RegressionMetrics(tree_metrics.rmse, tree_metrics.r2),
    }
    ranked = sorted(
        (metrics.rmse, name)
        for name, metrics in model_metrics.items()
        if metrics.rmse is not None
    )
    ranks = {name: rank for rank, (_, name) in enumerate(ranked, start=1)}
    counts = (
        train_moments.count + test_moments.count,
        train_moments.count,
        test_moments.count,
    )
    schema = (
        "model string, usable_rows bigint, training_samples bigint, test_samples bigint, "
        "rmse double, r2 double, model_rank int"
    )
    rows = (
        (name, *counts, *metrics, ranks.get(name))
        for name, metrics in model_metrics.items()
    )
    return create_local_df(df.sparkSession, rows, schema)


def choose_k(
    df: DataFrame, feature_cols: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Return the clusters for each k. ``best`` flags the highest silhouette (smallest k on ties)."""
    models = clustering.fit_kmeans_range(df, feature_cols, k_values)
    candidates = [
        (-model.silhouette, model.k) for model in models if model.silhouette is not None
    ]
    _, best_k = min(candidates, default=(None, 0))
    return build_cluster_table(df.sparkSession, models).withColumn(
        "best", col("k") == best_k
    )


def describe_segments(
    df: DataFrame,
    feature_cols: Sequence[str],
    category: str,
    shares: Mapping[str, Column],
    k: int = clustering.CLUSTERS,
) -> DataFrame:
    """Cluster rows on scaled features and profile each cluster using the unscaled data.

    Returns each cluster's center and size, the mean of each feature in its original units, the
    most frequent non-null value of ``category``, and the fraction of rows matching each named
    condition in ``shares``.
    """
    require_columns(df, [category])
    model = clustering.fit_kmeans(df, feature_cols, k, with_silhouette=False)
    value_exprs = {f"mean_{name}": column(name).cast("double") for name in feature_cols}
    value_exprs |= {
        name: when(condition, 1.0).otherwise(0.0) for name, condition in shares.items()
    }
    sum_aliases = dict(zip(value_exprs, coordinate_names(len(value_exprs))))
    category_totals_df = (
        model.assign(filter_finite_rows(df, feature_cols))
        .groupBy("cluster", column(category).alias("category"))
        .agg(
            count("*").alias("rows"),
            *(
                F.sum(value_exprs[name]).alias(alias)
                for name, alias in sum_aliases.items()
            ),
        )
    )
    top_category = expr(
        "min_by(category, struct(-rows, category)) FILTER (WHERE category IS NOT NULL)"
    )
    means = [
        expr(f"sum({alias}) / sum(rows)").alias(name)
        for name, alias in sum_aliases.items()
    ]
    cluster_stats_df = category_totals_df.groupBy("cluster").agg(
        *means[: len(feature_cols)],
        top_category.alias(f"top_{category}"),
        *means[len(feature_cols) :],
    )
    clusters_df = build_cluster_table(df.sparkSession, [model]).drop(
        "k", "wcss", "silhouette"
    )
    return clusters_df.join(cluster_stats_df, "cluster")
