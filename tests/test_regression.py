"""Test data splits, linear models and trees against NumPy, MLlib and exhaustive search."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from assayer.errors import InputError
from assayer.operators import features, regression
from assayer.operators.features import Holdout
from assayer.plans import algorithms, models
from assayer.queries.tables import load
from tests.support import INF, NAN, assert_rows_equal, make_df

SCHEMA = "label double, feature1 double, feature2 double"
FEATURES = ["feature1", "feature2"]
INVALID_ROWS = [(None, 1.0, 1.0), (1.0, NAN, 1.0), (1.0, 1.0, -INF)]


def make_grid_df(spark, label_fn):
    points = product(map(float, range(10)), repeat=2)
    return make_df(
        spark,
        SCHEMA,
        *((float(label_fn(a, b)), a, b) for a, b in points),
        *INVALID_ROWS,
    )


def fit_least_squares(matrix):
    """Return the intercept and coefficients from regressing the first column on the others."""
    return np.linalg.lstsq(
        np.column_stack([np.ones(len(matrix)), matrix[:, 1:]]), matrix[:, 0]
    )[0]


def compute_rmse_and_r2(weights, matrix):
    mse = np.mean(np.square(matrix[:, 0] - weights[0] - matrix[:, 1:] @ weights[1:]))
    return math.sqrt(mse), 1 - mse / matrix[:, 0].var()


def split_matrices(df, label_col, feature_cols, holdout):
    rows = np.array(
        features.prepare_examples(df, label_col, feature_cols, holdout).collect()
    )
    return rows[rows[:, -1] == 1, :-1], rows[rows[:, -1] == 0, :-1]


def test_split_ignores_partitioning_and_respects_weights_and_seed(spark):
    weights = {"a": 6, "b": 0, "c": 3, "d": 1}

    def collect_splits(df, seed):
        return dict(features.assign_split(df, ["id"], weights, seed).collect())

    baseline = collect_splits(spark.range(10_000), 1)
    assert (
        baseline
        == collect_splits(spark.range(10_000).repartition(7), 1)
        != collect_splits(spark.range(10_000), 2)
    )
    for name, weight in weights.items():
        assert list(baseline.values()).count(name) == pytest.approx(
            1000 * weight, rel=0.1
        )


def test_duplicate_rows_are_split_across_train_and_test(spark):
    duplicates_df = spark.range(250_001).selectExpr("1 AS a", "2 AS b")
    train_stats, test_stats = regression.measure(
        duplicates_df, "a", ["b"], Holdout(0.7)
    )
    assert train_stats.count + test_stats.count == 250_001
    assert train_stats.count == pytest.approx(175_000, abs=1000)


def test_linear_regression_recovers_coefficients_and_counts_dropped_rows(spark):
    row = algorithms.linear_regression(
        make_grid_df(spark, lambda a, b: 2 * a - 3 * b + 5)
    ).first()
    assert (row.usable_rows, row.dropped_rows) == (100, 3)
    assert row[4:] == pytest.approx((2, -3, 5, 0, 1), abs=1e-6)


@pytest.mark.parametrize("width", [1, 2, 6])
def test_ridge_matches_mllib(spark, width):
    rng = np.random.default_rng(width)
    feature_cols = [f"f{index}" for index in range(width)]
    points = rng.normal(size=(200, width)) * np.logspace(0, 3, width) + 50
    labels = points @ rng.normal(size=width) / 100 + rng.normal(size=200)
    schema = ", ".join(f"{name} double" for name in ["label", *feature_cols])
    df = make_df(spark, schema, *np.column_stack([labels, points]).tolist())
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(df)
    expected = LinearRegression(regParam=0.3, solver="normal").fit(assembled_df)
    model = regression.fit_linear(df, "label", feature_cols, penalty=0.3)
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [expected.intercept, *expected.coefficients]
    )


def test_ridge_path_assigns_zero_coefficient_to_constant_feature(spark):
    df = make_df(spark, SCHEMA, *((2 * x + 1, x, 0.1) for x in range(9)))
    coefficients_df = models.fit_ridge_path(df, "label", FEATURES, [0.0]).select(
        "term", "coefficient"
    )
    assert_rows_equal(
        coefficients_df, [("intercept", 1.0), ("feature1", 2.0), ("feature2", 0.0)]
    )


def test_linear_fit_is_numerically_stable_with_large_offsets(spark):
    df = make_df(spark, SCHEMA, *((3 * x + x % 2, 1e10 + x, x % 2) for x in range(50)))
    assert regression.fit_linear(df, "label", FEATURES).coefficients == pytest.approx(
        (3, 1), 1e-4
    )


@pytest.mark.parametrize(
    "job",
    [
        algorithms.linear_regression,
        algorithms.decision_tree_regression,
        algorithms.kmeans_clustering,
    ],
)
def test_missing_or_non_numeric_columns_return_error_record(spark, job):
    df = make_df(spark, "label double, feature1 string", (1.0, "x"))
    assert_rows_equal(job(df), [(job.__name__, "Columns not found: feature2")])
    assert (
        "not numeric: feature1"
        in job(df.selectExpr("*", "1 AS feature2")).first().error
    )


def test_scaling_with_constant_columns_and_strict_mode(spark):
    df = make_df(
        spark, "`a.b` int, c double", (0, 0.1), (2, 0.1), (4, 0.1), (None, 7.0)
    )
    assert_rows_equal(
        features.scale_features(df, ["a.b", "c"]), [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0)]
    )
    with pytest.raises(InputError):
        features.scale_features(df, ["a.b", "c"], strict=True)


def test_feature_vector_matches_vector_assembler(spark):
    df = make_df(spark, "a int, b double", (1, 0.5))
    assembled_df = VectorAssembler(inputCols=["a", "b"], outputCol="vector").transform(
        df
    )
    assert (
        df.select(features.feature_vector("ab")).first()[0]
        == assembled_df.first().vector
    )
