"""Single-pass least squares and ridge regression.

A linear fit and its error on any set of rows can be derived from their means and covariances.
One aggregation therefore yields the model, its test error and the models for any number of
penalties, without caching or shuffling the input rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when

from assayer.functions.columns import column, quote
from assayer.functions.numbers import all_finite, double_sql
from assayer.operators.features import (
    Holdout,
    coordinate_names,
    prepare_examples,
    filter_finite_rows,
)
from assayer.operators.moments import Moments, collect_moments
from assayer.storage import files

# Fits that explain less than this fraction of the variance are classified as weak.
WEAK_R2_THRESHOLD = 0.3

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
SINGULARITY_TOLERANCE = 1e-12


class RegressionMetrics(NamedTuple):
    """Root mean squared error and R squared. Undefined metrics are ``None``."""

    rmse: float | None = None
    r2: float | None = None

    @classmethod
    def of(cls, mse: float, label_variance: float) -> RegressionMetrics:
        """Compute metrics from the mean squared error and the label's population variance."""
        mse = max(float(mse), 0.0)
        r2 = 1 - mse / float(label_variance) if label_variance else None
        return cls(math.sqrt(mse), r2)

    @property
    def strength(self) -> str | None:
        """Fit strength: ``weak``, ``reasonable``, or ``None`` if R squared is undefined."""
        if self.r2 is None:
            return None
        return "weak" if self.r2 < WEAK_R2_THRESHOLD else "reasonable"


def strength(r2: Column) -> Column:
    """Classify an R squared column using the same rule as ``RegressionMetrics.strength``."""
    return when(r2 < WEAK_R2_THRESHOLD, "weak").when(isnotnull(r2), "reasonable")


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Its parameters are all ``None`` if there is no unique solution."""

    features: tuple[str, ...]
    coefficients: tuple[float | None, ...]
    intercept: float | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        params = json.loads(files.read_text(spark, path))
        return cls(
            tuple(params["features"]),
            tuple(params["coefficients"]),
            params["intercept"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    def score(self, frame: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null where any feature is not finite."""
        if self.intercept is None:
            return frame.withColumn("prediction", expr("double(NULL)"))
        terms = (
            f"{double_sql(coefficient)} * {quote(name)}"
            for name, coefficient in zip(self.features, self.coefficients)
        )
        prediction = expr(" + ".join([double_sql(self.intercept), *terms]))
        return frame.withColumn(
            "prediction", when(all_finite(self.features), prediction)
        )

    def errors(self, moments: Moments) -> RegressionMetrics:
        """Compute regression metrics from ``moments``, whose first column must be the label."""
        if self.intercept is None or moments.count == 0:
            return RegressionMetrics()
        weights = np.array([1, *np.negative(self.coefficients)])
        bias = weights @ moments.mean - self.intercept
        label_variance = 0 if moments.is_constant[0] else moments.covariance[0, 0]
        return RegressionMetrics.of(
            weights @ moments.covariance @ weights + bias**2, label_variance
        )


def fit_from_moments(
    moments: Moments,
    features: Sequence[str],
    penalty: float = 0.0,
    zero_constants: bool = False,
) -> LinearModel:
    """Fit a model minimising ``MSE + penalty / sd(label) * sum((coefficient * sd(feature))^2)``.

    A constant feature leaves the model undetermined unless ``zero_constants`` is set, in which
    case its coefficient is 0.
    """
    undetermined_model = LinearModel(tuple(features), (None,) * len(features), None)
    varying_idx = np.flatnonzero(~moments.is_constant[1:]) + 1
    if moments.count == 0 or (len(varying_idx) < len(features) and not zero_constants):
        return undetermined_model
    stddevs = np.sqrt(np.diag(moments.covariance))
    scale = stddevs[varying_idx]
    if not (np.isfinite(moments.covariance).all() and scale.all()):
        return undetermined_model

    is_label_constant = moments.is_constant[0]
    gram = moments.covariance[np.ix_(varying_idx, varying_idx)] / np.outer(scale, scale)
    gram += np.eye(len(varying_idx)) * (
        penalty if is_label_constant else penalty / stddevs[0]
    )
    if np.any(np.linalg.eigvalsh(gram) < SINGULARITY_TOLERANCE):
        return undetermined_model
    weights = np.zeros(len(features) + 1)
    if not is_label_constant:
        weights[varying_idx] = (
            np.linalg.solve(gram, moments.covariance[varying_idx, 0] / scale) / scale
        )
    intercept = float(moments.mean[0] - weights @ moments.mean)
    return LinearModel(tuple(features), tuple(weights[1:].tolist()), intercept)


def measure(
    frame: DataFrame,
    label: str,
    features: Sequence[str],
    holdout: Holdout | None = None,
) -> tuple[Moments, Moments]:
    """Compute training and test moments over the valid rows.

    Without a holdout, all valid rows are used for training.
    """
    examples_df = prepare_examples(frame, label, features, holdout)
    return collect_moments(examples_df, ["y", *coordinate_names(len(features))])


def fit_linear(
    frame: DataFrame, label: str, features: Sequence[str], penalty: float = 0.0
) -> LinearModel:
    """Fit a linear model on all rows whose label and features are finite."""
    training_moments, _ = measure(frame, label, features)
    return fit_from_moments(training_moments, features, penalty)


def evaluate_by_group(
    scored_df: DataFrame, label: str, keys: Mapping[str, Column]
) -> DataFrame:
    """Compute per-group regression metrics for scored rows with finite features."""
    predictions_df = filter_finite_rows(scored_df, [label]).select(
        *(key.alias(name) for name, key in keys.items()),
        column(label).cast("double").alias("actual"),
        "prediction",
    )
    mse_sql = "avg(pow(actual - prediction, 2))"
    variance_sql = "if(min(actual) < max(actual), var_pop(actual), NULL)"
    metrics_df = predictions_df.groupBy(*keys).agg(
        expr("count(*) AS samples"),
        expr(f"sqrt({mse_sql}) AS rmse"),
        expr(f"1 - try_divide({mse_sql}, {variance_sql}) AS r2"),
    )
    return metrics_df.withColumn("strength", strength(col("r2")))
