"""Squared Euclidean distances from the point in each row to a few fixed centers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from assayer.functions.numbers import double_sql

# Above this many terms, the generated code is too large to JIT-compile and NumPy is faster.
MAX_INLINED_TERMS = 64


def squared_distance_sql(
    coordinates: Sequence[str], center: Iterable[float] | str
) -> str:
    """Build SQL for the squared distance to a center given as numbers or a SQL array expression."""
    if isinstance(center, str):
        center_exprs = [f"{center}[{index}]" for index in range(len(coordinates))]
    else:
        center_exprs = list(map(double_sql, center))
    return " + ".join(f"pow({x} - {c}, 2)" for x, c in zip(coordinates, center_exprs))


def squared_distance_matrix(coordinates: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return (n_centers, n_points) squared distances for (n_dims, n_points) coordinates."""
    return sum(np.square(x - c[:, None]) for x, c in zip(coordinates, centers.T))


def squared_distances_to_centers(
    coordinates: Sequence[str],
    centers: Sequence[Sequence[float]],
    offsets: Sequence[float] | None = None,
) -> Column:
    """Return an array column of the squared distance to each center plus that center's offset."""
    offsets = [0.0] * len(centers) if offsets is None else offsets
    if len(centers) * len(coordinates) <= MAX_INLINED_TERMS:
        distance_exprs = (
            f"{squared_distance_sql(coordinates, center)} + {double_sql(offset)}"
            for center, offset in zip(centers, offsets)
        )
        return expr(f"array({', '.join(distance_exprs)})")

    def compute_distances(*columns: pa.Array) -> pa.Array:
        points = np.stack([values.to_numpy() for values in columns])
        distances = (
            squared_distance_matrix(points, np.array(centers)).T + offsets
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(distances) + 1, len(centers)), distances
        )

    return arrow_udf(compute_distances, "array<double>")(*coordinates)
