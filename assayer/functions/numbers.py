"""Numeric helpers that handle nulls, NaN, infinities and rounding ties."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide

from assayer.functions.columns import quote


def double_sql(value: float) -> str:
    """Build SQL for a double constant without losing precision."""
    return f"double('{float(value)!r}')"


def _is_finite_sql(name: str) -> str:
    """Build a finiteness check. Spark orders NaN above infinity, so one comparison covers both."""
    return f"abs(double({quote(name)})) < double('inf')"


def finite_sql(name: str) -> str:
    """Build SQL that casts a numeric column to double, replacing NaN and infinities with null."""
    return f"if({_is_finite_sql(name)}, double({quote(name)}), NULL)"


def all_finite(names: Iterable[str]) -> Column:
    """Return true if none of the numeric columns is null, NaN or infinite, otherwise false."""
    predicates = (
        f"{quote(name)} IS NOT NULL AND {_is_finite_sql(name)}" for name in names
    )
    return expr(" AND ".join(predicates))


def percentage(part: Column, total: Column) -> Column:
    """Compute a percentage rounded half-even to two decimals, or 0 if ``total`` is 0."""
    basis_points = rint(try_divide(part * 10000.0, total))
    return coalesce(basis_points / 100, lit(0.0))


def percentage_of(part: int, total: int) -> float:
    """Compute ``percentage`` for Python numbers."""
    return round(part * 10000 / total) / 100 if total else 0.0
