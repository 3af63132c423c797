"""Aggregates for answer keys that return null where Spark's built-ins would divide by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variation(x: Column) -> Column:
    """Return whether the values differ. Unlike a variance check, this has no rounding error."""
    return F.min(x) < F.max(x)


def slope(x: Column, y: Column) -> Column:
    """Return the OLS slope of ``y`` on ``x`` over complete pairs, or null if ``x`` is constant."""
    x, y = _pairwise_complete(x, y)
    return F.when(has_variation(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over complete pairs, or null if either column is constant."""
    x, y = _pairwise_complete(x, y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_variation(x) & has_variation(y), clamp(r, F.lit(-1.0), F.lit(1.0))
    )


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to the range ``low`` to ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _pairwise_complete(x: Column, y: Column) -> tuple[Column, Column]:
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
