"""Column expressions for fitting and applying linear models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def cross_products(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Aggregate two lists of columns into a matrix of their summed pairwise products."""
    return F.array(
        *[F.array(*[F.zeroifnull(F.sum(a * b)) for b in right]) for a in left]
    )


def to_literals(values: np.ndarray) -> list[Column]:
    """Convert fitted values to literal columns."""
    return [F.lit(float(value)) for value in values]


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return the row-wise dot product of two lists of columns."""
    return sum(a * b for a, b in zip(left, right, strict=True))
