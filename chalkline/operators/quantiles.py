"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module instead ranks value counts across tasks and keeps only the values at the required ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.ordering import add_running_total


def value_at_rank(rank: Column, value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the value at zero-based ``rank``, using running total ``before``."""
    contains_rank = (F.col("before") <= rank) & (
        rank < F.col("before") + F.col(count_col)
    )
    return F.max(F.when(contains_rank, F.col(value_col)))


def exact_quantiles(
    value_counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute named quantiles per group from one row per group and value, with its count.

    Each quantile is linearly interpolated at position ``probability * (n - 1)`` of the sorted
    values. ``extra_aggs`` are computed over the same value counts in the same pass.
    """

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("total") - 1) * probability
        lower = value_at_rank(F.floor(position), value_col, count_col)
        upper = value_at_rank(F.ceil(position), value_col, count_col)
        return lower + (upper - lower) * F.max(position - F.floor(position))

    ranked = add_running_total(value_counts, group_by, [value_col], count_col)
    quantiles = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*group_by).agg(*quantiles, *extra_aggs)
