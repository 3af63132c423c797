"""Poisson bootstrap, in which each row gets an independent random weight in each resample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.randomness import random_bits, random_poisson
from chalkline.operators.reshape import expand_counts


def bootstrap_means(
    counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    count_col: str,
    n_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the ``mean`` per group and ``resample`` from a table of value counts.

    Resamples are never materialized and groups are never collected: each task partially aggregates
    its rows into two sums per group and resample. The mean is null for an empty resample.
    """
    expanded = expand_counts(counts, count_col, "_copy")
    weight = F.col("_times")
    return (
        expanded.withColumn("_row", random_bits(seed, *group_by, value_col, "_copy"))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples - 1))))
        .withColumn("_times", random_poisson(seed, "_row", "resample"))
        .groupBy(*group_by, "resample")
        .agg(
            F.try_divide(F.sum(weight * F.col(value_col)), F.sum(weight)).alias("mean")
        )
    )
