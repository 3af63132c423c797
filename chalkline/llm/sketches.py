"""Mergeable quantile sketches stored as DataFrame rows (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in logarithmically spaced buckets. Merging sums the counts, so the result is
independent of how the data was partitioned. Quantile estimates have at most 1% relative error.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Values at or below this are treated as zero. The range up to 10^9 needs about 2,000 buckets.
MIN_TRACKED_VALUE = 1e-9

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.ceil(math.log(MIN_TRACKED_VALUE, _BUCKET_GROWTH_FACTOR))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count a non-negative column's values as ``n`` per ``keys`` and ``bucket``, ignoring nulls."""
    bucket = F.ceil(
        F.log(
            _BUCKET_GROWTH_FACTOR,
            F.greatest(F.col(value_col), F.lit(MIN_TRACKED_VALUE)),
        )
    ).alias("bucket")
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches of finer-grained groups or unioned batches into one sketch per ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and one column per named quantile."""
    window = Window.partitionBy(*keys)
    bucket = F.col("bucket")
    bucket_value = F.when(
        bucket > _ZERO_BUCKET,
        2 * F.pow(_BUCKET_GROWTH_FACTOR, bucket) / (_BUCKET_GROWTH_FACTOR + 1),
    ).otherwise(0)
    cdf = F.sum("n").over(window.orderBy(bucket)) / F.sum("n").over(window)
    quantiles = [
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in probabilities.items()
    ]
    cumulative = sketches.withColumn("reached", cdf)
    return cumulative.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
