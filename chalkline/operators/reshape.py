"""Reshaping operators: union, pivot, and expanding counts into rows."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.errors import DataQualityError
from chalkline.runtime import get_task_count

# Counts are split into large chunks, then small chunks, before being exploded into single rows.
_LARGE_CHUNK_SIZE = 10_000_000
_SMALL_CHUNK_SIZE = 10_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def pivot_with_counts(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    labels: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Pivot long to wide, returning each label's minimum value and row count (``n_<label>``)."""
    aggs = []
    for label in labels:
        matches_label = F.col(pivot_col) == label
        aggs.append(F.min(F.when(matches_label, F.col(value_col))).alias(label))
        aggs.append(F.count_if(matches_label).alias(f"n_{label}"))
    return df.groupBy(*keys).agg(*aggs)


def pivot_unique(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    labels: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Pivot long to wide without aggregating. Missing cells are null; duplicates fail the query."""

    def require_unique(label: str) -> Column:
        error_message = F.concat(
            F.lit(f"several {label} rows for "), F.to_json(F.struct(*keys))
        )
        return F.when(F.col(f"n_{label}") > 1, F.raise_error(error_message)).otherwise(
            F.col(label)
        )

    pivoted = pivot_with_counts(df, keys, pivot_col, labels, value_col)
    return pivoted.select(
        *keys, *[require_unique(label).alias(label) for label in labels]
    )


def expand_counts(df: DataFrame, count_col: str, index_col: str = "copy") -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    A zero count yields no rows; a null or negative count raises. Counts are split into chunks and
    repartitioned before they are exploded, so a very large count is spread evenly across tasks and
    no task builds a large array. ``df`` is read twice, so materialize it if it is expensive.
    """
    n = F.col(count_col)
    total, max_count, n_invalid = df.agg(
        F.sum(n), F.max(n), F.count_if(n.isNull() | (n < 0))
    ).first()
    if n_invalid:
        raise DataQualityError(f"{n_invalid} rows have a null or negative {count_col}")

    n_tasks = get_task_count(df.sparkSession, total or 0)
    first, last = F.col(index_col), F.col("_last")
    chunks = df.filter(n > 0).withColumns(
        {index_col: F.lit(0).cast("bigint"), "_last": n - 1}
    )
    chunk_sizes = [_LARGE_CHUNK_SIZE] if (max_count or 0) > _LARGE_CHUNK_SIZE else []
    for chunk_size in [*chunk_sizes, _SMALL_CHUNK_SIZE]:
        chunks = (
            chunks.withColumn(
                index_col, F.explode(F.sequence(first, last, F.lit(chunk_size)))
            )
            .withColumn("_last", F.least(first + (chunk_size - 1), last))
            .repartition(n_tasks)
        )
    return chunks.withColumn(index_col, F.explode(F.sequence(first, last))).drop(
        count_col, "_last"
    )
