"""Grouped aggregations.

Everything except :func:`top_k_per_key` is a plain aggregation with map-side partial aggregation
before the shuffle, so skewed keys add no extra cost. The same aggregations also work on streaming
DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.guards import all_matching_rules


def cumulative_rollup(
    df: DataFrame,
    keys: Sequence[str],
    maxima: Mapping[str, str],
    firsts: Sequence[str] = (),
    order_by: Column | str | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate running totals to one row per key, dropping rows with a null key.

    ``maxima`` maps output names to source columns, whose maxima are computed independently.
    ``firsts`` lists columns to take from the first row by ``order_by``, even if they are null.
    """
    if firsts and order_by is None:
        raise ValueError(
            "taking first values needs an order_by that is unique within a key"
        )
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *[F.max(column).alias(name) for name, column in maxima.items()],
            *[F.min_by(name, order_by).alias(name) for name in firsts],
            *extra_aggs,
        )
    )


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with any ``extra_aggs`` columns appended.

    ``order_by`` must uniquely order the distinct rows within a key. Nulls sort first, but if there
    is only one ordering column it must be non-null.
    """
    columns = df.columns
    value_cols = [name for name in columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Separate fixed-width buffers allow hash aggregation; a struct would force a sort.
        latest = grouped.agg(
            *[F.max_by(name, order_by[0]).alias(name) for name in value_cols],
            *extra_aggs,
        )
    else:
        row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
        latest = (
            grouped.agg(row.alias("_row"), *extra_aggs)
            .select("*", "_row.*")
            .drop("_row")
        )
    return latest.select(
        *columns, *[name for name in latest.columns if name not in columns]
    )


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit both before and after the shuffle (for ``k`` up to
    ``windowGroupLimitThreshold``), so each task shuffles at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def non_null_counts(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return ``n_rows``, non-null counts ``n_<column>`` and their sum ``n_filled`` per key."""
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *[F.count(name).alias(f"n_{name}") for name in columns],
        *extra_aggs,
    )
    return counts.withColumn("n_filled", sum(F.col(f"n_{name}") for name in columns))


def group_eligibility(
    df: DataFrame,
    keys: Sequence[str],
    essential_cols: Sequence[str],
    min_rows: int,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return :func:`non_null_counts` with an ``eligible`` flag.

    A group is eligible if it has at least ``min_rows`` rows and at least one non-null value in any
    of ``essential_cols``.
    """
    counts = non_null_counts(df, keys, essential_cols, extra_aggs)
    return counts.withColumn(
        "eligible", (F.col("n_rows") >= min_rows) & (F.col("n_filled") > 0)
    )


def empty_columns(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode :func:`non_null_counts` output into one row per key and all-null ``column_name``."""
    all_null_cols = all_matching_rules(
        {name: F.col(f"n_{name}") == 0 for name in columns}
    )
    return counts.withColumn("column_name", F.explode(all_null_cols))
