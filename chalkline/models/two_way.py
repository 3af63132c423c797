"""Least-squares fit of an additive two-way fixed effects model.

Given one factor's effects, the other's are the means of the residuals. This reduces the problem to
a linear system in the lower-cardinality factor. Small systems are aggregated across partitions and
solved directly; large ones use the conjugate gradient method, with vectors stored as DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.errors import DataQualityError
from chalkline.operators.joins import look_up
from chalkline.runtime import materialize

MAX_DIRECT_SOLVE_LEVELS = 300
_TOLERANCE = 1e-11


def fit_two_way(
    cells: DataFrame,
    factors: tuple[str, str],
    count_col: str,
    mean_col: str,
    max_direct_levels: int = MAX_DIRECT_SOLVE_LEVELS,
) -> DataFrame:
    """Add ``fitted`` to ``cells``, which has one row per pair of levels with its count and mean.

    ``cells`` is scanned many times, so materialize it first.
    """
    n_levels = dict(zip(factors, cells.agg(*map(F.count_distinct, factors)).first()))
    small_factor, large_factor = sorted(factors, key=n_levels.get)
    df = cells.select(large_factor, small_factor, count_col, mean_col).toDF(
        "group", "level", "n", "y"
    )
    effects = (
        _solve_directly(df)
        if n_levels[small_factor] <= max_direct_levels
        else _solve_iteratively(df)
    )

    with_effects = look_up(
        cells, effects.toDF(small_factor, "_effect"), small_factor, hot_keys=True
    )
    group_effect = _weighted_mean(F.col(mean_col) - F.col("_effect"), count_col).alias(
        "_rest"
    )
    return look_up(
        with_effects,
        with_effects.groupBy(large_factor).agg(group_effect),
        large_factor,
        hot_keys=True,
    ).select(*cells.columns, (F.col("_effect") + F.col("_rest")).alias("fitted"))


def _solve_directly(df: DataFrame) -> DataFrame:
    levels = df.select("level").distinct().toArrow()["level"].combine_chunks().sort()
    n_levels = len(levels)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = np.zeros((n_levels, n_levels + 1))
        for batch in batches:
            cells = batch["cells"].flatten()
            indices = (
                batch["cells"].value_parent_indices().to_numpy(),
                pc.index_in(cells.field("level"), levels).to_numpy(),
            )
            n, y = np.zeros((2, batch.num_rows, n_levels))
            n[indices], y[indices] = (
                cells.field("n").to_numpy(),
                cells.field("y").to_numpy(),
            )
            weights = n / n.sum(axis=1, keepdims=True)
            system[:, :n_levels] += np.diag(n.sum(axis=0)) - n.T @ weights
            system[:, n_levels] += (
                n * (y - (weights * y).sum(axis=1, keepdims=True))
            ).sum(axis=0)
        yield pa.record_batch(
            {"entry": np.arange(system.size), "value": system.ravel()}
        )

    groups = df.groupBy("group").agg(
        F.collect_list(F.struct("level", "n", "y")).alias("cells")
    )
    partial_sums = groups.select("cells").mapInArrow(
        compute_partial_sums, "entry bigint, value double"
    )
    sums = (
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    system = sums["value"].to_numpy().reshape(n_levels, n_levels + 1)
    effects = np.linalg.lstsq(system[:, :n_levels], system[:, n_levels], rcond=1e-12)[0]
    return df.sparkSession.createDataFrame(
        pa.table({"level": levels, "effect": effects})
    )


def _solve_iteratively(df: DataFrame) -> DataFrame:
    """Solve by the conjugate gradient method, preconditioned with each level's row count."""
    n = F.col("n")
    residual = F.col("residual")
    direction = F.col("direction")
    state = materialize(
        _deviation_totals(df).select(
            "level", "n", F.col("total").alias("residual"), F.lit(0.0).alias("effect")
        )
    ).withColumn("direction", residual / n)
    n_levels, sq_norm = state.agg(F.count("*"), F.sum(residual * residual / n)).first()

    for _ in range(10 * n_levels + 10):
        if state.filter(F.abs(residual / n) > _TOLERANCE).isEmpty():
            return state.select("level", "effect")
        direction_df = look_up(
            df.drop("y"), state.select("level", direction.alias("y")), "level"
        )
        state = materialize(
            state.join(_deviation_totals(direction_df).drop("n"), "level")
        )
        step_size = sq_norm / state.agg(F.sum(direction * F.col("total"))).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * F.col("total"),
            }
        ).drop("total")
        prev_sq_norm = sq_norm
        sq_norm = state.agg(F.sum(residual * residual / n)).first()[0]
        state = state.withColumn(
            "direction", residual / n + sq_norm / prev_sq_norm * direction
        )
    raise DataQualityError("the two-way fit did not converge")


def _deviation_totals(df: DataFrame) -> DataFrame:
    """Return each level's row count and ``total`` weighted deviation from the group means."""
    means = df.groupBy("group").agg(_weighted_mean(F.col("y"), "n").alias("group_mean"))
    deviation = F.col("n") * (F.col("y") - F.col("group_mean"))
    by_level = look_up(df, means, "group", hot_keys=True).groupBy("level")
    return by_level.agg(F.sum("n").alias("n"), F.sum(deviation).alias("total"))


def _weighted_mean(value: Column, weight_col: str) -> Column:
    return F.sum(F.col(weight_col) * value) / F.sum(weight_col)
