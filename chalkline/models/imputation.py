"""Out-of-fold prediction of a value from features and group-level effects."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.randomness import random_index
from chalkline.models.linear import to_literals, cross_products, dot
from chalkline.operators.joins import enrich
from chalkline.runtime import materialize

N_FOLDS = 10


def cross_fit_predict(
    df: DataFrame,
    label: Column,
    features: Sequence[Column],
    group_col: str,
    unit_col: str,
    seed: int,
    fallback: float,
) -> DataFrame:
    """Add ``predicted`` from a linear model with per-group intercepts shrunk toward the mean.

    Rows are assigned to folds by ``unit_col``, and each prediction is learned only from the other
    folds. This prevents label leakage from a row or its unit, so the error on labelled rows is a
    fair estimate of the error on unlabelled rows. With no labels, the prediction is ``fallback``.
    """
    fold, n = F.col("_fold"), F.col("_n")
    with_folds = df.withColumn(
        "_fold", random_index(N_FOLDS, seed, unit_col).cast("int")
    )
    variables = [*features, label]
    pairs = list(itertools.product(variables, repeat=2))
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(N_FOLDS - 1)), fold)
    group_stats = materialize(
        with_folds.filter(label.isNotNull())
        .withColumn("_fold", F.explode(other_folds))
        .groupBy(fold, group_col)
        .agg(
            F.count("*").alias("_n"),
            F.array(F.lit(1.0), *map(F.avg, variables)).alias("_means"),
            F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("_covariances"),
        )
    )
    means = [F.col("_means")[index] for index in range(len(variables) + 1)]
    fold_stats = group_stats.groupBy(fold).agg(
        F.count("*"),
        cross_products([n * mean for mean in means], means),
        cross_products(
            [n], [F.col("_covariances")[index] for index in range(len(pairs))]
        ),
    )

    fold_params = np.tile([np.inf, fallback] + [0.0] * len(features), (N_FOLDS, 1))
    for fold_id, n_groups, between, within in fold_stats.collect():
        fold_params[fold_id] = _fit_coefficients(
            n_groups, np.array(between), np.reshape(within, (len(variables), -1))
        )
    prior_weight, *coefficients = [
        F.get(F.array(*to_literals(by_fold)), fold) for by_fold in fold_params.T
    ]

    offset = (means[-1] - dot(coefficients, means[:-1])) * n / (n + prior_weight)
    offsets = group_stats.select(fold, group_col, offset.alias("_offset"))
    predicted = dot(coefficients, [F.lit(1.0), *features]) + F.zeroifnull("_offset")
    return enrich(with_folds, offsets, "_fold", group_col, hot_keys=True).select(
        *df.columns, predicted.alias("predicted")
    )


def _fit_coefficients(
    n_groups: int, between: np.ndarray, within: np.ndarray
) -> list[float]:
    """Return the prior weight (as a row count), intercept and slopes from cross-product sums.

    Slopes are estimated from within-group variation only. The between-group relationship may be
    much steeper, but the group intercepts already capture it.
    """
    slopes = np.linalg.lstsq(within[:-1, :-1], within[:-1, -1], rcond=1e-10)[0]
    residual_weights = np.append(-slopes, 1)
    n_rows = between[0, 0]
    intercept = between[0, 1:] @ residual_weights / n_rows
    within_sse = max(residual_weights @ within @ residual_weights, 0)
    noise_var = within_sse / max(n_rows - n_groups, 1)
    total_var = (
        within_sse + residual_weights @ between[1:, 1:] @ residual_weights
    ) / n_rows - intercept**2
    return [
        noise_var / (total_var - noise_var) if total_var > noise_var else np.inf,
        intercept,
        *slopes,
    ]
