"""Binomial logistic regression by Newton's method, with one aggregation per iteration."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.models.linear import to_literals, cross_products, dot

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-8
_SINGULARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic regression.

    ``coefficients`` starts with the intercept, and is ``None`` if no finite optimum exists.
    """

    features: Sequence[Column]
    coefficients: np.ndarray | None
    n_steps: int

    def probability(self) -> Column:
        """Return the predicted probability for each row, or null if no optimum was found."""
        if self.coefficients is None:
            return F.lit(None).cast("double")
        return _sigmoid(
            dot(to_literals(self.coefficients), [F.lit(1.0), *self.features])
        )


def fit_logistic(
    df: DataFrame, features: Sequence[Column], successes: Column, trials: Column
) -> LogisticFit:
    """Maximise the unregularized binomial likelihood, scanning ``df`` once per iteration.

    Collinear features are handled by restricting the search to the row space of the design matrix.
    If the Hessian becomes singular in that subspace, the outcomes are separable and the likelihood
    has no finite maximiser.
    """
    terms = [F.lit(1.0), *features]
    gram_matrix, n_successes, n_trials = df.agg(
        cross_products(terms, terms), F.sum(successes), F.sum(trials)
    ).first()
    if not n_successes or n_successes == n_trials:
        return LogisticFit(features, None, 0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.array(gram_matrix) / gram_matrix[0][0]
    )
    is_nonzero = eigenvalues > eigenvalues.max() * _SINGULARITY_TOLERANCE
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])

    coefficients = np.zeros(len(terms))
    coefficients[0] = math.log(n_successes / (n_trials - n_successes))
    best_loss = math.inf
    step = np.zeros(len(terms))
    max_curvature = 0.0
    for n_steps in range(1, _MAX_ITERATIONS + 1):
        loss, gradient, hessian = _loss_gradient_hessian(
            df, terms, successes, trials, coefficients + step
        )
        if not loss <= best_loss * (1 + _TOLERANCE):
            step = step / 2
            continue
        coefficients = coefficients + step
        best_loss = loss
        reduced_hessian = basis.T @ hessian @ basis
        curvatures = np.linalg.eigvalsh(reduced_hessian)
        max_curvature = max(max_curvature, curvatures.max())
        if curvatures.min() <= max_curvature * _SINGULARITY_TOLERANCE:
            break
        reduced_step = np.linalg.solve(reduced_hessian, basis.T @ gradient)
        step = basis @ reduced_step
        if np.abs(reduced_step).max() ** 2 < _SINGULARITY_TOLERANCE:
            return LogisticFit(features, coefficients + step, n_steps)
    return LogisticFit(features, None, n_steps)


def _loss_gradient_hessian(
    df: DataFrame,
    terms: list[Column],
    successes: Column,
    trials: Column,
    coefficients: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    log_odds = F.col("_log_odds")
    failures = trials - successes
    p, q = _sigmoid(log_odds), _sigmoid(-log_odds)
    loss, gradient, hessian = (
        df.withColumn("_log_odds", dot(to_literals(coefficients), terms))
        .withColumns(
            {"_error": successes * q - failures * p, "_weight": trials * p * q}
        )
        .agg(
            F.sum(successes * _softplus(-log_odds) + failures * _softplus(log_odds)),
            cross_products([F.col("_error")], terms),
            cross_products([F.col("_weight") * term for term in terms], terms),
        )
        .first()
    )
    return loss, np.array(gradient[0]), np.array(hessian)


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _softplus(x: Column) -> Column:
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))
