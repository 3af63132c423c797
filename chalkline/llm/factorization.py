"""A factorization machine for binary classification over sets of terms (Rendle, 2010).

Each term has a weight and a latent vector. The logit of a set is the sum of its terms' weights and
the pairwise dot products of their vectors, so two terms can be predictive only in combination.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chalkline.llm.adam import minimize

DROPOUT = 0.25

_BATCH_ROWS = 256
_BLOCK_ROWS = 2_048
# Chi-squared significance thresholds, allowing for multiple testing over all terms and all pairs.
_MAIN_EFFECT_THRESHOLD = 12.0
_INTERACTION_THRESHOLD = 30.0


class FactorizationMachine(NamedTuple):
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a binary document-term matrix."""
        linear_weights = self.weights - (self.factors**2).sum(axis=1) / 2
        logits = (
            self.bias
            + features @ linear_weights
            + ((features @ self.factors) ** 2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2


def fit_factorization_machine(
    features: np.ndarray,
    labels: np.ndarray,
    chi2_scores: np.ndarray,
    rank: int,
    steps: int,
    seed: int,
    dropout: float = DROPOUT,
) -> FactorizationMachine:
    """Minimise the log loss by stochastic gradient descent, with a Gaussian prior per term.

    Terms far outnumber labels, so a prior is narrow unless the effect is significant. A term's
    weight is judged by ``chi2_scores``, and its latent vector by the score of its strongest
    interaction. With ``rank`` 0 there are no interactions, which reduces to logistic regression.

    Each step masks a ``dropout`` fraction of the terms (Wager, Wang and Liang, 2013). This forces
    terms that usually co-occur to be predictive alone, so a text with few of them is still flagged.
    """
    rng = np.random.default_rng(seed)
    n_rows = len(labels)
    main_evidence = _evidence_weight(chi2_scores, _MAIN_EFFECT_THRESHOLD)
    pair_evidence = _evidence_weight(
        _interaction_scores(features, labels), _INTERACTION_THRESHOLD
    )
    scales = FactorizationMachine(
        np.float32(1), 0.02 + 12 * main_evidence, 0.01 + pair_evidence[:, None] / 2
    )
    prior_odds = (labels.sum() + 0.5) / (n_rows - labels.sum() + 1)
    initial = (
        np.log([prior_odds]),
        np.zeros(len(main_evidence)),
        rng.normal(0, 0.3, (len(main_evidence), rank)),
    )
    unscaled = FactorizationMachine(*(values.astype(np.float32) for values in initial))

    def build_scaled_model() -> FactorizationMachine:
        return FactorizationMachine(*map(np.multiply, unscaled, scales))

    def compute_gradients() -> FactorizationMachine:
        model = build_scaled_model()
        batch_idx = rng.choice(n_rows, min(n_rows, _BATCH_ROWS), replace=False)
        batch = features[batch_idx].astype(np.float32)
        batch *= rng.random(batch.shape, np.float32) >= dropout
        errors = (model.probability(batch) - labels[batch_idx]) / len(batch_idx)
        grad_weights = errors @ batch
        grad_factors = batch.T @ (errors[:, None] * (batch @ model.factors))
        grad_factors -= grad_weights[:, None] * model.factors
        return FactorizationMachine(
            errors.sum(),
            grad_weights * scales.weights + unscaled.weights / n_rows,
            grad_factors * scales.factors + unscaled.factors / n_rows,
        )

    if n_rows:
        minimize(unscaled, compute_gradients, steps, rate=0.15)
    return build_scaled_model()


def _evidence_weight(chi2_scores: np.ndarray, threshold: float) -> np.ndarray:
    return (1 / (1 + (threshold / chi2_scores.clip(1)) ** 6)).astype(np.float32)


def _interaction_scores(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the score test statistic of each term's strongest pairwise interaction."""
    if not features.size:
        return np.zeros(features.shape[1])
    means = features.mean(axis=0, dtype=np.float32)
    residuals = labels - labels.mean()

    def iter_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(labels), _BLOCK_ROWS):
            rows = slice(start, start + _BLOCK_ROWS)
            standardised = (features[rows] - means) / np.sqrt(
                means * (1 - means) + 1e-3
            )
            yield standardised, standardised * residuals[rows, None]

    squared_scores = sum(block.T @ weighted for block, weighted in iter_blocks()) ** 2
    np.fill_diagonal(squared_scores, 0)
    best_match = squared_scores.argmax(axis=1)
    variance = sum(
        ((block.take(best_match, 1) * weighted) ** 2).sum(0)
        for block, weighted in iter_blocks()
    )
    return squared_scores.max(axis=1) / (variance + 1e-6)
