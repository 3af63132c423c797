"""Adam optimizer (Kingma and Ba, 2015), used to train the small models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.99


def minimize(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``params`` in place with Adam, decaying the learning rate linearly towards zero."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, num_steps + 1):
        bias_correction = (1 - _SECOND_MOMENT_DECAY**step) ** 0.5 / (
            1 - _FIRST_MOMENT_DECAY**step
        )
        step_size = rate * bias_correction * (1 - (step - 1) / num_steps)
        for param, grad, m, v in zip(
            params, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _FIRST_MOMENT_DECAY) * (grad - m)
            v += (1 - _SECOND_MOMENT_DECAY) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
