"""Batch fitting of many short curves, stored in array columns with one curve per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_ITERATIONS = 60
_TOLERANCE = 1e-7
# Bounds on ln(size), ln(rate) and midpoint for a curve normalized to unit height and time span.
_LOWER_BOUNDS = np.array([np.log(0.1), np.log(0.1), -5.0])
_UPPER_BOUNDS = np.array([np.log(1000.0), np.log(1000.0), 6.0])


def fit_isotonic(values: Column) -> Column:
    """Return the non-decreasing least-squares fit to ``values`` (isotonic regression)."""

    def fit_batch(curves: pa.Array) -> pa.Array:
        y, starts = _flatten_curves(curves)
        offsets = np.append(starts, len(y)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, _pool_adjacent_violators(y, starts))

    return F.arrow_udf(fit_batch, "array<double>")(values)


def fit_logistic_curve(times: Column, values: Column) -> Column:
    """Fit ``size / (1 + exp(-rate * (time - midpoint)))`` by least squares.

    Returns a struct of the parameters and the ``rmse``. Each curve must have at least one point,
    with times in ascending order.
    """

    def fit_batch(time_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        (t, starts), (y, _) = _flatten_curves(time_lists), _flatten_curves(value_lists)
        sizes = np.diff(starts, append=len(y))
        origin = t[starts]
        span = np.maximum(t[starts + sizes - 1] - origin, 1)
        height = np.maximum(np.maximum.reduceat(np.abs(y), starts), 1)
        t = (t - origin.repeat(sizes)) / span.repeat(sizes)
        y = y / height.repeat(sizes)
        params, sse = _levenberg_marquardt(t, y, sizes)
        results = {
            "size": np.exp(params[:, 0]) * height,
            "rate": np.exp(params[:, 1]) / span,
            "midpoint": origin + params[:, 2] * span,
            "rmse": np.sqrt(sse / sizes) * height,
        }
        return pa.record_batch(results).to_struct_array()

    return F.arrow_udf(
        fit_batch, "size double, rate double, midpoint double, rmse double"
    )(times, values)


def _flatten_curves(curves: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = curves.value_lengths().to_numpy()
    return curves.flatten().to_numpy().astype(float), np.cumsum(sizes) - sizes


def _pool_adjacent_violators(y: np.ndarray, starts: np.ndarray) -> np.ndarray:
    fitted = y.copy()
    violations = np.flatnonzero(y[1:] < y[:-1]) + 1
    ends = np.append(starts[1:], len(y))
    for curve in np.unique(
        np.searchsorted(ends, np.setdiff1d(violations, starts), side="right")
    ):
        totals, counts = [], []
        for total in y[starts[curve] : ends[curve]].tolist():
            count = 1
            while totals and totals[-1] * count > total * counts[-1]:
                total = total + totals.pop()
                count = count + counts.pop()
            totals.append(total)
            counts.append(count)
        fitted[starts[curve] : ends[curve]] = np.divide(totals, counts).repeat(counts)
    return fitted


def _levenberg_marquardt(
    t: np.ndarray, y: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a batch of curves at once, removing each from the active set when it converges."""

    def sum_per_curve(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(sizes) - sizes, axis=-1)

    def evaluate(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, rate = np.exp(parameters[:, :2].T).repeat(sizes, axis=1)
        x = rate * (t - parameters[:, 2].repeat(sizes))
        sigmoid = 0.5 + 0.5 * np.tanh(x / 2)
        predicted = size * sigmoid
        derivative = predicted * (1 - sigmoid)
        return y - predicted, np.stack([predicted, derivative * x, -derivative * rate])

    # Estimate the initial midpoint from the area under the normalized curve.
    params = np.tile([0.0, np.log(8.0), 0.0], (len(sizes), 1))
    params[:, 2] = 1 - sum_per_curve(y) / sizes
    sse = np.zeros(len(sizes))
    damping = np.full(len(sizes), 1e-2)
    active = np.arange(len(sizes))
    for _ in range(_MAX_ITERATIONS):
        residual, jacobian = evaluate(params[active])
        current_sse = sum_per_curve(residual**2)
        normal_matrix = sum_per_curve(jacobian[:, None] * jacobian[None]).T
        normal_matrix += np.eye(3) * (
            normal_matrix * damping[active, None, None] + 1e-12
        )
        step = np.linalg.solve(
            normal_matrix, sum_per_curve(jacobian * residual).T[..., None]
        )[..., 0]
        trial_params = np.clip(
            params[active] + np.clip(step, -1, 1), _LOWER_BOUNDS, _UPPER_BOUNDS
        )
        trial_sse = sum_per_curve(evaluate(trial_params)[0] ** 2)
        improved = trial_sse < current_sse
        params[active[improved]] = trial_params[improved]
        sse[active] = np.minimum(current_sse, trial_sse)
        damping[active] = np.maximum(
            damping[active] * np.where(improved, 0.2, 5.0), 1e-9
        )

        unconverged = np.abs(current_sse - trial_sse) > _TOLERANCE * current_sse
        point_mask = unconverged.repeat(sizes)
        t, y, sizes, active = (
            t[point_mask],
            y[point_mask],
            sizes[unconverged],
            active[unconverged],
        )
        if not active.size:
            break
    return params, sse
