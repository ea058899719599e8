"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, algorithms 7.4, 3.5 and 3.6).

The constants match MLlib's linear models so that both optimizers take the same steps.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_TRIALS = 20
_TOLERANCE = 1e-6
_DECREASE, _CURVATURE = 1e-4, 0.9
# Above this parameter count, store the history in single precision to halve its memory usage.
_MAX_DOUBLE_PARAMETERS = 2_000_000


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def minimize(
    objective: Objective, params: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, list[float]]:
    """Minimize from ``params``; return final parameters and the loss history, initial loss first."""
    loss, gradient = objective(params)
    losses = [loss]
    history = deque(maxlen=_HISTORY_SIZE)
    history_dtype = np.float64 if len(params) <= _MAX_DOUBLE_PARAMETERS else np.float32
    while len(losses) <= max_iterations and not _has_converged(losses, gradient):
        step = _compute_search_direction(gradient, history)
        initial_step_size = 1.0 if history else 1 / np.linalg.norm(step)
        result = _search(
            objective,
            params,
            step,
            _LineSearchTrial(0.0, losses[-1], gradient @ step),
            initial_step_size,
        )
        if result is None:
            break
        (step_size, loss, _), new_gradient = result
        step *= step_size
        params, gradient_delta, gradient = (
            params + step,
            new_gradient - gradient,
            new_gradient,
        )
        correction = (
            vector.astype(history_dtype, copy=False)
            for vector in (step, gradient_delta)
        )
        history.append((*correction, step @ gradient_delta))
        losses.append(loss)
    return params, losses


def _has_converged(losses: list[float], gradient: np.ndarray) -> bool:
    improvement = (
        losses[-_CONVERGENCE_WINDOW] - losses[-1]
        if len(losses) > _CONVERGENCE_WINDOW
        else math.inf
    )
    gradient_converged = np.linalg.norm(gradient) <= max(_TOLERANCE * losses[-1], 1e-8)
    return gradient_converged or improvement <= _TOLERANCE * losses[0]


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / np.square(gradient_delta, dtype=float).sum()
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - gradient_delta @ direction / curvature) * step
    return direction


def _search(
    objective: Objective,
    params: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    length: float,
) -> tuple[_LineSearchTrial, np.ndarray] | None:
    """Return a trial meeting the strong Wolfe conditions and its gradient, or None on failure."""
    best, bracket_end = start, None
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        loss, gradient = objective(params + length * direction)
        trial = _LineSearchTrial(length, loss, gradient @ direction)
        if loss > start.loss + _DECREASE * length * start.slope or loss >= best.loss:
            bracket_end = trial
        elif abs(trial.slope) <= _CURVATURE * abs(start.slope):
            return trial, gradient
        else:
            if (
                trial.slope * (bracket_end.length - best.length if bracket_end else 1)
                >= 0
            ):
                bracket_end = best
            best = trial
        length = (
            _interpolate_cubic(*sorted((best, bracket_end)))
            if bracket_end
            else 1.5 * length
        )
    return None


def _interpolate_cubic(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic through two trials, clamped away from the endpoints."""
    span = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / span
    d2 = math.sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    denominator = right.slope - left.slope + 2 * d2
    fraction = (right.slope + d2 - d1) / denominator if denominator else 0.5
    return right.length - span * min(max(fraction, 0.1), 0.9)
