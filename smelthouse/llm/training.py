"""Shared model training utilities: bounded sampling of labelled documents and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, xxhash64

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Oversample to twice the limit plus this many rows, so that sampling variance does not leave too few.
_SAMPLE_MARGIN_ROWS = 100

_LBFGS_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def fold(doc_id: Column | str, num_folds: int = 4) -> Column:
    """Assign a deterministic fold from 0 to `num_folds - 1`: the CRC-32 of the id as a string, modulo `num_folds`."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return crc32(doc_id.cast("string")) % num_folds


def bounded_sample(
    df: DataFrame, limit: int, *key_columns: str, row_count: int | None = None
) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows: those with the smallest hashes of `key_columns`.

    Rows are pre-filtered by hash in each task, so the input to the final task does not grow with the number of
    tasks. This requires counting `df`, unless `row_count` is given.
    """
    fraction = (2 * limit + _SAMPLE_MARGIN_ROWS) / max(
        df.count() if row_count is None else row_count, 1
    )
    key_hash = xxhash64(*key_columns)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *df.columns)
        .limit(limit)
    )


def minimise(
    objective: Objective,
    x0: np.ndarray,
    max_iterations: int = 300,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Minimise a smooth `objective` that returns its value and gradient, using L-BFGS with backtracking line search."""
    x = x0
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return x
        step = step_size * direction
        grad_delta = new_gradient - gradient
        improvement = value - new_value
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    estimate, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ estimate / (step @ grad_delta))
        estimate -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    estimate *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        estimate += (alpha - grad_delta @ estimate / (step @ grad_delta)) * step
    return estimate
