"""Logistic regression on sparse rows within a single task, and calibration of its margins."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, segment_sums

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_STEPS = 60
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: concatenated column indices (`slots`) and `values`, with per-row `lengths`."""

    slots: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return segment_sums(
            weights[self.slots] * self.values, lengths_to_offsets(self.lengths)
        )

    def transposed_dot(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the weighted sum of the rows, i.e. `X.T @ row_weights`."""
        return np.bincount(
            self.slots, self.values * np.repeat(row_weights, self.lengths), n_features
        )

    def where(self, mask: np.ndarray) -> SparseRows:
        """Return the rows where `mask` is true."""
        entry_mask = np.repeat(mask, self.lengths)
        return SparseRows(
            self.slots[entry_mask], self.values[entry_mask], self.lengths[mask]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    rows: SparseRows, labels: np.ndarray, n_features: int, penalty: float
) -> np.ndarray:
    """Minimise the mean log loss plus an L2 `penalty`, and return the weights with the intercept last."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(rows.dot(weights) + weights[-1], labels)
        gradient = np.bincount(
            rows.slots, rows.values * np.repeat(residuals, rows.lengths), n_features
        )
        gradient = np.append(gradient, residuals.sum())
        return (
            loss / len(labels) + penalty * weights @ weights / 2,
            gradient / len(labels) + penalty * weights,
        )

    return _minimise(objective, np.zeros(n_features + 1))


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999).

    Weak regularization towards the identity mapping prevents overfitting on small samples.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity_params = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(inputs @ params, targets)
        return (
            loss + np.sum((params - identity_params) ** 2) / 2,
            residuals @ inputs + params - identity_params,
        )

    return tuple(_minimise(objective, identity_params))


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    return np.sum(np.logaddexp(0, logits) - targets * logits), sigmoid(logits) - targets


def _minimise(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        if -gradient @ step <= 1e-6 * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
