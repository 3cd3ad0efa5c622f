"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a global bias and, per feature, a linear weight followed by latent factors.

    The interaction weight of two features is the dot product of their latent factors.
    """

    bias: float
    parameters: np.ndarray

    def probability(self, features: np.ndarray, values: np.ndarray) -> float:
        """Predict the probability of class 1 for a sparse row, in time linear in its length."""
        return _predict(self.bias, self.parameters[features], values)[0]


def _predict(
    bias: float, parameters: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the probability and the weighted factor sums, which are reused for the gradient.

    The pairwise interaction term is computed as 0.5 * (square of the sum - sum of the squares).
    """
    sums = values @ parameters
    squares = values**2 @ parameters**2
    margin = bias + sums[0] + 0.5 * (sums[1:] ** 2 - squares[1:]).sum()
    return 0.5 + 0.5 * float(np.tanh(0.5 * float(margin))), sums[1:]


def fit(
    rows: list[SparseRow],
    labels: np.ndarray,
    l2_penalties: np.ndarray,
    *,
    rank: int = 8,
    steps: int = 30_000,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit the model by minimizing log loss with AdaGrad and per-feature L2 regularization.

    Feature indices must be unique within a row. With no training rows, the model predicts 0.5.
    """
    shape = len(l2_penalties), 1 + rank
    if not rows:
        return FactorizationMachine(0.0, np.zeros(shape, np.float32))
    rng = np.random.default_rng(seed)
    parameters = rng.normal(0, 0.01, shape).astype(np.float32)
    grad_sq_sum = np.full(len(l2_penalties), 0.1, np.float32)
    seen = np.zeros(len(l2_penalties), bool)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    for row_idx in np.resize(rng.permutation(len(rows)), max(steps, len(rows))):
        features, values = rows[row_idx]
        row_params = parameters[features]
        x = values[:, None]
        probability, factor_sums = _predict(bias, row_params, values)
        margin_grad = np.hstack([x, x * (factor_sums - row_params[:, 1:] * x)])
        gradient = (
            float(probability - labels[row_idx]) * margin_grad
            + l2_penalties[features, None] * row_params
        )
        grad_sq_sum[features] += (gradient**2).mean(axis=1)
        parameters[features] = row_params - learning_rate * gradient / np.sqrt(
            grad_sq_sum[features, None]
        )
        seen[features] = True
    return FactorizationMachine(bias, parameters * seen[:, None])
