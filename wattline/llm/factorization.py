"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a short vector of latent factors, and the interaction weight of
two features is the dot product of their vectors. The pairwise terms sum to half the difference
between the squared sum and the sum of squares, so scoring a row is linear in its non-zero features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The unique indices of a row's non-zero features, and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

_MIN_EPOCHS = 2
_LEARNING_RATE = 0.05
_DECAY = 1e-3
_INIT_SCALE = 0.02


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, row: SparseRow) -> float:
        """Return the log odds of class 1."""
        indices, values = row
        terms = self.factors.take(indices, axis=0) * values[:, None]
        total = np.ones_like(values) @ terms
        interactions = (total @ total - np.vdot(terms, terms)) / 2
        return self.bias + float(self.weights.take(indices) @ values + interactions)

    def probability(self, row: SparseRow) -> float:
        return float(1 + np.tanh(self.margin(row) / 2)) / 2


def fit_factorization_machine(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    n_features: int,
    rank: int,
    min_steps: int,
) -> FactorizationMachine:
    """Fit the model by minimizing log loss with AdaGrad, shuffling the rows each epoch.

    Trains for two full epochs, or more if needed to reach `min_steps` steps.
    If either class is absent, training is skipped and the model predicts the smoothed base rate.
    """
    n_positive = int(labels.sum())
    model = FactorizationMachine(
        bias=float(np.log((n_positive + 1) / (len(labels) - n_positive + 1))),
        weights=np.zeros(n_features, np.float32),
        factors=np.zeros((n_features, rank), np.float32),
    )
    if n_positive in (0, len(labels)):
        return model

    rng = np.random.default_rng(0)
    params = rng.normal(0, _INIT_SCALE, (n_features, 1 + rank)).astype(np.float32)
    params[:, 0] = 0
    squared_gradients = np.full_like(params, 0.01)
    n_epochs = max(_MIN_EPOCHS, math.ceil(min_steps / len(rows)))
    for i in np.concatenate([rng.permutation(len(rows)) for _ in range(n_epochs)]):
        indices, values = rows[i]
        row_params = params.take(indices, axis=0)
        row_model = FactorizationMachine(
            model.bias, row_params[:, 0], row_params[:, 1:]
        )
        error = row_model.probability((np.arange(len(values)), values)) - float(
            labels[i]
        )
        partials = values @ row_params - row_params * values[:, None]
        partials[:, 0] = 1
        gradient = error * values[:, None] * partials + _DECAY * row_params
        squared_gradients[indices] = sum_squares = (
            squared_gradients[indices] + gradient**2
        )
        params[indices] = row_params - _LEARNING_RATE * gradient / np.sqrt(sum_squares)
    return FactorizationMachine(model.bias, params[:, 0].copy(), params[:, 1:].copy())
