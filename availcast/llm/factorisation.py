"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A feature matrix in CSR format. Each row must be non-empty and have no duplicate features."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: Sequence[int]) -> "SparseRows":
        sizes = np.diff(self.offsets)[rows]
        offsets = np.r_[0, np.cumsum(sizes)]
        indices = np.repeat(self.offsets[rows] - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        return SparseRows(self.features[indices], self.values[indices], offsets)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.features] * self.values, self.offsets[:-1])

    def transposed_dot(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        entry_weights = np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.features, entry_weights * self.values, n_features)

    def squared(self) -> "SparseRows":
        return self._replace(values=self.values**2)


@dataclass(frozen=True)
class FactorisationMachine:
    """Models log-odds as a bias plus linear terms and factorised pairwise feature interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray  # shape (rank, n_features)

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Compute each row's log-odds in time linear in its number of features.

        The pairwise term is half the difference between the squared sum and the sum of squares.
        """
        squared_sums = sum(rows.dot(factor) ** 2 for factor in self.factors)
        sum_of_squares = rows.squared().dot((self.factors**2).sum(axis=0))
        return self.bias + rows.dot(self.weights) + (squared_sums - sum_of_squares) / 2

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return (1 + np.tanh(self.log_odds(rows) / 2)) / 2

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the mean logistic loss gradient: one row for the weights, then one per factor."""
        errors = (self.probabilities(rows) - labels) / len(labels)
        n_features = len(self.weights)
        self_interaction = rows.squared().transposed_dot(errors, n_features)
        factor_gradients = (
            rows.transposed_dot(errors * rows.dot(factor), n_features)
            - self_interaction * factor
            for factor in self.factors
        )
        return np.vstack([rows.transposed_dot(errors, n_features), *factor_gradients])


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    bias: float,
    penalty: float = 1.0,
    steps: int = 400,
    batch_size: int = 64,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> FactorisationMachine:
    """Minimise the summed logistic loss with L2 regularisation, using Adam.

    The learning rate decays linearly to zero. Training is deterministic for the same examples in
    the same order. An empty training set gives a bias-only model.
    """
    rng = np.random.default_rng(seed)
    parameters = np.zeros((1 + rank, n_features))
    model = FactorisationMachine(bias, parameters[0], parameters[1:])
    if not len(labels):
        return model
    parameters[1:] = rng.normal(0, 0.01, model.factors.shape)
    mean = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=batch_size)
        gradient = model.gradient(rows.take(batch), labels[batch])
        gradient += parameters * penalty / len(labels)
        mean += 0.1 * (gradient - mean)
        variance += 0.01 * (gradient**2 - variance)
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-2)
        )
        parameters -= learning_rate * (1 - step / steps) * direction
    return model
