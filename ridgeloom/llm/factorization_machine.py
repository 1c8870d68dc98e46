"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ridgeloom.llm.optimizer import adam


class SparseRows(NamedTuple):
    """A sparse matrix with `count` rows in coordinate (COO) format. Entries may be in any order."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class FactorizationMachine:
    """Row 0 of `weights` holds the linear weights, and the remaining rows hold the latent factors."""

    weights: np.ndarray

    def _forward(self, x: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        sums = np.array(
            [
                np.bincount(x.rows, row[x.columns] * x.values, x.count)
                for row in self.weights
            ]
        )
        sum_squares = np.bincount(
            x.rows,
            (self.weights[1:] ** 2).sum(axis=0)[x.columns] * x.values**2,
            x.count,
        )
        return sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_squares) / 2, sums[1:]

    def margins(self, x: SparseRows) -> np.ndarray:
        """Return the log odds of each row, in time linear in the number of non-zero entries.

        For each factor, the pairwise interactions sum to (square of the sum - sum of squares) / 2.
        """
        return self._forward(x)[0]

    def probabilities(self, x: SparseRows) -> np.ndarray:
        return _sigmoid(self.margins(x))

    def gradient(self, x: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to the weights."""
        margins, sums = self._forward(x)
        entry_grads = ((_sigmoid(margins) - labels) / x.count)[x.rows] * x.values
        n_features = self.weights.shape[1]
        factor_grads = np.array(
            [
                np.bincount(x.columns, entry_grads * row[x.rows], n_features)
                for row in sums
            ]
        )
        self_interactions = self.weights[1:] * np.bincount(
            x.columns, entry_grads * x.values, n_features
        )
        return np.vstack(
            [
                np.bincount(x.columns, entry_grads, n_features),
                factor_grads - self_interactions,
            ]
        )

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SparseRows, np.ndarray]],
        penalties: np.ndarray,
        rank: int,
        steps: int,
    ) -> "FactorizationMachine":
        """Fit to batches of features and 0/1 labels with per-feature L2 penalties. With no batches, predict 0.5."""
        initial_weights = np.zeros((1 + rank, len(penalties)))
        if not batches:
            return cls(initial_weights)
        initial_weights[1:] = np.random.default_rng(0).normal(
            0, 0.01, initial_weights[1:].shape
        )

        def compute_gradient(weights: np.ndarray, step: int) -> np.ndarray:
            return (
                cls(weights).gradient(*batches[step % len(batches)])
                + penalties * weights
            )

        return cls(adam(initial_weights, compute_gradient, steps, rate=0.03))
