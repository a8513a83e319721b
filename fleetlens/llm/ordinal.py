"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A single weight vector scores each example, and ordered thresholds divide the scores into grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def with_columns(self, column_mask: np.ndarray) -> SparseMatrix:
        entry_mask = column_mask[self.columns]
        columns = (np.cumsum(column_mask) - 1)[self.columns[entry_mask]]
        return SparseMatrix(
            (self.shape[0], int(column_mask.sum())),
            self.rows[entry_mask],
            columns,
            self.values[entry_mask],
        )


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        grades: np.ndarray,
        penalty: float,
        iterations: int = 400,
    ) -> OrdinalModel:
        """Fit by maximum likelihood with an L1 ``penalty`` on the weights. Each grade 0, 1, ... must occur in ``grades``.

        Weights are constrained to be non-negative, so that benign text cannot offset a feature; the penalty drives
        most to zero. Thresholds are parameterized as the first threshold followed by positive gaps. The optimizer
        is Adam (Kingma and Ba, 2015), with each step projected onto these bounds.
        """
        fraction_above = 1 - np.cumsum(np.bincount(grades))[:-1] / max(len(grades), 1)
        n_weights = features.shape[1]
        n_thresholds = len(fraction_above)
        if not n_thresholds:
            return cls(np.zeros(n_weights), fraction_above)
        parameters = np.concatenate(
            [np.zeros(n_weights), np.diff(np.log(1 / fraction_above - 1), prepend=0)]
        )
        lower_bounds = np.concatenate(
            [np.zeros(n_weights), [-np.inf], np.full(n_thresholds - 1, 1e-3)]
        )
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, iterations + 1):
            model = cls(parameters[:n_weights], np.cumsum(parameters[n_weights:]))
            weight_grad, threshold_grad = model.gradient(features, grades)
            grad = np.concatenate(
                [weight_grad + penalty, np.cumsum(threshold_grad[::-1])[::-1]]
            )
            first_moment = 0.9 * first_moment + 0.1 * grad
            second_moment = 0.95 * second_moment + 0.05 * grad**2
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
            )
            parameters = np.maximum(
                parameters - 0.2 * (1 - step / iterations) * direction, lower_bounds
            )
        return cls(parameters[:n_weights], np.cumsum(parameters[n_weights:]))

    def exceedance(
        self, features: SparseMatrix, offsets: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return ``P(grade >= k)`` per example, from k = 0 (always 1) to one past the highest grade (always 0)."""
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return 0.5 + 0.5 * np.tanh(
            ((features.times(self.weights) + offsets)[:, None] - edges) / 2
        )

    def gradient(
        self, features: SparseMatrix, grades: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood with respect to the weights and the thresholds."""
        exceedance = self.exceedance(features)
        example_indices = np.arange(len(grades))
        p_at_least = exceedance[example_indices, grades]
        p_above = exceedance[example_indices, grades + 1]
        gaps = np.diff(self.thresholds, prepend=-np.inf, append=np.inf)
        gap_term = 1 / np.expm1(gaps)[grades]
        lower_grad = np.bincount(grades, 1 - p_at_least + gap_term, len(gaps))
        upper_grad = np.bincount(grades, -p_above - gap_term, len(gaps))
        return (
            features.transposed_times(p_at_least + p_above - 1),
            lower_grad[1:] + upper_grad[:-1],
        )
