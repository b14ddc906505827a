"""A second-order factorization machine with logistic loss.

    logit(x) = bias + sum_i weight_i x_i + sum_{i < j} <factors_i, factors_j> x_i x_j

The pairwise interaction term is computed in linear time as (square of the sum - sum of the squares) / 2.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kerbline.llm.batches import sizes_to_offsets, concat_ranges

_BATCH_ROWS = 128
_LEARNING_RATE = 0.1
_INIT_SCALE = 0.05


class SparseRows(NamedTuple):
    """A CSR sparse matrix. Row ``r`` has its feature indices and values at ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.features[positions], self.values[positions]
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. It must have one entry per stored value."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros((len(is_nonempty), *terms.shape[1:]))
        sums[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the flat gradient of the mean loss with respect to the bias, weights and factors, in that order."""
        probabilities, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_indices = np.repeat(np.arange(len(labels)), np.diff(rows.offsets))
        weight_grads = errors[row_indices] * rows.values
        columns = [
            weight_grads,
            weight_grads * rows.values,
            *(weight_grads * column[row_indices] for column in sums.T),
        ]
        totals = np.column_stack(
            [
                np.bincount(rows.features, column, len(self.weights))
                for column in columns
            ]
        )
        return np.concatenate(
            [
                [errors.sum()],
                totals[:, 0],
                (totals[:, 2:] - totals[:, 1:2] * self.factors).ravel(),
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        sums = rows.row_sums(
            self.factors.take(rows.features, axis=0) * rows.values[:, None]
        )
        self_interactions = (
            np.square(self.factors).sum(axis=1)[rows.features] * rows.values / 2
        )
        linear = rows.row_sums(
            (self.weights[rows.features] - self_interactions) * rows.values
        )
        return (
            1 + np.tanh((self.bias + linear + np.square(sums).sum(axis=1) / 2) / 2)
        ) / 2, sums


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    dropout: np.ndarray,
    rank: int,
    steps: int,
) -> FactorizationMachine:
    """Fit a factorization machine with Adam on class-balanced mini-batches.

    ``penalties`` holds each feature's L2 penalty, and ``dropout`` its probability of being dropped from a row.
    Rank 0 reduces to logistic regression. If either class is missing, the model predicts the smoothed class prior.
    """
    n_features = len(penalties)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        odds = (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        return FactorizationMachine(
            np.log(odds), np.zeros(n_features), np.zeros((n_features, rank))
        )

    def unpack_model(parameters: np.ndarray) -> FactorizationMachine:
        (bias,), weights, factors = np.split(parameters, [1, 1 + n_features])
        return FactorizationMachine(bias, weights, factors.reshape(n_features, rank))

    rng = np.random.default_rng(0)
    parameters = np.concatenate(
        [np.zeros(1 + n_features), rng.normal(0, _INIT_SCALE, n_features * rank)]
    )
    weight_decay = np.concatenate([[0], penalties, np.repeat(penalties, rank)])
    momentum, variance = np.zeros((2, len(parameters)))
    for step in range(1, steps + 1):
        batch_indices = np.concatenate(
            [rng.choice(indices, _BATCH_ROWS // 2) for indices in class_indices]
        )
        batch = rows.take(batch_indices)
        masked_batch = batch._replace(
            values=batch.values
            * (rng.random(len(batch.values)) >= dropout[batch.features])
        )
        gradient = (
            unpack_model(parameters).gradient(masked_batch, labels[batch_indices])
            + weight_decay * parameters
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.001 * (np.square(gradient) - variance)
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        parameters -= (
            learning_rate * momentum / (np.sqrt(variance / (1 - 0.999**step)) + 1e-4)
        )
    return unpack_model(parameters)
