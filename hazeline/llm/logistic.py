"""Sparse logistic regression with soft targets and an elastic-net penalty, for samples of bounded size."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the ``row``, ``column`` and ``value`` of each entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    row_weights: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    n_iter: int = 400,
) -> np.ndarray:
    """Minimize the weighted cross-entropy plus ``l1 * |w| + l2 * w^2 / 2`` for each coefficient ``w``.

    Uses accelerated proximal gradient descent with backtracking (FISTA; Beck and Teboulle, 2009). Steps are
    preconditioned by each column's weighted squared norm, so that rare features converge as fast as common ones.
    """

    def compute_loss(logits: np.ndarray) -> float:
        return row_weights @ (np.logaddexp(0, logits) - targets * logits)

    preconditioner = 1 + np.bincount(
        features.column,
        row_weights[features.row] * features.value**2,
        features.shape[1],
    )
    coefs = lookahead = np.zeros(features.shape[1])
    logits = lookahead_logits = np.zeros(features.shape[0])
    learning_rate = 1.0
    for iteration in range(n_iter):
        gradient = features.transposed_times(
            row_weights * (sigmoid(lookahead_logits) - targets)
        )
        lookahead_loss = compute_loss(lookahead_logits)
        learning_rate *= 1.1
        while True:
            step_sizes = learning_rate / preconditioner
            unpenalized = lookahead - step_sizes * gradient
            proposal = (
                np.sign(unpenalized)
                * np.maximum(np.abs(unpenalized) - step_sizes * l1, 0)
                / (1 + step_sizes * l2)
            )
            delta = proposal - lookahead
            proposed_logits = features.times(proposal)
            if (
                compute_loss(proposed_logits)
                <= lookahead_loss + delta @ (gradient + delta / (2 * step_sizes)) + 1e-8
            ):
                break
            learning_rate /= 2
        momentum = iteration / (iteration + 3)
        lookahead = proposal + momentum * (proposal - coefs)
        lookahead_logits = proposed_logits + momentum * (proposed_logits - logits)
        coefs, logits = proposal, proposed_logits
    return coefs
