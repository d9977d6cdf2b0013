"""Sparse logistic regression for training a classifier on a bounded set of examples."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls, examples: Iterable[Mapping[int, float]], n_columns: int
    ) -> "SparseRows":
        examples = list(examples)
        rows = np.repeat(
            np.arange(len(examples)), np.int64([len(example) for example in examples])
        )
        columns = np.int64([column for example in examples for column in example])
        values = np.float64(
            [value for example in examples for value in example.values()]
        )
        return cls(rows, columns, values, (len(examples), n_columns))

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix by each of ``vectors``, returning one row per vector."""
        products = (self.values * vector[self.columns] for vector in vectors)
        return np.array(
            [np.bincount(self.rows, terms, self.shape[0]) for terms in products], float
        )


def softmax_with_reference(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax over classes (rows), with an implicit reference class of logit 0."""
    return np.exp(logits - np.logaddexp.reduce(logits, axis=0, initial=0.0))


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    prior: np.ndarray,
    l1: np.ndarray | float,
    l2: np.ndarray | float,
    lowest: np.ndarray | float = -np.inf,
    steps: int = 300,
) -> np.ndarray:
    """Fit a (class, feature) weight matrix using accelerated proximal gradient descent.

    ``targets`` is one-hot encoded with one row per class; an all-zero column denotes the reference
    class (logit 0). Features must be non-negative. The ``l1`` and ``l2`` penalties may vary by
    feature and shrink the weights toward ``prior``. ``lowest`` is a lower bound on the weights.
    """
    features_t = features.transposed()
    # An upper bound on the curvature gives a safe per-feature step size.
    step_size = 1 / (
        features_t.times(features.times(np.ones((1, features.shape[1])))) / 2 + l2
    )
    weights = lookahead = prior
    for iteration in range(steps):
        residuals = softmax_with_reference(features.times(lookahead)) - targets
        delta = (
            lookahead
            - prior
            - step_size * (features_t.times(residuals) + l2 * (lookahead - prior))
        )
        soft_thresholded = np.sign(delta) * np.maximum(
            np.abs(delta) - step_size * l1, 0
        )
        prev_weights = weights
        weights = np.maximum(prior + soft_thresholded, lowest)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights
