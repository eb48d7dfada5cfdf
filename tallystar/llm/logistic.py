"""Lightweight logistic regression with non-negative term weights.

A toxicity filter needs this constraint so that benign words cannot offset abusive ones. A classifier chain with
out-of-fold predictions fits dozens of these models on the same bounded, very sparse sample, in milliseconds each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Feature selection threshold on the G statistic of a term's association with the label (p is about 1e-4).
_MIN_G_STATISTIC = 15.0
_TERM_LASSO = 0.02
_TERM_RIDGE = 0.02
_DENSE_RIDGE = 1.0
_MAX_ITERATIONS = 600
_NO_POSITIVES_LOGIT = -12.0


class Features(NamedTuple):
    """A feature matrix of ``term_count`` sparse columns in COO format (row, column, value), plus dense columns."""

    owners: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    term_count: int
    dense: np.ndarray

    def with_dense(self, column: np.ndarray) -> Features:
        return self._replace(dense=np.column_stack([self.dense, column]))

    def entries(self, mask: np.ndarray) -> Features:
        return self._replace(
            owners=self.owners[mask], terms=self.terms[mask], values=self.values[mask]
        )

    def rows(self, mask: np.ndarray) -> Features:
        subset = self.entries(mask[self.owners])
        return subset._replace(
            owners=(np.cumsum(mask) - 1)[subset.owners], dense=self.dense[mask]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, which holds the term weights followed by the dense column weights."""
        sparse = np.bincount(
            self.owners, self.values * weights[self.terms], len(self.dense)
        )
        return sparse + (self.dense * weights[self.term_count :]).sum(axis=1)

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        sparse = np.bincount(
            self.terms, self.values * row_values[self.owners], self.term_count
        )
        return np.concatenate([sparse, row_values @ self.dense])


class LogisticModel(NamedTuple):
    weights: np.ndarray
    intercept: float

    def predict(self, features: Features) -> np.ndarray:
        return _sigmoid(features.times(self.weights) + self.intercept)


def fit_logistic(features: Features, labels: np.ndarray) -> LogisticModel:
    """Minimize the regularized log loss by accelerated projected gradient descent. Features must be non-negative."""
    if labels.all() or not labels.any():
        return LogisticModel(
            np.zeros(features.term_count + features.dense.shape[1]),
            -_NO_POSITIVES_LOGIT if labels.any() else _NO_POSITIVES_LOGIT,
        )
    features = features.entries(
        _significant_term_mask(features, labels)[features.terms]
    ).with_dense(np.ones(len(labels)))
    is_term = (
        np.arange(features.term_count + features.dense.shape[1]) < features.term_count
    )
    lasso = _TERM_LASSO * is_term
    ridge = np.where(is_term, _TERM_RIDGE, _DENSE_RIDGE)
    ridge[-1] = 0
    lower_bounds = np.where(is_term, 0, -np.inf)
    # A diagonal bound on the Hessian gives per-feature step sizes, so rare terms are scaled appropriately.
    curvature = (
        features.transposed_times(features.times(np.ones(len(is_term)))) / 4 + ridge
    )

    weights = lookahead = np.zeros(len(is_term))
    for step in range(_MAX_ITERATIONS):
        gradient = (
            features.transposed_times(_sigmoid(features.times(lookahead)) - labels)
            + lasso
            + ridge * lookahead
        )
        new_weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return LogisticModel(weights[:-1], float(weights[-1]))


def _significant_term_mask(features: Features, labels: np.ndarray) -> np.ndarray:
    doc_counts = np.bincount(features.terms, minlength=features.term_count)
    positive_counts = np.bincount(
        features.terms, labels[features.owners], features.term_count
    )
    observed = np.array([positive_counts, doc_counts - positive_counts])
    expected = np.outer([labels.mean(), 1 - labels.mean()], np.maximum(doc_counts, 1))
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    return (positive_counts > expected[0]) & (g_statistic >= _MIN_G_STATISTIC)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
