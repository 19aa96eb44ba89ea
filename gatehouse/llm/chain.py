"""Logistic regression classifier chain over sparse features, for a bounded training sample."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

_NUM_ITERATIONS = 150
_STEP_SIZE = 0.5
_MOMENTUM, _SPREAD_MEMORY = 0.8, 0.95
_LASSO, _RIDGE = 0.01, 0.003


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls,
        rows: ArrayLike,
        features: ArrayLike,
        values: ArrayLike,
        shape: tuple[int, int],
    ) -> SparseMatrix:
        rows = np.asarray(rows, int)
        features = np.asarray(features, int)
        return cls(rows, features, np.asarray(values, float), shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.features], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.features, self.values * vector[self.rows], self.shape[1]
        )


class LogisticModel(NamedTuple):
    """Logistic regression over the features and the probabilities from earlier chain models."""

    bias: float
    feature_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, matrix: SparseMatrix, earlier: np.ndarray) -> np.ndarray:
        log_odds = (
            self.bias
            + matrix.times(self.feature_weights)
            + earlier @ self.chain_weights
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def predict_chain(models: Sequence[LogisticModel], matrix: SparseMatrix) -> np.ndarray:
    """Return predicted probabilities, with one column per model in the chain."""
    probabilities = np.empty((matrix.shape[0], 0))
    for model in models:
        probabilities = np.column_stack(
            [probabilities, model.predict(matrix, probabilities)]
        )
    return probabilities


def fit_chain(
    matrix: SparseMatrix, labels: Sequence[np.ndarray], folds: np.ndarray
) -> list[LogisticModel]:
    """Fit one model per label, adding out-of-fold probabilities of earlier labels as features."""
    models, oof_probs = [], np.empty((len(folds), 0))
    for label in labels:
        models.append(_fit_link(matrix, oof_probs, label, np.ones(len(folds), bool)))
        if len(models) < len(labels):
            oof_probs = np.column_stack(
                [oof_probs, predict_out_of_fold(matrix, oof_probs, label, folds)]
            )
    return models


def predict_out_of_fold(
    matrix: SparseMatrix, earlier: np.ndarray, label: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model trained on the other folds."""
    predictions = np.zeros(len(folds))
    for fold in np.unique(folds):
        holdout = folds == fold
        predictions[holdout] = _fit_link(matrix, earlier, label, ~holdout).predict(
            matrix, earlier
        )[holdout]
    return predictions


def _fit_link(
    matrix: SparseMatrix, earlier: np.ndarray, label: np.ndarray, used: np.ndarray
) -> LogisticModel:
    """Minimize log loss on the ``used`` rows plus an elastic-net penalty, using projected Adam.

    Weights are constrained to be non-negative so padding a text with benign words cannot offset
    the features that flag it.
    """
    num_features = matrix.shape[1]
    params, first_moment, second_moment = np.zeros(
        (3, 1 + num_features + earlier.shape[1])
    )
    num_positive = np.sum(used & label)
    num_negative = np.sum(used & ~label)
    params[0] = (
        np.log(num_positive / num_negative)
        if num_positive and num_negative
        else -np.inf
    )
    model = LogisticModel(params[0], *np.split(params[1:], [num_features]))
    for step in range(_NUM_ITERATIONS if num_positive and num_negative else 0):
        errors = (model.predict(matrix, earlier) - label) * used
        gradient = np.concatenate(
            [[errors.sum()], matrix.transposed_times(errors), errors @ earlier]
        )
        gradient[1:] += _LASSO + _RIDGE * params[1:]
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SPREAD_MEMORY) * (gradient**2 - second_moment)
        params = params - _STEP_SIZE * (1 - step / _NUM_ITERATIONS) * first_moment / (
            np.sqrt(second_moment) + 1e-9
        )
        params[1:] = np.maximum(params[1:], 0)
        model = LogisticModel(params[0], *np.split(params[1:], [num_features]))
    return model
