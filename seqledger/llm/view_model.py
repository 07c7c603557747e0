"""A calibrated logistic classifier for one feature view of a document, fitted on a bounded sample.

A view consists of a few numeric features and a set of hashed tokens. Only tokens significantly
associated with the label are used, so an uninformative view yields the base rate instead of noise.
Their number is not capped: fitting and scoring scale in time and memory with the tokens present in
the examples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NUM_TOKEN_BUCKETS = 2**20

_NUM_FOLDS = 3
_RIDGE_PENALTY = 0.1
_MAX_NEWTON_STEPS = 30
_STEP_TOLERANCE = 0.05


class FeatureView(NamedTuple):
    """A batch of examples: a ``numbers`` matrix and flattened ``tokens`` with their row indices."""

    numbers: np.ndarray
    tokens: np.ndarray
    token_rows: np.ndarray

    @classmethod
    def of(
        cls, numbers: Sequence[Sequence[float]], tokens: Sequence[bytes]
    ) -> FeatureView:
        """Build a view from one or more examples, each with its tokens packed as int32 values."""
        rows = np.arange(len(tokens), dtype=np.int32).repeat(
            [len(buffer) // 4 for buffer in tokens]
        )
        return cls(
            np.array(numbers, float), np.frombuffer(b"".join(tokens), np.int32), rows
        )

    def where(self, row_mask: np.ndarray) -> FeatureView:
        token_mask = row_mask[self.token_rows]
        new_rows = (row_mask.cumsum() - 1).astype(np.int32)
        return FeatureView(
            self.numbers[row_mask],
            self.tokens[token_mask],
            new_rows[self.token_rows[token_mask]],
        )


class ViewClassifier(NamedTuple):
    """A linear log-odds model over numeric features and indicators for the selected ``tokens``."""

    bias: float
    number_weights: np.ndarray
    tokens: np.ndarray
    token_weights: np.ndarray

    def log_odds(self, view: FeatureView) -> np.ndarray:
        weights = np.concatenate([[self.bias], self.number_weights, self.token_weights])
        return _DesignMatrix.of(view, self.tokens).times(weights)


class _DesignMatrix(NamedTuple):
    """A matrix with one row per example: intercept, numeric features and sparse token columns."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    n_tokens: int

    @classmethod
    def of(cls, view: FeatureView, tokens: np.ndarray) -> _DesignMatrix:
        token_to_column = np.full(NUM_TOKEN_BUCKETS, -1, np.int32)
        token_to_column[tokens] = np.arange(len(tokens))
        columns = token_to_column[view.tokens]
        dense = np.hstack([np.ones((len(view.numbers), 1)), view.numbers])
        coords = (
            indices[columns >= 0].astype(np.intp)
            for indices in (view.token_rows, columns)
        )
        return cls(dense, *coords, len(tokens))

    def times(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, token_weights = np.split(weights, [self.dense.shape[1]])
        token_scores = np.bincount(
            self.rows, token_weights[self.columns], len(self.dense)
        )
        return self.dense @ dense_weights + token_scores

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        token_sums = np.bincount(self.columns, row_weights[self.rows], self.n_tokens)
        return np.concatenate([row_weights @ self.dense, token_sums])


def fit_calibrated(
    view: FeatureView, labels: np.ndarray, trusted: np.ndarray
) -> ViewClassifier:
    """Fit on all examples, then calibrate by Platt scaling on the ``trusted`` ones.

    Calibration uses out-of-fold scores, so neither overfitting nor the pseudo-label distribution
    distorts the probabilities.
    """
    order = np.lexsort((labels, trusted))
    folds = np.empty(len(labels), int)
    oof_scores = np.zeros(len(labels))
    folds[order] = np.arange(len(labels)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        held_out = trusted & (folds == fold)
        model = _fit_classifier(view.where(~held_out), labels[~held_out])
        oof_scores[held_out] = model.log_odds(view.where(held_out))
    trusted_labels = labels[trusted]
    n_positive = trusted_labels.sum()
    n_negative = (~trusted_labels).sum()
    targets = np.where(
        trusted_labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    no_tokens = np.zeros(0, np.int32)
    score_view = FeatureView(oof_scores[trusted, None], no_tokens, no_tokens)
    shift, scale = _fit_logistic_regression(
        _DesignMatrix.of(score_view, no_tokens), targets
    )
    if scale <= 0:
        shift, scale = prior_log_odds(trusted_labels), 0.0
    bias, number_weights, tokens, token_weights = _fit_classifier(view, labels)
    return ViewClassifier(
        shift + scale * bias, scale * number_weights, tokens, scale * token_weights
    )


def prior_log_odds(labels: np.ndarray) -> float:
    return math.log((labels.sum() + 1) / ((~labels).sum() + 1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_classifier(view: FeatureView, labels: np.ndarray) -> ViewClassifier:
    tokens = _select_informative_tokens(view, labels)
    mean = view.numbers.mean(axis=0)
    std = view.numbers.std(axis=0) + 0.01
    design = _DesignMatrix.of(
        view._replace(numbers=(view.numbers - mean) / std), tokens
    )
    weights = _fit_logistic_regression(design, labels.astype(float))
    (bias,), standardized_weights, token_weights = np.split(weights, [1, 1 + len(mean)])
    number_weights = standardized_weights / std
    return ViewClassifier(
        bias - mean @ number_weights, number_weights, tokens, token_weights
    )


def _select_informative_tokens(view: FeatureView, labels: np.ndarray) -> np.ndarray:
    """Select the tokens that pass a G-test, with the threshold corrected for multiple testing."""
    token_counts = np.bincount(view.tokens, minlength=NUM_TOKEN_BUCKETS)
    tokens = np.flatnonzero(token_counts >= 3)
    positive_counts = np.bincount(
        view.tokens[labels[view.token_rows]], minlength=NUM_TOKEN_BUCKETS
    )[tokens]
    counts_by_class = np.stack(
        [positive_counts, token_counts[tokens] - positive_counts]
    )
    class_totals = np.array([[labels.sum()], [(~labels).sum()]])
    observed = np.stack([counts_by_class, class_totals - counts_by_class])
    expected = observed.sum(axis=1, keepdims=True) * class_totals / len(labels)
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    return tokens[g_statistic > 2 * math.log(len(tokens) + 100)]


def _fit_logistic_regression(design: _DesignMatrix, targets: np.ndarray) -> np.ndarray:
    """Fit ridge-penalized weights by Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        scores = design.times(weights)
        return (
            np.sum(np.logaddexp(0, scores) - targets * scores)
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design.dense.shape[1] + design.n_tokens)
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(design.times(weights))
        gradient = design.column_sums(predicted - targets) + _RIDGE_PENALTY * weights
        step = _solve_newton_step(design, predicted * (1 - predicted), gradient)
        if gradient @ step < 0.01:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_newton_step(
    design: _DesignMatrix, variances: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, without materializing the Hessian."""
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient
    error = gradient @ gradient
    tolerance = _STEP_TOLERANCE**2 * error
    for _ in range(len(gradient)):
        if error <= tolerance:
            break
        hessian_product = (
            design.column_sums(variances * design.times(direction))
            + _RIDGE_PENALTY * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error, error = error, residual @ residual
        direction = residual + error / previous_error * direction
    return step
