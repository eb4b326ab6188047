"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

A row's linear predictor is the weighted sum of its features. The model is
P(grade <= k) = logistic(threshold[k] - linear predictor), so all grades share one set of weights.
"""

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, features: SparseMatrix) -> np.ndarray:
        """Return each row's cumulative probabilities P(grade <= k), with a leading 0."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return (1 + np.tanh((bounds - features.times(self.weights)[:, None]) / 2)) / 2

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        return np.diff(self.at_most(features))


def fit_ordinal(
    features: SparseMatrix,
    grades: np.ndarray,
    sample_weight: np.ndarray,
    n_grades: int,
    penalty: float,
    l2_penalty: float = 0.0,
) -> OrdinalModel:
    """Fit zero-based `grades` by maximum likelihood, weighting rows by `sample_weight`.

    Weights are constrained to be non-negative, and the L1 `penalty` drives most of them to zero.
    The L2 term, `l2_penalty * weight**2 / 2`, spreads weight across correlated features.
    Thresholds are parameterized as the first threshold plus successive gaps to keep them ordered.
    The problem is convex and is solved by projected Adam with a decaying learning rate.
    """
    n_weights = features.shape[1]
    lower_bounds = np.concatenate(
        [np.zeros(n_weights), [-np.inf], np.full(n_grades - 2, _MIN_THRESHOLD_GAP)]
    )
    params = np.concatenate([np.zeros(n_weights), np.ones(n_grades - 1)])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)

    def build_model(params: np.ndarray) -> OrdinalModel:
        return OrdinalModel(params[:n_weights], np.cumsum(params[n_weights:]))

    for step in range(1, _TRAINING_STEPS + 1):
        weight_grad, threshold_grad = loss_gradient(
            build_model(params), features, grades, sample_weight
        )
        weight_grad = weight_grad + penalty + l2_penalty * params[:n_weights]
        gradient = np.concatenate([weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])
        first_moment += (gradient - first_moment) / min(step, 10)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        step_size = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        params = np.maximum(
            params - step_size * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return build_model(params)


def loss_gradient(
    model: OrdinalModel,
    features: SparseMatrix,
    grades: np.ndarray,
    sample_weight: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the weights and thresholds."""
    cdf = model.at_most(features)
    rows = np.arange(len(grades))
    cdf_lower = cdf[rows, grades]
    cdf_upper = cdf[rows, grades + 1]
    # With u and b the signed distances to the upper and lower thresholds, the grade's probability is
    # logistic(u) * logistic(-b) * (1 - exp(b - u)). This form avoids dividing by a tiny probability.
    gaps = np.diff(np.concatenate([[-np.inf], model.thresholds, [np.inf]]))
    gap_term = (1 / np.expm1(gaps))[grades]
    n_bounds = cdf.shape[1]
    bound_grad = np.bincount(grades, sample_weight * (cdf_lower + gap_term), n_bounds)
    bound_grad -= np.bincount(
        grades + 1, sample_weight * (1 - cdf_upper + gap_term), n_bounds
    )
    return (
        features.transposed_times(sample_weight * (1 - cdf_upper - cdf_lower)),
        bound_grad[1:-1],
    )
