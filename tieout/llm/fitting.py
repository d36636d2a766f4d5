"""Shared helpers for conditional random fields: categorical features and maximum likelihood by gradient ascent.

Arrays over states and nodes have shape (states, nodes), so sums over states operate on whole rows.
"""

from collections.abc import Callable, Sequence

import numpy as np

type Weights = list[np.ndarray]


def compute_node_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum the feature weights for each state and node. Each row of ``features`` is one feature template."""
    scores = np.zeros((features.shape[1], weights.shape[1]), np.float32)
    for template in features:
        scores += weights.take(template, axis=0)
    return np.ascontiguousarray(scores.T)


def sum_by_feature(
    features: np.ndarray, values: np.ndarray, feature_count: int
) -> np.ndarray:
    """For each feature and state, sum the state's values over the nodes that have the feature."""
    columns = [
        sum(np.bincount(template, row, feature_count) for template in features)
        for row in values.astype(float)
    ]
    return np.stack(columns, axis=1)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to state probabilities. They are never exactly 0, so messages can be safely divided out."""
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -60))
    return exp_scores / exp_scores.sum(axis=0)


def maximize(
    gradient_fn: Callable[[Weights], Weights],
    shapes: Sequence[tuple],
    num_steps: int,
    rate: float,
    decay: float,
) -> Weights:
    """Maximize an L2-regularized log-likelihood with Adam, from zero weights, decaying the learning ``rate`` linearly.

    Gradients below about one observation are damped; otherwise rare features would update as fast as frequent ones.
    """
    weights, first_moments, second_moments = (
        [np.zeros(shape, np.float32) for shape in shapes] for _ in range(3)
    )
    for step in range(num_steps):
        for weight, first_moment, second_moment, grad in zip(
            weights, first_moments, second_moments, gradient_fn(weights)
        ):
            regularized_grad = grad - decay * weight
            first_moment += 0.3 * (regularized_grad - first_moment)
            second_moment += 0.1 * (regularized_grad**2 - second_moment)
            weight += (
                rate
                * (1 - step / num_steps)
                * first_moment
                / (np.sqrt(second_moment) + 1)
            )
    return weights
