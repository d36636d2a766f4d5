"""A conditional random field (CRF) over the DOM tree, with exact inference by the sum-product algorithm."""

from dataclasses import dataclass

import numpy as np

from tieout.llm.fitting import (
    Weights,
    sum_by_feature,
    maximize,
    compute_node_scores,
    softmax,
)
from tieout.llm.pages.features import FEATURE_COUNT, Forest

# A FRAME node wraps both the article and the surrounding boilerplate. Without this state, boilerplate nodes would
# have to allow content children, and the paragraphs of a long reader comment could be misclassified as content.
FRAME, CONTENT, BOILERPLATE = STATES = range(3)


@dataclass(frozen=True)
class TreeModel:
    """Tree CRF with log potentials indexed by (feature, state) for nodes and (parent state, child state) for edges."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls, forest: Forest, features: np.ndarray, states: np.ndarray, steps: int = 80
    ) -> "TreeModel":
        """Maximise the conditional likelihood of the nodes' true states."""
        one_hot = np.eye(len(STATES))[:, states]
        children = np.concatenate(forest.levels[1:])
        observed_edges = one_hot[:, forest.parents[children]] @ one_hot[:, children].T

        def compute_gradient(weights: Weights) -> Weights:
            marginals, expected_edges = sum_product(
                forest, compute_node_scores(weights[0], features), weights[1]
            )
            return [
                sum_by_feature(features, one_hot - marginals, FEATURE_COUNT),
                observed_edges - expected_edges,
            ]

        shapes = [(FEATURE_COUNT, len(STATES)), observed_edges.shape]
        return cls(*maximize(compute_gradient, shapes, steps, rate=0.5, decay=0.3))

    def content_marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each node is content, given the whole page."""
        return sum_product(
            forest, compute_node_scores(self.node_weights, features), self.edge_weights
        )[0][CONTENT]


def sum_product(
    forest: Forest, scores: np.ndarray, edge_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's state marginals and the expected edge count for each pair of states.

    Messages pass from the leaves to the roots and back, one level at a time, vectorised across all trees.
    """
    potentials = np.exp(edge_weights.astype(float))
    subtree_scores = scores.astype(float)
    upward = np.ones_like(subtree_scores)
    for level in forest.levels[:0:-1]:
        subtree_scores[:, level] = beliefs = softmax(subtree_scores[:, level])
        upward[:, level] = messages = potentials @ beliefs
        for state_scores, log_messages in zip(subtree_scores, np.log(messages)):
            np.add.at(state_scores, forest.parents[level], log_messages)

    marginals = np.empty_like(subtree_scores)
    expected_edges = np.zeros_like(potentials)
    marginals[:, forest.levels[0]] = softmax(subtree_scores[:, forest.levels[0]])
    for level in forest.levels[1:]:
        downward = marginals[:, forest.parents[level]] / upward[:, level]
        beliefs = subtree_scores[:, level]
        marginals[:, level] = potentials.T @ downward * beliefs
        expected_edges += downward @ beliefs.T * potentials
    return marginals, expected_edges
