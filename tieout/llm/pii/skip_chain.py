"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens. Skip edges connect distant occurrences of the same word in a document and share
one potential that penalises an entity mismatch between their endpoints. The graph has cycles, so marginals are
approximated with loopy belief propagation.

A PII token has one of two latent states: *direct*, inferred from local context, or *repeat*, inferred from another
mention. Local context scores a repeat as a non-PII word. As a result, one "Dr. Okafor" is not outweighed by a hundred
bare "Okafor" mentions, and frequency alone does not cause a word to be labelled as a name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tieout.llm.arrays import HashSet
from tieout.llm.fitting import (
    Weights,
    sum_by_feature,
    maximize,
    compute_node_scores,
    softmax,
)
from tieout.llm.pii.features import (
    FEATURE_SCALES,
    LABEL_COUNT,
    MAX_VOCABULARY_SIZE,
    Tokens,
)
from tieout.llm.pii.patterns import KINDS

# Use a fixed iteration count so that a document's result doesn't depend on the other documents in its batch.
SWEEPS = 4

_KIND_TO_LABEL = {kind: label for label, kind in enumerate(KINDS, 1)}
_REPEAT_LABELS = [
    _KIND_TO_LABEL["card"],
    _KIND_TO_LABEL["phone"],
    _KIND_TO_LABEL["name"],
]

# One state per label, followed by the repeat states. Emails map to the name entity, as the local part can spell a name.
_STATE_TO_LABEL = np.array([*range(LABEL_COUNT), *_REPEAT_LABELS])
_STATE_TO_TRANSITION_LABEL = np.eye(LABEL_COUNT)[
    [*range(LABEL_COUNT), *[0] * len(_REPEAT_LABELS)]
]
_STATE_TO_ENTITY = np.where(
    _STATE_TO_LABEL == _KIND_TO_LABEL["email"], _KIND_TO_LABEL["name"], _STATE_TO_LABEL
)
_ENTITY_MISMATCH = _STATE_TO_ENTITY[:, None] != _STATE_TO_ENTITY

# Prior log odds of PII. Negative so that contexts not seen in training default to non-PII.
_PRIOR = -10.0
_MASKED_SCORE = -50.0
_MIN_WORD_COUNT = 5


@dataclass(frozen=True)
class SkipChain:
    """The vocabulary and weights of a trained skip-chain CRF.

    The weights are log potentials for feature-kind pairs, label transitions, entity mismatches on skip edges, and
    first mentions in a repeat state.
    """

    vocabulary: HashSet
    weights: Weights

    @classmethod
    def fit(cls, tokens: Tokens, labels: np.ndarray, steps: int = 100) -> "SkipChain":
        """Fit by maximum likelihood. The gradient is the label-clamped minus the unclamped expected feature counts."""
        vocabulary = _get_common_words(tokens)
        graph = _FactorGraph(tokens, vocabulary)
        label_evidence = np.where(
            _STATE_TO_LABEL[:, None] == labels, 0, _MASKED_SCORE
        ).astype(np.float32)

        def compute_gradient(weights: Weights) -> Weights:
            clamped = graph.infer(weights, label_evidence)
            unclamped = graph.infer(weights)
            node_grad, chain_grad, skip_grad = (
                a - b for a, b in zip(clamped, unclamped)
            )
            return [
                sum_by_feature(
                    graph.features, node_grad[1:LABEL_COUNT], len(FEATURE_SCALES)
                )
                * FEATURE_SCALES,
                _STATE_TO_TRANSITION_LABEL.T @ chain_grad @ _STATE_TO_TRANSITION_LABEL,
                skip_grad[_ENTITY_MISMATCH].sum(),
                node_grad[LABEL_COUNT:, graph.first_mentions].sum(),
            ]

        shapes = [(len(FEATURE_SCALES), len(KINDS)), (LABEL_COUNT, LABEL_COUNT), (), ()]
        return cls(
            vocabulary, maximize(compute_gradient, shapes, steps, rate=0.6, decay=0.03)
        )

    def decode(self, tokens: Tokens) -> np.ndarray:
        """Return the most probable label for each token."""
        marginals, _, _ = _FactorGraph(tokens, self.vocabulary).infer(self.weights)
        return (np.eye(LABEL_COUNT)[:, _STATE_TO_LABEL] @ marginals).argmax(axis=0)


class _FactorGraph:
    def __init__(self, tokens: Tokens, vocabulary: HashSet) -> None:
        self.features = tokens.features(vocabulary)
        self._chain = tokens.chain_edges()
        self._skips = tokens.skip_edges(vocabulary)
        self.first_mentions = np.unique(self._skips[0])

    def infer(
        self, weights: Weights, evidence: np.ndarray | float = 0.0
    ) -> list[np.ndarray]:
        """Return per-token state marginals and the expected state-pair counts for chain edges and skip edges."""
        feature_weights, transition_weights, mismatch_weight, first_mention_weight = (
            weights
        )
        scores = np.zeros((len(_STATE_TO_LABEL), self.features.shape[1]), np.float32)
        scores[1:LABEL_COUNT] = _PRIOR + compute_node_scores(
            feature_weights * FEATURE_SCALES, self.features
        )
        scores[LABEL_COUNT:] = _MASKED_SCORE
        (
            scores[LABEL_COUNT:, self._skips[1]],
            scores[LABEL_COUNT:, self.first_mentions],
        ) = (0, first_mention_weight)
        edge_weights = [
            _STATE_TO_TRANSITION_LABEL
            @ transition_weights
            @ _STATE_TO_TRANSITION_LABEL.T,
            mismatch_weight * _ENTITY_MISMATCH,
        ]
        return propagate_beliefs(
            scores + evidence, [self._chain, self._skips], edge_weights
        )


def propagate_beliefs(
    scores: np.ndarray,
    edge_sets: Sequence[np.ndarray],
    edge_weights: Sequence[np.ndarray],
    sweeps: int = SWEEPS,
) -> list[np.ndarray]:
    """Run sum-product belief propagation. Return node marginals, then expected state-pair counts per edge set.

    Edges in a set share weights, and all their messages in one direction are updated simultaneously.
    """
    beliefs = scores.copy()
    potentials = [np.exp(weights).astype(scores.dtype) for weights in edge_weights]
    messages = [
        np.zeros((2, len(scores), edges.shape[1]), scores.dtype) for edges in edge_sets
    ]

    def compute_cavity_beliefs(
        nodes: np.ndarray, edge_messages: np.ndarray
    ) -> np.ndarray:
        return softmax(beliefs.take(nodes, axis=1) - edge_messages)

    for _ in range(sweeps):
        for endpoints, potential, incoming in zip(edge_sets, potentials, messages):
            for sender, receiver, matrix in (1, 0, potential), (0, 1, potential.T):
                message = np.log(
                    matrix @ compute_cavity_beliefs(endpoints[sender], incoming[sender])
                )
                for belief, delta in zip(beliefs, message - incoming[receiver]):
                    np.add.at(belief, endpoints[receiver], delta)
                incoming[receiver] = message

    expected_counts = []
    for endpoints, potential, incoming in zip(edge_sets, potentials, messages):
        left, right = map(compute_cavity_beliefs, endpoints, incoming)
        expected_counts.append(
            left / (left * (potential @ right)).sum(axis=0) @ right.T * potential
        )
    return [softmax(beliefs), *expected_counts]


def _get_common_words(tokens: Tokens) -> HashSet:
    """Return the words and cues with the highest document frequency.

    Rare words, such as names in the training data, are excluded to avoid overfitting.
    """
    word_text_pairs = np.stack(
        [
            np.concatenate([tokens.words, *tokens.cues]),
            np.tile(tokens.text, 3).astype(np.uint64),
        ]
    )
    words, doc_freqs = np.unique(
        np.unique(word_text_pairs, axis=1)[0], return_counts=True
    )
    top_indices = np.argsort(-doc_freqs, kind="stable")[:MAX_VOCABULARY_SIZE]
    return HashSet(words[top_indices[doc_freqs[top_indices] >= _MIN_WORD_COUNT]])
