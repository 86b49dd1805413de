"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorized over batches of documents.

Nodes are tokens. Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same entity.
This creates cycles, so marginals are approximated with loopy belief propagation. Arrays have one row per label and
one column per node or edge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_SWEEPS = 6

_LEARNING_RATE = 0.3
_MOMENTUM, _SQUARE_MOMENTUM = 0.8, 0.98
_L2_PENALTY = 0.05
_EPSILON = np.float32(1e-20)


@dataclass(frozen=True)
class Graph:
    """CRF input graph. `features` has one row of per-node feature ids per template. `allowed` masks each node's labels.

    `edges` holds one two-row array of source and target nodes per edge type. Within a type, each node has at most
    one outgoing edge and one incoming edge.
    """

    features: np.ndarray
    allowed: np.ndarray
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class SkipChainCRF:
    """CRF log potentials: `node_weights` indexed by (label, feature), `edge_weights` by (edge type, label, label)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, graph: Graph, num_sweeps: int = NUM_SWEEPS) -> np.ndarray:
        """Return the marginal probability of each label at each node. Messages propagate one edge per sweep."""
        return self._propagate(graph, num_sweeps)[0]

    def _propagate(
        self, graph: Graph, num_sweeps: int
    ) -> tuple[np.ndarray, list[list[np.ndarray]]]:
        """Run belief propagation and return the node beliefs and each edge's final messages to its endpoints."""
        scores = np.where(graph.allowed, np.float32(0), np.float32(-np.inf))
        for feature_ids in graph.features:
            scores += self.node_weights.take(feature_ids, axis=1)
        node_potentials = np.exp(scores - scores.max(axis=0))
        edge_potentials = np.exp(self.edge_weights)

        beliefs = _normalize_probabilities(node_potentials)
        messages = [
            [np.ones((len(node_potentials), endpoints.shape[1]), np.float32)] * 2
            for endpoints in graph.edges
        ]
        for _ in range(num_sweeps):
            new_beliefs = node_potentials.copy()
            for endpoints, potential, edge_messages in zip(
                graph.edges, edge_potentials, messages
            ):
                src_beliefs, dst_beliefs = _compute_cavity_beliefs(
                    beliefs, endpoints, edge_messages
                )
                edge_messages[:] = _normalize_probabilities(
                    potential @ dst_beliefs
                ), _normalize_probabilities(potential.T @ src_beliefs)
                for nodes, message in zip(endpoints, edge_messages):
                    for row, factors in zip(new_beliefs, message):
                        row[nodes] *= factors
            beliefs = _normalize_probabilities(new_beliefs)
        return beliefs, messages


def fit_crf(
    graph: Graph, labels: np.ndarray, feature_count: int, num_steps: int = 80
) -> SkipChainCRF:
    """Fit a CRF to `labels` by L2-regularized maximum likelihood, using Adam and loopy belief propagation."""
    label_count = len(graph.allowed)
    one_hot = (labels == np.arange(label_count)[:, None]).astype(np.float32)
    crf = SkipChainCRF(
        np.zeros((label_count, feature_count), np.float32),
        np.zeros((len(graph.edges), label_count, label_count), np.float32),
    )
    parameters = crf.node_weights, crf.edge_weights
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in parameters
    ]
    for step in range(1, num_steps + 1):
        learning_rate = _LEARNING_RATE * min(
            1.0, 3 * (num_steps + 1 - step) / num_steps
        )
        learning_rate *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, _compute_gradients(crf, graph, one_hot), moments
        ):
            gradient += _L2_PENALTY * weights
            exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SQUARE_MOMENTUM) * (gradient**2 - exp_avg_sq)
            weights -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-3)
    return crf


def _compute_gradients(
    crf: SkipChainCRF, graph: Graph, one_hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node and edge gradients: expected minus observed counts of each feature and label pair."""
    beliefs, messages = crf._propagate(graph, NUM_SWEEPS)
    feature_ids = graph.features.ravel()
    feature_count = crf.node_weights.shape[1]
    node_grads = [
        np.bincount(feature_ids, np.tile(row, len(graph.features)), feature_count)
        for row in beliefs - one_hot
    ]

    edge_grads = []
    for endpoints, potential, edge_messages in zip(
        graph.edges, np.exp(crf.edge_weights), messages
    ):
        src_beliefs, dst_beliefs = _compute_cavity_beliefs(
            beliefs, endpoints, edge_messages
        )
        normalizers = (src_beliefs * (potential @ dst_beliefs)).sum(axis=0) + _EPSILON
        edge_grads.append(
            potential * ((src_beliefs / normalizers) @ dst_beliefs.T)
            - one_hot[:, endpoints[0]] @ one_hot[:, endpoints[1]].T
        )
    return np.array(node_grads, np.float32), np.array(edge_grads, np.float32)


def _compute_cavity_beliefs(
    beliefs: np.ndarray, endpoints: np.ndarray, edge_messages: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the beliefs at both endpoints of each edge, excluding that edge's own messages."""
    return [
        beliefs.take(nodes, axis=1) / (message + _EPSILON)
        for nodes, message in zip(endpoints, edge_messages)
    ]


def _normalize_probabilities(probs: np.ndarray) -> np.ndarray:
    return probs / (probs.sum(axis=0) + _EPSILON)
