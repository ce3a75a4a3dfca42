"""A conditional random field on a forest, with exact inference by sum-product message passing.

A node's log potential is linear in its features, and an edge potential couples its state to its
parent's. Message passing is vectorised across all trees, one depth level at a time.
"""

from dataclasses import dataclass

import numpy as np

from matchframe.llm.dom import DomForest

ITERATIONS = 120
LEARNING_RATE = 0.15
L2_PENALTY = 0.05


@dataclass(frozen=True)
class TreeCrfModel:
    """Log potentials indexed by (feature, state) and by (parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(
        self, forest: DomForest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and the expected counts of parent-child state pairs."""
        edge_potentials = np.exp(self.edge_weights)
        # States are on the first axis, so summing over them adds long contiguous rows.
        log_beliefs = np.ascontiguousarray((features @ self.node_weights).T)
        upward_pass = []
        for level in reversed(forest.levels):
            belief = _softmax(log_beliefs[:, level])
            message = edge_potentials @ belief
            for state, log_message in enumerate(np.log(message)):
                np.add.at(log_beliefs[state], forest.parents[level], log_message)
            upward_pass.append((belief, message))

        marginals = np.empty_like(log_beliefs)
        pair_counts = np.zeros_like(edge_potentials)
        marginals[:, forest.roots] = _softmax(log_beliefs[:, forest.roots])
        for level, (belief, message) in zip(
            forest.levels, reversed(upward_pass), strict=True
        ):
            parent_belief = marginals[:, forest.parents[level]] / message
            marginals[:, level] = belief * (edge_potentials.T @ parent_belief)
            pair_counts += edge_potentials * (parent_belief @ belief.T)
        return marginals.T, pair_counts


def fit_tree_crf(
    forest: DomForest, features: np.ndarray, states: np.ndarray, n_states: int
) -> TreeCrfModel:
    """Maximise the L2-regularised log likelihood of the nodes' ``states`` with full-batch Adam."""
    one_hot = np.eye(n_states)[states]
    children = np.flatnonzero(forest.depths)
    observed_pairs = one_hot[forest.parents[children]].T @ one_hot[children]
    weights = np.zeros((features.shape[1] + n_states, n_states))
    model = TreeCrfModel(weights[:-n_states], weights[-n_states:])
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, ITERATIONS + 1):
        marginals, expected_pairs = model.marginals(forest, features)
        grad = (
            np.vstack(
                [features.T @ (one_hot - marginals), observed_pairs - expected_pairs]
            )
            - L2_PENALTY * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        bias_correction = 1 - 0.9**step
        learning_rate = LEARNING_RATE * min(1, 3 * (1 - step / ITERATIONS))
        weights += (
            learning_rate
            * first_moment
            / bias_correction
            / (np.sqrt(second_moment / bias_correction) + 1e-8)
        )
    return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
