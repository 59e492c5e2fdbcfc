"""A tree-structured conditional random field, with exact marginals by sum-product message passing.

A node's unary potential is the exponential of its summed feature weights, and a pairwise potential
matrix links parent and child states. Trees are processed in batches, one depth level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cuadre.llm.network import Adam

_TRAINING_STEPS = 600
_WEIGHT_DECAY = 1e-5


class Forest:
    """Trees stored as arrays: each node's parent index, and the nodes grouped by depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents, self.depths = parents, depths
        nodes_by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            nodes_by_depth, np.cumsum(np.bincount(depths))[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        sums = values.copy()
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``unary[feature, state]`` and ``pairwise[parent_state, child_state]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node state marginals and the expected count of each parent-child state pair.

        ``features`` has one row of feature indices per node.
        """
        log_inside = sum(self.unary[column] for column in features.T)
        potentials = np.exp(self.pairwise)
        upward_messages = np.ones_like(log_inside)
        for nodes in reversed(forest.levels):
            upward_messages[nodes] = _softmax(log_inside[nodes]) @ potentials.T
            np.add.at(log_inside, forest.parents[nodes], np.log(upward_messages[nodes]))

        beliefs = _softmax(log_inside)
        pair_counts = np.zeros_like(potentials)
        for nodes in forest.levels:
            downward_messages = beliefs[forest.parents[nodes]] / upward_messages[nodes]
            pair_counts += potentials * (downward_messages.T @ beliefs[nodes])
            beliefs[nodes] *= downward_messages @ potentials
        return beliefs, pair_counts


def fit_tree_model(
    batches: Sequence[tuple[Forest, np.ndarray, np.ndarray]],
    num_features: int,
    num_states: int,
) -> TreeModel:
    """Fit the model by maximum likelihood on batches of ``(forest, features, labels)``."""
    model = TreeModel(
        np.zeros((num_features, num_states)), np.zeros((num_states, num_states))
    )
    optimizer = Adam([model.unary, model.pairwise], rate=0.2)
    for step in range(_TRAINING_STEPS if batches else 0):
        forest, features, labels = batches[step % len(batches)]
        beliefs, pair_counts = model.marginals(forest, features)
        one_hot_labels = np.eye(num_states)[labels]
        children = np.flatnonzero(forest.depths)
        residuals = np.repeat(beliefs - one_hot_labels, features.shape[1], axis=0)
        unary_grad = np.column_stack(
            [np.bincount(features.ravel(), r, num_features) for r in residuals.T]
        )
        pairwise_grad = (
            pair_counts
            - one_hot_labels[forest.parents[children]].T @ one_hot_labels[children]
        )
        optimizer.rate = 0.2 * (1 - step / _TRAINING_STEPS)
        optimizer.step(
            [
                unary_grad / len(labels) + _WEIGHT_DECAY * model.unary,
                pairwise_grad / len(labels),
            ]
        )
    return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
