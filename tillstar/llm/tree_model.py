"""A graphical model over a page's DOM tree, with exact marginals by sum-product message passing.

Each node is a *wrapper* around the main text, *content*, or *boilerplate*. An edge potential scores
the compatibility of a child's state with its parent's, given the child's features. Evidence from
text nodes is weighted by their share of the page, so a large number of comments cannot outweigh the
markup of their enclosing section. Messages pass up the tree and back down: paragraphs inform their
container's state, and the container helps classify its ambiguous paragraphs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillstar.llm.batches import sizes_to_offsets, offsets_to_row_indices
from tillstar.llm.dom import Node
from tillstar.llm.optimize import minimize
from tillstar.llm.page_features import extract_node_features

WRAPPER, CONTENT, BOILERPLATE = range(3)
REGULARIZATION_STRENGTH = 0.1

# Log potential for forbidden transitions: content cannot have a wrapper child, and boilerplate can
# only have boilerplate children. Rows are indexed by parent state.
_LOG_ZERO = -1e4
_TRANSITION_MASK = np.tril(np.full((3, 3), _LOG_ZERO), -1)
_SAME_STATE_BIAS = 12 * np.eye(3)
_WEIGHTS_PER_FEATURE = 12


class Forest:
    """The nodes of several pages in flat arrays, so message passing is vectorized per tree level.

    Nodes with the same features share a `pattern`, whose potentials are computed only once.
    """

    def __init__(self, pages: Sequence[list[Node]]):
        self.bounds = sizes_to_offsets([len(page) for page in pages])
        nodes = [node for page in pages for node in page]
        page_offsets = self.bounds[offsets_to_row_indices(self.bounds)]
        self.parents = np.array([node.parent for node in nodes], int) + page_offsets
        depths = np.array([node.depth for node in nodes], int)
        self.levels = np.split(np.argsort(depths), np.cumsum(np.bincount(depths))[:-1])
        page_features = [extract_node_features(page) for page in pages]
        pattern_ids: dict[tuple[str, ...], int] = {}
        node_features = (names for features, _ in page_features for names in features)
        self.pattern = np.array(
            [pattern_ids.setdefault(names, len(pattern_ids)) for names in node_features]
        )
        self.patterns = list(pattern_ids)
        self.shares = np.array(
            [share for _, shares in page_features for share in shares]
        )

    def marginals(self, potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each edge's joint parent-child state probabilities and the log partition function.

        `potentials` holds one 3x3 table of log potentials per node. A root's parent is treated as
        a wrapper.
        """
        incoming = np.zeros((len(potentials), 3))
        upward = np.zeros_like(incoming)
        for depth, level in reversed(list(enumerate(self.levels))):
            upward[level] = np.logaddexp.reduce(
                potentials[level] + incoming[level, None], axis=2
            )
            if depth:
                np.add.at(incoming, self.parents[level], upward[level])

        joint = np.exp(potentials + incoming[:, None] - upward[:, :, None])
        roots = self.levels[0]
        joint[roots, WRAPPER + 1 :] = 0
        for level in self.levels[1:]:
            joint[level] *= joint[self.parents[level]].sum(axis=1)[:, :, None]
        return joint, upward[roots, WRAPPER].sum()


@dataclass(frozen=True)
class TreeModel:
    """A tree-structured CRF with nine transition and three emission `weights` per feature."""

    vocabulary: dict[str, int]
    weights: np.ndarray

    @classmethod
    def fit(cls, pages: Sequence[list[Node]], states: Sequence[list[int]]) -> TreeModel:
        """Maximize the conditional likelihood of the labelled states, with L2 regularization."""
        forest = Forest(pages)
        feature_names = sorted({name for names in forest.patterns for name in names})
        vocabulary = {name: index for index, name in enumerate(feature_names)}
        design = _build_design_matrix(forest, vocabulary)
        node_states = np.array([state for page in states for state in page], int)
        parent_states = node_states[forest.parents]
        parent_states[forest.levels[0]] = WRAPPER
        observed = np.zeros((len(node_states), 3, 3))
        observed[np.arange(len(node_states)), parent_states, node_states] = 1

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            transitions, potentials = _compute_potentials(
                forest, design, params.reshape(-1, _WEIGHTS_PER_FEATURE)
            )
            joint, log_partition = forest.marginals(potentials)
            residuals = joint - observed
            emission_grad = _sum_by_group(
                forest.pattern, residuals.sum(axis=1) * forest.shares[:, None]
            )
            transition_grad = _sum_by_group(
                forest.pattern, residuals.reshape(-1, 9)
            ).reshape(-1, 3, 3)
            transition_grad -= np.exp(transitions) * transition_grad.sum(
                axis=2, keepdims=True
            )
            loss = log_partition - (observed * potentials).sum()
            gradient = (
                design.T @ np.hstack([transition_grad.reshape(-1, 9), emission_grad])
            ).ravel()
            return (
                loss + REGULARIZATION_STRENGTH / 2 * params @ params,
                gradient + REGULARIZATION_STRENGTH * params,
            )

        params = minimize(
            objective,
            len(feature_names) * _WEIGHTS_PER_FEATURE,
            steps=80,
            tolerance=1e-5,
        )
        return cls(vocabulary, params.reshape(-1, _WEIGHTS_PER_FEATURE))

    def content_probabilities(self, pages: Sequence[list[Node]]) -> list[np.ndarray]:
        """Return each node's marginal probability of being content, as one array per page."""
        forest = Forest(pages)
        _, potentials = _compute_potentials(
            forest, _build_design_matrix(forest, self.vocabulary), self.weights
        )
        joint, _ = forest.marginals(potentials)
        return np.split(joint[:, :, CONTENT].sum(axis=1), forest.bounds[1:-1])


def _build_design_matrix(forest: Forest, vocabulary: dict[str, int]) -> np.ndarray:
    """Build a multi-hot matrix with one row per pattern, ignoring out-of-vocabulary features."""
    design = np.zeros((len(forest.patterns), len(vocabulary)))
    for row, names in zip(design, forest.patterns, strict=True):
        row[[vocabulary[name] for name in names if name in vocabulary]] = 1
    return design


def _sum_by_group(groups: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column) for column in rows.T])


def _compute_potentials(
    forest: Forest, design: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition log potentials per pattern and the total log potentials per node.

    Transition potentials are normalized per parent state.
    """
    scores = design @ weights
    transitions = scores[:, :9].reshape(-1, 3, 3) + _TRANSITION_MASK
    transitions[~design.any(axis=1)] += _SAME_STATE_BIAS
    transitions -= np.logaddexp.reduce(transitions, axis=2, keepdims=True)
    emissions = scores[forest.pattern, 9:] * forest.shares[:, None]
    return transitions, transitions[forest.pattern] + emissions[:, None]
