"""Gradient-boosted trees for a yes-or-no label, fitted to a bounded sample in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees as flat node arrays: a row of each array is one tree of fixed depth, its nodes level by level."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_split(bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray, directions: list[int], low: float, high: float):
    """Feature, bin and the two children's values of the best allowed split; None if none gains."""
    best, found = 1e-6, None
    whole = gradient.sum() ** 2 / (weight.sum() + 1)
    for feature, direction in enumerate(directions):
        g = np.cumsum(np.bincount(bins[:, feature], gradient, 64))[:-1]
        h = np.cumsum(np.bincount(bins[:, feature], weight, 64))[:-1]
        rest_g, rest_h = gradient.sum() - g, weight.sum() - h
        left, right = np.clip(g / (h + 1), low, high), np.clip(rest_g / (rest_h + 1), low, high)
        gain = 2 * g * left - (h + 1) * left**2 + 2 * rest_g * right - (rest_h + 1) * right**2 - whole
        gain[(h < 1) | (rest_h < 1) | (direction * (right - left) < 0)] = 0
        at = int(gain.argmax())
        if gain[at] > best:
            best, found = gain[at], (feature, at, left[at], right[at])
    return found


def fit_trees(rows: np.ndarray, labels: np.ndarray, directions: list[int], n_trees: int = 60, depth: int = 3, rate: float = 0.2) -> Trees:
    """Fit to rows of features; a direction of 1 or -1 lets the score only rise or fall with that feature.

    A split on such a feature also bounds the values below it by the middle of its
    two children, so that the whole tree keeps the direction. Labels of one kind
    only, or none, give a constant score.
    """
    inner = 2**depth - 1
    share = (labels.sum() + 1e-3) / (len(labels) + 1e-3)
    start = float(np.log(share / max(1 - share, 1e-3)))
    trees = Trees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1)), start)
    if len(np.unique(labels)) < 2:
        return trees
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, 64)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)], axis=1)
    total = np.full(len(rows), start)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        limits, values = {0: (-np.inf, np.inf)}, {0: 0.0}
        for at in range(inner):
            here = np.flatnonzero(node == at)
            low, high = limits[at]
            split = _best_split(bins[here], gradient[here], weight[here], directions, low, high) if len(here) else None
            feature, cut, left, right = split or (0, None, values[at], values[at])
            middle = (left + right) / 2
            direction = directions[feature] if split else 0
            limits[2 * at + 1] = (low, middle) if direction > 0 else (middle, high) if direction < 0 else (low, high)
            limits[2 * at + 2] = (middle, high) if direction > 0 else (low, middle) if direction < 0 else (low, high)
            values[2 * at + 1], values[2 * at + 2] = left, right
            goes_right = np.zeros(len(here), bool)
            if split:
                trees.feature[tree, at], trees.threshold[tree, at] = feature, edges[feature][min(cut, len(edges[feature]) - 1)]
                goes_right = bins[here, feature] > cut
            node[here] = 2 * at + 1 + goes_right
        trees.value[tree] = rate * np.array([values[inner + leaf] for leaf in range(inner + 1)])
        total += trees.value[tree][node - inner]
    return trees
