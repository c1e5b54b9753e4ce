"""Gradient-boosted trees over binned features, for two classes.

Trees are complete binary trees of one depth, kept as flat arrays: scoring
walks all rows through all trees with a few numpy steps per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``feature`` and ``threshold`` per tree and inner node, ``leaf`` values per tree."""

    start: float                # log-odds before the first tree
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row of features."""
        trees, depth = np.arange(len(self.feature)), int(np.log2(self.leaf.shape[1]))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(depth):
            value = np.take_along_axis(rows, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        odds = self.start + self.leaf[trees, node - (1 << depth) + 1].sum(1)
        return 1 / (1 + np.exp(-odds))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
        rate: float = 0.1, penalty: float = 1.0, least_weight: float = 1.0) -> Forest:
    """Boost ``trees`` trees on features cut into quantile bins.

    Each level sums gradients per node, feature and bin and takes the cut with
    the largest gain.  Without rows, or with one class only, the trees are flat.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner, start = (1 << depth) - 1, float(np.log(share / (1 - share)))
    forest = Forest(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                    np.zeros((trees, 1 << depth)))
    if not len(rows):
        return forest
    n, width = rows.shape
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, j], rows[:, j]) for j in range(width)], 1)
    odds, every = np.full(n, start), np.arange(width) * bins
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, weight, node = chance - labels, chance * (1 - chance), np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * width * bins + every + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(x, width), nodes * width * bins)
                    .reshape(nodes, width, bins).cumsum(2) for x in (slope, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g**2 / (h + penalty) + (all_g - g)**2 / (all_h - h + penalty)
                    - all_g**2 / (all_h + penalty))
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(1)
            feature, cut = np.divmod(best, bins - 1)
            useful = gain[np.arange(nodes), feature, cut] > 1e-9
            here = slice(first, first + nodes)
            forest.feature[tree, here] = feature
            forest.threshold[tree, here] = np.where(useful, cuts[cut, feature], np.inf)
            own = forest.feature[tree, node]
            node = 2 * node + 1 + (rows[np.arange(n), own] > forest.threshold[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, 1 << depth) for x in (slope, weight))
        forest.leaf[tree] = -rate * g / (h + penalty)
        odds += forest.leaf[tree, leaf]
    return forest
