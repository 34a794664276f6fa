"""Gradient-boosted trees for a yes-or-no label, on binned features."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of a fixed depth; ``score`` gives the probability of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, least: float = 1.0):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
        self.depth, self.trees = depth, []
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.bias = float(np.log(share / (1 - share)))
        binned, logits = self.binned(x), np.full(len(y), self.bias)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-logits))
            slope, curve = y - p, p * (1 - p)
            node, splits = np.zeros(len(y), np.int64), []
            for level in range(depth):
                splits.append(self.best_splits(binned, node, slope, curve, 1 << level, least))
                feature, edge = splits[-1]
                node = 2 * node + (binned[np.arange(len(y)), feature[node]] > edge[node])
            leaves = 1 << depth
            value = rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + least)
            self.trees.append((splits, value))
            logits += value[node]

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, x.T)])

    @staticmethod
    def best_splits(binned, node, slope, curve, nodes, least):
        """For each node, the feature and bin whose split gains most."""
        gain = np.full((binned.shape[1], nodes, BINS), -np.inf)
        for f, column in enumerate(binned.T):
            g, h = (np.bincount(node * BINS + column, w, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for w in (slope, curve))
            total_g, total_h = g[:, -1:], h[:, -1:]
            gain[f] = g ** 2 / (h + least) + (total_g - g) ** 2 / (total_h - h + least)
        best = gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(axis=1)
        return best // BINS, best % BINS

    def score(self, x: np.ndarray) -> np.ndarray:
        binned, logits = self.binned(x), np.full(len(x), self.bias)
        for splits, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for feature, edge in splits:
                node = 2 * node + (binned[np.arange(len(x)), feature[node]] > edge[node])
            logits += value[node]
        return 1 / (1 + np.exp(-logits))
