"""Gradient-boosted trees for two classes, on small training sets held in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees of equal depth: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            while at.size and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            out += leaf[at - inner]
        return out


def boost(x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3, bins: int = 32) -> Trees:
    """Fit labels 0 and 1 by the logistic loss; splits are searched over quantiles of each feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], axis=1)
    count, width = x.shape
    inner = (1 << depth) - 1
    start = float(np.log((y.sum() + 1) / (count - y.sum() + 1)))
    guess = np.full(count, start)
    features, thresholds, leaves = [], [], []
    columns = np.arange(width) * bins
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-guess))
        slope, bend = y - chance, chance * (1 - chance)
        feature, threshold, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            place = ((at - first)[:, None] * width * bins + columns + binned).ravel()
            g, h = (np.cumsum(np.bincount(place, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins), axis=2)
                    for v in (slope, bend))
            gain = g**2 / (h + 1) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + 1) - g[..., -1:] ** 2 / (h[..., -1:] + 1)
            for node in range(nodes):
                f, cut = np.unravel_index(gain[node].argmax(), (width, bins))
                if gain[node, f, cut] > 1e-6 and cut < len(edges[f]):
                    feature[first + node], threshold[first + node] = f, edges[f][cut]
            at = 2 * at + 1 + (x[np.arange(count), feature[at]] > threshold[at])
        leaf = rate * np.bincount(at - inner, slope, 1 << depth) / (np.bincount(at - inner, bend, 1 << depth) + 1)
        guess += leaf[at - inner]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)
