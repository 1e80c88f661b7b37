"""Gradient-boosted trees over binned features, in flat arrays that numpy walks for many rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of one depth. Node ``i`` of a tree goes on to ``2 * i + 1``, or one further above its threshold."""
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        total, at = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2,
        penalty: float = 5.0) -> BoostedTrees:
    """Fit trees to labels 0 and 1 by logistic loss. Without rows, or with one label only, the score is a smoothed prior."""
    n, width = rows.shape
    prior = (labels.sum() + 1) / (n + 2)
    inner = (1 << depth) - 1
    out = BoostedTrees(float(np.log(prior / (1 - prior))), np.zeros((trees, inner), np.int64),
                       np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if n == 0 or labels.min() == labels.max():
        return out
    edges = np.sort(np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower"), axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    margin = np.full(n, out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess, node = labels - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                    for x in (grad, hess))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            useful = gain[np.arange(nodes), feature, cut] > 1e-9
            out.feature[t, first: first + nodes] = feature
            out.threshold[t, first: first + nodes] = np.where(useful, edges[np.minimum(cut, bins - 2), feature], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.leaf[t] = rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + penalty)
        margin += out.leaf[t, leaf]
    return out
