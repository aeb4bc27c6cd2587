"""Gradient-boosted trees for a two-class problem on a bounded training table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, stored level by level."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    leaf: np.ndarray  # (trees, leaves), added to the log odds
    prior: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, inner, rows = np.full(len(x), self.prior), self.feature.shape[1], np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out


def fit_trees(x: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3,
              smoothing: float = 1.0) -> BoostedTrees:
    """Fit log loss by Newton steps; splits lie between quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
    prior = float(np.log((label.mean() + 1e-6) / (1 - label.mean() + 1e-6)))
    odds, inner = np.full(len(x), prior), 2**depth - 1
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = label - chance, chance * (1 - chance)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best, at = np.full(width, 1e-9), np.full((width, 2), -1)
            for f, bins in enumerate(binned):
                cell = (node - first) * BINS + bins
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + smoothing) + rest_g**2 / (rest_h + smoothing) - g[:, -1:]**2 / (h[:, -1:] + smoothing)
                gain = gain[:, :len(cuts[f])]
                if gain.shape[1]:
                    cut = gain.argmax(axis=1)
                    better = gain[np.arange(width), cut] > best
                    best[better], at[better] = gain[np.arange(width), cut][better], np.stack([np.full(width, f), cut], 1)[better]
            for i, (f, cut) in enumerate(at):
                if f >= 0:
                    feature[first + i], threshold[first + i] = f, cuts[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        leaf = rate * g / (h + smoothing)
        odds += leaf[node - inner]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(leaves), prior)
