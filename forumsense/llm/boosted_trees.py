"""Gradient-boosted decision trees on binned features, kept as flat arrays.

Features are cut into at most 64 bins. Each tree grows level by level: one
histogram of gradients per node and feature shows the best split. A finished
model is four arrays of one row per tree, so that all rows walk down a tree
together, one level per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """Node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``.

    ``feature[t, i]`` is compared with ``limit[t, i]``; a value above it goes
    right. ``value[t, leaf]`` is added to the log-odds ``base``. ``fitted_rows``
    tells how many rows the trees were learnt from.
    """

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    fitted_rows: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        depth = int(np.log2(self.value.shape[1]))
        odds = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            odds += value[node - (2**depth - 1)]
        return 1 / (1 + np.exp(-odds))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
        penalty: float = 5.0) -> BoostedTrees:
    """Fit the log-loss of 0/1 ``labels``; ``penalty`` holds back leaves with few rows."""
    features, nodes = rows.shape[1], 2**depth - 1
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, nodes), np.int64),
                         np.full((trees, nodes), np.inf), np.zeros((trees, nodes + 1)), len(rows))
    if not len(rows):
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], axis=1)
    cell = binned + np.arange(features) * BINS
    odds = np.full(len(rows), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            where = ((node - first)[:, None] * (features * BINS) + cell).ravel()
            g, h = (np.bincount(where, np.repeat(v, features), width * features * BINS)
                    .reshape(width, features, BINS) for v in (gradient, weight))
            gl, hl = g.cumsum(axis=2), h.cumsum(axis=2)
            gt, ht = gl[:, :, -1:], hl[:, :, -1:]
            gain = gl**2 / (hl + penalty) + (gt - gl)**2 / (ht - hl + penalty) - gt**2 / (ht + penalty)
            for k, best in enumerate(gain.reshape(width, -1).argmax(axis=1)):
                f, at = divmod(int(best), BINS)
                if at < len(cuts[f]) and gain[k, f, at] > 1e-9:
                    model.feature[t, first + k], model.limit[t, first + k] = f, cuts[f][at]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[t, node]]
                                   > model.limit[t, node])
        leaf = node - nodes
        g, h = (np.bincount(leaf, v, nodes + 1) for v in (gradient, weight))
        model.value[t] = rate * g / (h + penalty)
        odds += model.value[t, leaf]
    return model
