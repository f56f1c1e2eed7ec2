"""A small random forest for a bounded training sample; its trees are plain arrays that any worker applies."""

from __future__ import annotations

import numpy as np


class Forest:
    """Binary trees over numeric features, each grown on a bootstrap sample with random features at each split."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 7, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            rows = rng.integers(0, len(y), len(y))
            nodes: list[tuple[int, float, int, float]] = []  # feature (-1: leaf), threshold, right child, probability
            self._grow(x[rows], y[rows].astype(float), depth, rng, nodes)
            self.trees.append(tuple(np.array(column) for column in zip(*nodes)))

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator, nodes: list) -> None:
        at, best = len(nodes), (y.var() * len(y) - 1e-9, -1, 0.0)
        nodes.append((-1, 0.0, -1, float(y.mean())))
        if depth and len(y) >= 10 and 0 < y.mean() < 1:
            for feature in rng.choice(x.shape[1], max(1, round(x.shape[1] ** 0.5)), replace=False):
                order = np.argsort(x[:, feature], kind="stable")
                values, left = x[order, feature], np.cumsum(y[order])[:-1]
                n = np.arange(1, len(y))
                right = y.sum() - left
                spread = left - left**2 / n + right - right**2 / (len(y) - n)
                spread[values[1:] == values[:-1]] = np.inf
                cut = int(spread.argmin())
                if spread[cut] < best[0]:
                    best = (spread[cut], int(feature), float(values[cut] + values[cut + 1]) / 2)
        if best[1] >= 0:
            low = x[:, best[1]] <= best[2]
            self._grow(x[low], y[low], depth - 1, rng, nodes)  # the left child follows its parent
            nodes[at] = (best[1], best[2], len(nodes), float(y.mean()))
            self._grow(x[~low], y[~low], depth - 1, rng, nodes)

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feature, threshold, right, share in self.trees:
            at = np.zeros(len(x), np.int64)
            while (inner := feature[at] >= 0).any():
                low = x[np.arange(len(x)), feature[at]] <= threshold[at]
                at = np.where(inner, np.where(low, at + 1, right[at]), at)
            total += share[at]
        return total / len(self.trees)
