"""Gradient-boosted decision trees for yes-or-no questions on a few thousand rows."""

from __future__ import annotations

import numpy as np

TREES = 40
DEPTH = 3
RATE = 0.3


class BoostedTrees:
    """Trees as arrays: node i asks whether ``x[feature[i]] <= cut[i]`` and goes on to 2i+1 (yes) or 2i+2."""

    def __init__(self) -> None:
        self.base = 0.0
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Newton boosting of the logistic loss; cuts lie between neighbouring values."""
        share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.base = float(np.log(share / (1 - share)))
        cuts = [(f, c) for f in range(x.shape[1])
                for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17), method="lower"))[:-1]]
        if not cuts:
            return self
        below = np.stack([x[:, f] <= c for f, c in cuts], 1).astype(np.float32)
        total = np.full(len(y), self.base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            slope, bend = (y - p), p * (1 - p)
            feature, cut = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf)
            leaf = np.zeros(2**DEPTH)
            at = np.zeros(len(y), int)
            for node in range(2**DEPTH - 1):
                here = at == node
                if here.any():
                    g, h = slope * here, bend * here
                    left_g, left_h = g @ below, h @ below
                    gain = left_g**2 / (left_h + 1) + (g.sum() - left_g)**2 / (h.sum() - left_h + 1)
                    best = int(gain.argmax())
                    if gain[best] > g.sum()**2 / (h.sum() + 1) + 1e-6:
                        feature[node], cut[node] = cuts[best]
                    at[here] = 2 * node + 1 + (x[here, feature[node]] > cut[node])
            for i in range(2**DEPTH):
                here = at == 2**DEPTH - 1 + i
                leaf[i] = RATE * slope[here].sum() / (bend[here].sum() + 1)
            total += leaf[at - (2**DEPTH - 1)]
            self.trees.append((feature, cut, leaf))
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, leaf in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += leaf[at - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))
