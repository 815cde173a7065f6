"""Gradient-boosted trees for a yes-or-no target over a few numeric features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class _Split:
    feature: int
    limit: float
    low: _Split | float
    high: _Split | float

    def add_to(self, scores: np.ndarray, rows: np.ndarray, features: np.ndarray) -> None:
        below = features[rows, self.feature] <= self.limit
        for side, some in ((self.low, rows[below]), (self.high, rows[~below])):
            if isinstance(side, _Split):
                side.add_to(scores, some, features)
            else:
                scores[some] += side


@dataclass
class BoostedTrees:
    """Trees fitted one after another to the gradient of the logistic loss."""

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    smoothing: float = 1.0
    limits_per_feature: int = 24
    trees: list[_Split | float] = field(default_factory=list)
    base: float = 0.0

    def fit(self, features: np.ndarray, target: np.ndarray) -> BoostedTrees:
        share = (target.sum() + 0.5) / (len(target) + 1)
        self.base = float(np.log(share / (1 - share)))
        if not 0 < target.sum() < len(target):
            return self
        cuts = np.linspace(0, 1, self.limits_per_feature + 2)[1:-1]
        limits = [np.unique(np.quantile(column, cuts, method="lower")) for column in features.T]
        scores = np.full(len(target), self.base)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-scores))
            tree = self._grow(features, chance - target, chance * (1 - chance), np.arange(len(target)), limits, self.depth)
            self.trees.append(tree)
            self._add(tree, scores, features)
        return self

    def _grow(self, features, slope, curve, rows, limits, depth) -> _Split | float:
        g, h = slope[rows].sum(), curve[rows].sum()
        best, choice = 1e-6, None
        for k, some in enumerate(limits if depth else ()):
            for limit in some:
                below = features[rows, k] <= limit
                gl, hl = slope[rows][below].sum(), curve[rows][below].sum()
                gain = sum(a * a / (b + self.smoothing) for a, b in ((gl, hl), (g - gl, h - hl)))
                gain -= g * g / (h + self.smoothing)
                if gain > best:
                    best, choice = gain, (k, float(limit), below)
        if not choice:
            return float(-self.rate * g / (h + self.smoothing))
        k, limit, below = choice
        low, high = (self._grow(features, slope, curve, rows[x], limits, depth - 1) for x in (below, ~below))
        return _Split(k, limit, low, high)

    @staticmethod
    def _add(tree: _Split | float, scores: np.ndarray, features: np.ndarray) -> None:
        if isinstance(tree, _Split):
            tree.add_to(scores, np.arange(len(scores)), features)
        else:
            scores += tree

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The chance of a yes for each row."""
        scores = np.full(len(features), self.base)
        for tree in self.trees:
            self._add(tree, scores, features)
        return 1 / (1 + np.exp(-scores))
