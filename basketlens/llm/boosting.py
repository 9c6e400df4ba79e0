"""Gradient-boosted trees for small training samples, with monotonic constraints.

Trees are kept as flat node arrays, so that many rows are scored by a few numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node ``i`` sends a row to ``child[i]`` if its ``feature[i]`` is at most ``cut[i]``, else to
    the node after that; a leaf is its own child and adds ``value``."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                step = (rows[every, self.feature[node]] > self.cut[node]) & (self.child[node] != node)
                node = self.child[node] + step
            total += self.value[node]
        return total


def fit_trees(rows: np.ndarray, good: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, least: float = 5.0) -> Trees:
    """Fit the log-odds of ``good`` (0 or 1).  Where ``signs`` is 1 or -1 the result never falls
    or never rises with that feature.  A sample of one class gives a constant."""
    nodes: list[list[float]] = []
    share = np.clip(good.mean() if len(good) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T] if len(rows) else []
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)], axis=1) if len(rows) else rows
    score, roots = np.full(len(rows), base), []

    def leaf(total: np.ndarray, low: float, high: float) -> float:
        return float(np.clip(total[0] / (total[1] + 1.0), low, high))

    def grow(node: int, members: np.ndarray, slopes: np.ndarray, low: float, high: float, left: int) -> None:
        """Split by the largest gain whose halves keep the order that the sign asks for."""
        totals = slopes[members].sum(axis=0)
        nodes[node] = [0, 0.0, node, rate * leaf(totals, low, high)]
        best = (1e-6, -1, -1, 0.0, 0.0)
        for column, sign in enumerate(signs if left else []):
            below = np.stack([np.bincount(binned[members, column], slopes[members, k], bins) for k in (0, 1)], axis=1).cumsum(axis=0)[:-1]
            above = totals - below
            a, b = (np.clip(part[:, 0] / (part[:, 1] + 1.0), low, high) for part in (below, above))
            gain = sum(part[:, 0] * v - (part[:, 1] + 1.0) * v * v / 2 for part, v in ((below, a), (above, b)))
            gain -= totals[0] ** 2 / (totals[1] + 1.0) / 2
            gain[(np.minimum(below[:, 1], above[:, 1]) < least * 0.05) | (sign * (b - a) < 0)] = 0
            at = int(gain.argmax())
            if gain[at] > best[0] and at < len(cuts[column]):
                best = (float(gain[at]), column, at, float(a[at]), float(b[at]))
        if best[1] < 0:
            score[members] += nodes[node][3]
            return
        _, column, at, a, b = best
        child, middle = len(nodes), (a + b) / 2
        nodes.extend([[], []])
        nodes[node] = [column, float(cuts[column][at]), child, 0.0]
        sides = [(low, high), (low, high)]
        if signs[column]:
            sides = [(low, middle), (middle, high)] if signs[column] > 0 else [(middle, high), (low, middle)]
        is_above = binned[members, column] > at
        grow(child, members[~is_above], slopes, *sides[0], left - 1)
        grow(child + 1, members[is_above], slopes, *sides[1], left - 1)

    for _ in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-score))
        roots.append(len(nodes))
        nodes.append([])
        grow(roots[-1], np.arange(len(rows)), np.stack([good - chance, chance * (1 - chance)], axis=1), -np.inf, np.inf, depth)
    table = np.array(nodes, float).reshape(-1, 4)
    return Trees(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3], np.array(roots, int), depth, base)
