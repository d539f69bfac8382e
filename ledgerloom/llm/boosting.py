"""Gradient-boosted decision trees over a small table of feature cells.

When every feature has a few levels, a data set of any size reduces to one row per
combination of levels, with its number of rows and of positives.  Spark makes that table;
the trees are fitted on it alone and come back as a column expression.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

TREES = 30
RATE = 0.3
SHRINK = 1.0


class BoostedTrees:
    """Depth-two trees for the logistic loss.

    ``cells`` are (levels, rows, positives); a split asks whether a feature's level
    is at least some value.
    """

    def __init__(self, names: list[str], cells: list[tuple[tuple[int, ...], int, int]], trees: int = TREES):
        self.names, self.trees = names, []
        rows, hits = sum(n for _, n, _ in cells), sum(h for _, _, h in cells)
        self.base = math.log((hits + 0.5) / (rows - hits + 0.5))
        score = [self.base] * len(cells)
        splits = sorted({(k, levels[k]) for levels, _, _ in cells for k in range(len(names))})
        splits = [s for s in splits if any(levels[s[0]] < s[1] for levels, _, _ in cells)]
        for _ in range(trees if splits else 0):
            chance = [1 / (1 + math.exp(-s)) for s in score]
            slopes = [(levels, h - n * p, n * p * (1 - p)) for (levels, n, h), p in zip(cells, chance)]
            tree = max(((a, b) for a in splits for b in splits if a <= b), key=lambda t: self._gain(t, slopes))
            leaves = {side: RATE * g / (w + SHRINK) for side, (g, w) in self._sums(tree, slopes).items()}
            self.trees.append((tree, leaves))
            score = [s + leaves[self._side(tree, levels)] for s, (levels, _, _) in zip(score, cells)]
        self.cells = sorted(((1 / (1 + math.exp(-s)), n, h) for s, (_, n, h) in zip(score, cells)), reverse=True)

    @staticmethod
    def _side(tree, levels) -> tuple[bool, bool]:
        return tuple(levels[k] >= level for k, level in tree)

    def _sums(self, tree, slopes) -> dict:
        sums = {side: [0.0, 0.0] for side in product((False, True), repeat=2)}
        for levels, slope, weight in slopes:
            total = sums[self._side(tree, levels)]
            total[0] += slope
            total[1] += weight
        return sums

    def _gain(self, tree, slopes) -> float:
        return sum(g * g / (w + SHRINK) for g, w in self._sums(tree, slopes).values())

    def threshold(self, precision: float) -> float:
        """Lowest probability above which the share of positives is at least ``precision``; over 1 if none."""
        best, rows, hits = 2.0, 0, 0
        for chance, n, h in self.cells:
            rows, hits = rows + n, hits + h
            if hits >= precision * rows:
                best = chance
        return best - 1e-9

    def probability(self) -> Column:
        """The model as an expression over columns named like its features."""
        def leaf(tree, leaves):
            (a, x), (b, y) = tree
            first, second = F.col(self.names[a]) >= x, F.col(self.names[b]) >= y
            return (F.when(first & second, leaves[True, True]).when(first, leaves[True, False])
                    .when(second, leaves[False, True]).otherwise(leaves[False, False]))
        total = reduce(Column.__add__, (leaf(*t) for t in self.trees), F.lit(self.base))
        return 1 / (1 + F.exp(-total))
