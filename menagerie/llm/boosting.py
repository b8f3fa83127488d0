"""Gradient-boosted trees over counted feature cells, turned into one SQL expression.

Features are small integers, so Spark counts rows for each combination that occurs, over all data, and the
trees are fitted to those counts. The number of cells is bounded by the features' ranges and not by the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Cell:
    """Rows with the same features, and how many of them are positive."""

    features: tuple[int, ...]
    rows: float
    positive: float


def _best_split(cells: list[tuple[Cell, float, float]], n_features: int) -> tuple[int, int] | None:
    """The feature and limit that explain most of the slope (gradient, weight of each cell)."""
    value = lambda part: sum(g for _, g, _ in part) ** 2 / (sum(h for _, _, h in part) + 1.0)
    best, gain = None, 1e-9
    for f in range(n_features):
        for limit in sorted({c.features[f] for c, _, _ in cells})[:-1]:
            low = [x for x in cells if x[0].features[f] <= limit]
            high = [x for x in cells if x[0].features[f] > limit]
            if value(low) + value(high) - value(cells) > gain:
                best, gain = (f, limit), value(low) + value(high) - value(cells)
    return best


def _tree(cells: list[tuple[Cell, float, float]], n_features: int, depth: int, rate: float):
    split = _best_split(cells, n_features) if depth else None
    if not split:
        return rate * sum(g for _, g, _ in cells) / (sum(h for _, _, h in cells) + 1.0)
    f, limit = split
    return f, limit, *(_tree([x for x in cells if (x[0].features[f] <= limit) == low], n_features, depth - 1, rate) for low in (True, False))


def _leaf(tree, features: tuple[int, ...]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def boosted(cells: list[Cell], n_features: int, trees: int = 20, depth: int = 3, rate: float = 0.5) -> list:
    """Trees whose summed leaves are the log odds of a row being positive; no cells give no trees."""
    found: list = []
    for _ in range(trees if cells else 0):
        slopes = []
        for cell in cells:
            p = 1 / (1 + math.exp(-sum(_leaf(t, cell.features) for t in found)))
            slopes.append((cell, cell.positive - cell.rows * p, cell.rows * p * (1 - p)))
        found.append(_tree(slopes, n_features, depth, rate))
    return found


def log_odds(trees: list, features: tuple[int, ...]) -> float:
    return sum(_leaf(t, features) for t in trees)


def log_odds_column(trees: list, features: list[Column]) -> Column:
    """The summed leaves as an expression over the feature columns."""

    def column(tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(float(tree))
        return F.when(features[tree[0]] <= tree[1], column(tree[2])).otherwise(column(tree[3]))

    total = F.lit(0.0)
    for tree in trees:
        total = total + column(tree)
    return total
