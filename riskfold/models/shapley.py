"""Exact Shapley values (TreeSHAP) for a tree ensemble, computed per batch within a task.

When a feature is omitted, a row follows both branches of that feature's splits, weighted by their
cover (Lundberg et al., "Consistent Individualized Feature Attribution for Tree Ensembles"). Each
leaf then contributes its value times a product with one factor per feature on its path: ``passes``
(1 or 0) if the feature is known, or its ``fraction`` of the cover if it is omitted. The Shapley
value of feature j in this product is

    (passes_j - fraction_j) * integral over t in [0, 1] of
        the product over k != j of (fraction_k + t * (passes_k - fraction_k))

which Gauss-Legendre quadrature evaluates exactly. The result depends only on which split conditions
a row satisfies, so it is precomputed as one lookup table per leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np

from riskfold.models.trees import TreeArrays

# A leaf's lookup table has 2^n entries per feature for n distinct features on its path.
MAX_PATH_INPUTS = 12

# Maps each feature on a path to its splits as (node, side taken), where side 0 is left.
_Path = dict[int, tuple[tuple[int, int], ...]]


class _LeafTable(NamedTuple):
    path: _Path
    table: np.ndarray


class ShapleyTables:
    """Precomputed Shapley lookup tables for one model. ``base_value`` is its expected margin."""

    def __init__(self, trees: TreeArrays):
        self._trees = trees
        self._leaves_by_tree: list[list[_LeafTable]] = []
        self.base_value = 0.0
        points, weights = np.polynomial.legendre.leggauss(MAX_PATH_INPUTS // 2)
        for root in trees.roots:
            leaves = []
            for node, path in self._paths(int(root), {}):
                fractions = np.array([self._share(splits) for splits in path.values()])
                self.base_value += float(trees.value[node] * fractions.prod())
                if path:
                    table = _compute_product_shapley(
                        fractions, (points + 1) / 2, weights / 2
                    )
                    leaves.append(_LeafTable(path, trees.value[node] * table))
            self._leaves_by_tree.append(leaves)

    def attributions(self, values: np.ndarray) -> np.ndarray:
        """Return attributions by row and feature; a row's sum plus ``base_value`` is its margin.

        Consecutive duplicate rows are computed only once.
        """
        current, previous = values[1:], values[:-1]
        is_new = np.ones(len(values), bool)
        is_new[1:] = (
            (current != previous) & ~(np.isnan(current) & np.isnan(previous))
        ).any(axis=1)
        return self._looked_up(values[is_new])[is_new.cumsum() - 1]

    def _looked_up(self, values: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(values.T)
        result = np.zeros(columns.shape)
        for leaves in self._leaves_by_tree:
            nodes = {
                node
                for leaf in leaves
                for splits in leaf.path.values()
                for node, _ in splits
            }
            side_masks = {node: self._sides(node, columns) for node in nodes}
            for path, table in leaves:
                bitmask = np.zeros(len(values), dtype=np.uint16)
                for splits in reversed(path.values()):
                    bitmask += bitmask + reduce(
                        and_, [side_masks[n][side] for n, side in splits]
                    )
                table_indices = bitmask.astype(np.intp)
                for feature, feature_table in zip(path, table):
                    result[feature] += feature_table.take(table_indices)
        return result.T

    def _paths(self, node: int, path: _Path) -> Iterator[tuple[int, _Path]]:
        feature = int(self._trees.feature[node])
        if feature < 0:
            yield node, path
            return
        for side, child in enumerate(self._trees.children[node].tolist()):
            yield from self._paths(
                child, path | {feature: (*path.get(feature, ()), (node, side))}
            )

    def _share(self, splits: tuple[tuple[int, int], ...]) -> float:
        cover = self._trees.cover
        children = self._trees.children
        return math.prod(
            cover[children[node, side]] / cover[node] for node, side in splits
        )

    def _sides(self, node: int, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left_mask = self._trees.goes_left(node, columns)
        return left_mask, ~left_mask


def _compute_product_shapley(
    fractions: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Evaluate the module docstring's formula per feature and bitmask; bit j is ``passes_j``."""
    num_features = len(fractions)
    if num_features > MAX_PATH_INPUTS:
        raise ValueError(
            f"Cannot explain paths that test more than {MAX_PATH_INPUTS} inputs."
        )
    passes = np.arange(2**num_features) >> np.arange(num_features)[:, None] & 1
    delta = passes - fractions[:, None]
    factors = fractions[:, None, None] + delta[:, :, None] * points
    return delta * ((factors.prod(axis=0) / factors) @ weights)
