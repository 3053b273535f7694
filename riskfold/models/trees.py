"""Additive tree ensembles, held in flat arrays for vectorised batch scoring within tasks.

A tree is stored as an array of nodes with the root first (``schema.TREE_NODES_TYPE``). A row goes
left if its value is at most the threshold. Missing values follow ``missing_left``, and infinities
compare as numbers. A row's margin, the log odds of default, is the sum of its leaf values.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type

from riskfold.schema import TREE_NODES_TYPE

Node = dict[str, Any]
Tree = list[Node]


class TreeArrays(NamedTuple):
    """The concatenated nodes of several trees. ``feature`` is -1 for leaves.

    ``categories`` maps each categorical split node to the values that go left.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    categories: Mapping[int, Sequence[int]]

    @classmethod
    def of(cls, trees: pa.Array | Sequence[Tree], inputs: Sequence[str]) -> TreeArrays:
        """Flatten stored trees, replacing feature names with their indices in ``inputs``."""
        categories = {}
        if not isinstance(trees, pa.Array):
            indexed_nodes = enumerate(chain.from_iterable(trees))
            categories = {
                i: node["categories"]
                for i, node in indexed_nodes
                if "categories" in node
            }
            trees = pa.array(trees, to_arrow_type(TREE_NODES_TYPE))
        sizes = trees.value_lengths().to_numpy()
        nodes = trees.flatten()
        unknown = set(nodes.field("feature").unique().to_pylist()) - {None, *inputs}
        if unknown:
            raise KeyError(
                f"The trees split on {sorted(unknown)}, but the inputs are {inputs}."
            )

        def get_field(name: str, fill_value: Any) -> np.ndarray:
            return (
                nodes.field(name).fill_null(fill_value).to_numpy(zero_copy_only=False)
            )

        roots = np.cumsum(sizes, dtype=np.int32) - sizes
        children = np.column_stack(
            [get_field("left_child", -1), get_field("right_child", -1)]
        )
        return cls(
            roots=roots,
            feature=pc.index_in(nodes.field("feature"), pa.array(inputs))
            .fill_null(-1)
            .to_numpy(),
            threshold=get_field("threshold", 0.0),
            missing_left=get_field("missing_left", False),
            children=np.where(
                children < 0, children, children + np.repeat(roots, sizes)[:, None]
            ),
            cover=get_field("cover", 0),
            value=get_field("leaf_value", 0.0),
            categories=categories,
        )

    def goes_left(self, node: int, columns: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that go left at ``node``, given one array per feature.

        Missing values are handled by relying on comparisons with NaN being false.
        """
        value = columns[self.feature[node]]
        threshold = self.threshold[node]
        if node in self.categories:
            return np.isin(value, self.categories[node])
        return ~(value > threshold) if self.missing_left[node] else value <= threshold

    def leaves(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf index of every row in ``values``."""
        return (
            np.full(len(values), root) + offsets
            for root, offsets in self._places(values)
        )

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the margin of every row in ``values``."""
        return self.add_to(np.zeros(len(values)), values)

    def add_to(self, margins: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Add each tree's leaf values to ``margins`` in place and return the array."""
        for root, offsets in self._places(values):
            margins += self.value[root:].take(offsets)
        return margins

    def _places(
        self, values: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray | np.integer]]:
        """Yield each tree's root index and per-row leaf offsets (scalar 0 for a one-leaf tree)."""
        columns = np.ascontiguousarray(values.T)
        offset_type = np.min_scalar_type(
            np.diff([*self.roots, len(self.value)]).max()
        ).type

        # In NumPy, evaluating every split for all rows and selecting between small integer types
        # with bitwise operations is faster than traversing each row's path individually.
        def get_leaf_offsets(node: int, root: int) -> np.ndarray | np.integer:
            left, right = self.children[node].tolist()
            if left < 0:
                return offset_type(node - root)
            right_offsets = get_leaf_offsets(right, root)
            goes_left = self.goes_left(node, columns).view(np.uint8)
            return right_offsets ^ goes_left * (
                get_leaf_offsets(left, root) ^ right_offsets
            )

        return ((root, get_leaf_offsets(root, root)) for root in self.roots.tolist())


def probability(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities of default with the sigmoid function."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def compute_log_probabilities(margins: np.ndarray) -> np.ndarray:
    """Return one row of log probabilities per class.

    ``margins`` has either one row per class or a single row of binary log odds.
    """
    if len(margins) == 1:
        return np.minimum([-margins[0], margins[0]], 0) - np.log1p(
            np.exp(-np.abs(margins))
        )
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def log_loss_from_margins(margins: np.ndarray, labels: np.ndarray | int) -> np.ndarray:
    """Return the log loss of each margin against its 0/1 label."""
    wrong_class_logits = margins * (1 - 2 * labels)
    return np.maximum(wrong_class_logits, 0) + np.log1p(
        np.exp(-np.abs(wrong_class_logits))
    )


def arrow_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix, with NaN for nulls."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
