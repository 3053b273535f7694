"""Tests for batch tree scoring: exact margins and probabilities with low memory and compute cost."""

import tracemalloc

import numpy as np

from riskfold.models import boosting
from riskfold.models.growing import make_leaf
from riskfold.models.trees import compute_log_probabilities, log_loss_from_margins


def build_step_tree(steps):
    """Build a tree that predicts ``min(x, steps)`` for non-negative integer ``x``."""
    tree = []
    for step in range(steps):
        children = {"left_child": 2 * step + 1, "right_child": 2 * step + 2}
        split = {"feature": "x", "threshold": step, "missing_left": False, **children}
        tree += [make_leaf(None, 1) | split, make_leaf(step, 1)]
    return [*tree, make_leaf(steps, 1)]


def test_recent_trees_update_all_class_margins_with_bounded_memory():
    num_rows = 200_000
    x = np.arange(num_rows) % 250
    ones = np.ones(num_rows)
    block = boosting._RowBlock(
        ones, ones, ones, np.arange(num_rows), [x], ones, [ones] * 3
    )
    (row,) = boosting._iter_stored_rows([boosting._serialize_blocks([(0, block)])])
    depths_by_class = [(0, 3), (31, 5), (200, 0)]
    recent_trees = [
        [
            boosting._to_binned_tree_arrays(build_step_tree(steps), ["x"])
            for steps in depths
        ]
        for depths in depths_by_class
    ]

    tracemalloc.start()
    try:
        margins = boosting._RowBlock.unpacked(row, 0, recent_trees).margins
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        1 + sum(np.minimum(x, steps) for steps in depths) for depths in depths_by_class
    ]
    assert np.array_equal(margins, expected)
    assert peak_bytes - margins.nbytes < 24 * num_rows


def test_binary_log_probabilities_match_log_loss_with_one_log1p_per_row(monkeypatch):
    margins = np.array([-np.inf, -800, -30, -0.3, 0, 1e-9, 2.5, 800, np.inf])
    expected = [-log_loss_from_margins(margins, label) for label in (0, 1)]
    original_log1p, input_sizes = np.log1p, []

    def log1p_spy(values):
        input_sizes.append(values.size)
        return original_log1p(values)

    monkeypatch.setattr(np, "log1p", log1p_spy)
    assert np.array_equal(compute_log_probabilities(margins[None]), expected)
    assert sum(input_sizes) == len(margins)
