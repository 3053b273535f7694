"""Test that attributions are computed once for duplicate held-out rows and returned for each."""

import numpy as np

from riskfold.models.shapley import ShapleyTables
from riskfold.models.trees import TreeArrays
from tests.portfolio import INF, NAN
from tests.test_trees import build_step_tree


def test_consecutive_duplicate_rows_are_evaluated_once(monkeypatch):
    tables = ShapleyTables(TreeArrays.of([build_step_tree(3)], ["y", "x"]))
    rows = np.array(
        [[0, 0], [0, 1], [NAN, 1], [NAN, NAN], [NAN, -INF], [0, INF], [0, 0]]
    )
    expected = np.vstack([tables.attributions(row[None]) for row in rows])
    original_goes_left = TreeArrays.goes_left
    batch_sizes = set()

    def spy_goes_left(trees, node, columns):
        batch_sizes.add(columns.shape[1])
        return original_goes_left(trees, node, columns)

    monkeypatch.setattr(TreeArrays, "goes_left", spy_goes_left)
    assert np.array_equal(
        tables.attributions(rows.repeat(5, axis=0)), expected.repeat(5, axis=0)
    )
    assert batch_sizes == {len(rows)}
    assert tables.attributions(rows[:0]).shape == (0, 2)
