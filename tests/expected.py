"""Brute-force reference implementations and DataFrame comparison helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from riskfold.schema import NUMERIC_ATTRIBUTES
from tests.portfolio import INF, Record


def records(df: DataFrame) -> list[Record]:
    """Collect all rows as dicts."""
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Record],
    expected: Iterable[Record],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order. The leading columns must form a unique key."""
    actual = records(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []

    def sort_key(row: Record) -> list:
        return [(row[name] is None, row[name]) for name in columns]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            _values_match(row[name], expected_row[name], tolerance) for name in row
        ), (row, expected_row)


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected


def present(value: float | None) -> float | None:
    """Convert NaN to None and return other values unchanged."""
    return None if value is None or value != value else value


def segment_of(company: Mapping[str, Any]) -> str:
    """Return the company's segment, based on whether it has financial statements."""
    return "no_fin" if present(company["ar_revenue"]) is None else "fin"


def with_ratios(company: Mapping[str, Any]) -> Record:
    """Return the company record with the financial ratios used as model features."""
    x = {name: np.float64(company[name]) + 0 for name in NUMERIC_ATTRIBUTES}
    assets = x["ab_own_capital"] + x["ab_borrowed_capital"]
    debts = (
        x["ab_long_term_liabilities"]
        + x["ab_other_borrowings"]
        + x["ab_short_term_borrowing"]
    )
    with np.errstate(all="ignore"):
        ratios = {
            "r_1_a": x["ar_revenue"] / (x["ab_accounts_receivable"] / 12),
            "r_2_a": x["ar_sale_cost"] / (x["ab_inventory"] / 12),
            "r_25_a": debts / assets,
            "r_26_a": (x["ab_accounts_receivable"] + x["ab_cash_and_securities"])
            / assets,
        }
    return {**company, **{name: float(value) for name, value in ratios.items()}}


def pairwise_auc(
    scores: Sequence[float],
    labels: Sequence[int],
    weights: Sequence[float] | None = None,
) -> float | None:
    """Compute ROC AUC by comparing every default with every non-default."""
    y_score = np.array(scores)
    is_default = np.array(labels) == 1
    sample_weight = np.ones(len(y_score)) if weights is None else np.array(weights)
    pair_weights = np.outer(sample_weight[is_default], sample_weight[~is_default])
    concordance = (
        np.sign(np.subtract.outer(y_score[is_default], y_score[~is_default])) + 1
    ) / 2
    return (
        float((pair_weights * concordance).sum() / pair_weights.sum())
        if pair_weights.sum()
        else None
    )


def auc_of(
    rows: Iterable[Record], score_col: str = "score", label_col: str = "default_12m"
) -> float:
    """Compute ROC AUC over the rows with a non-null score and label."""
    pairs = [
        (row[score_col], row[label_col])
        for row in rows
        if None not in (row[score_col], row[label_col])
    ]
    return pairwise_auc(*zip(*pairs))


def assign_folds_greedily(group_sizes: Iterable[int], num_folds: int) -> list[int]:
    """Assign each group in turn to the smallest fold and return the zero-based fold indices."""
    fold_sizes, assignments = [0] * num_folds, []
    for size in group_sizes:
        assignments.append(fold_sizes.index(min(fold_sizes)))
        fold_sizes[assignments[-1]] += size
    return assignments


def predict_margin(
    trees: Iterable[list], row: Record, known_features: Iterable[str] | None = None
) -> float:
    """Return the row's raw margin.

    A split on a feature outside ``known_features`` uses the cover-weighted mean of its children.
    """

    def evaluate_node(nodes: list[Record], node: Record) -> float:
        if node["feature"] is None:
            return node["leaf_value"]
        children = nodes[node["left_child"]], nodes[node["right_child"]]
        if known_features is not None and node["feature"] not in known_features:
            return (
                sum(evaluate_node(nodes, child) * child["cover"] for child in children)
                / node["cover"]
            )
        value = present(row[node["feature"]])
        goes_left = (
            node["missing_left"] if value is None else value <= node["threshold"]
        )
        return evaluate_node(nodes, children[not goes_left])

    return sum(evaluate_node(nodes, nodes[0]) for nodes in trees)


def score(trees: Iterable[list], row: Record) -> float:
    """Return the row's predicted probability of default."""
    return 1 / (1 + math.exp(-predict_margin(trees, row)))


def shapley_values(
    trees: Sequence[list], row: Record, inputs: Sequence[str]
) -> dict[str, float]:
    """Compute exact Shapley values of the margin by enumerating all subsets of used features."""
    used_features = sorted(
        {node["feature"] for nodes in trees for node in nodes} - {None}
    )
    subsets = [
        frozenset(s)
        for size in range(len(used_features) + 1)
        for s in combinations(used_features, size)
    ]
    margins = {subset: predict_margin(trees, row, subset) for subset in subsets}
    values = dict.fromkeys(inputs, 0.0)
    for subset in subsets:
        for name in set(used_features) - subset:
            inverse_weight = len(used_features) * math.comb(
                len(used_features) - 1, len(subset)
            )
            values[name] += (
                margins[subset | {name}] - margins[subset]
            ) / inverse_weight
    return values


def to_explanation_inputs(row: Record, inputs: Sequence[str]) -> Record:
    """Prepare features for explanations by replacing infinities with 0 and NaN with None."""
    return {
        name: 0.0 if row[name] in (INF, -INF) else present(row[name]) for name in inputs
    }
