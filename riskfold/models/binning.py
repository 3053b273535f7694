"""Discretize features into small integer bins, computed once and shared by all trees and models.

Numeric bins are ordered by value: negative infinity, equal-frequency quantile bins, positive
infinity, then missing values. A value frequent enough to fill a quantile gets its own bin, so it
can always be separated from a rare adjacent value. A categorical value's bin is its index among the
known levels, and the last bin again holds missing values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, arrow_udf, col, lit, nullifzero

from riskfold.functions.numeric import number, quoted
from riskfold.models.trees import matrix_to_arrow, arrow_to_matrix
from riskfold.operators.features import require_columns
from riskfold.operators.preprocessing import OneHotEncoder
from riskfold.operators.quantiles import compute_order_statistics

# Known string values of each categorical feature.
Levels = Mapping[str, Sequence[str]]

# Bin edge that separates finite from infinite values.
_FINITE_BOUND = 1e300

# MLlib only estimates the number of zeros in a feature, so numeric bins start at 1.
_FIRST_BIN = 1


@dataclass(frozen=True)
class Binning:
    """Upper bin ``edges`` for numeric features and ``levels`` for categorical features."""

    inputs: Sequence[str]
    edges: Mapping[str, Sequence[float]]
    levels: Levels

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        categorical_cols: Sequence[str],
        max_bins: int,
    ) -> Binning:
        """Compute exact edges for up to ``max_bins`` quantiles per numeric feature, and all levels."""
        require_columns(categorical_cols, inputs)

        def get_quantile_ranks(count: int) -> list[int]:
            return [
                (count * i - 1) // max_bins for i in range(1, max_bins + 1) if count
            ]

        numeric_cols = [name for name in inputs if name not in categorical_cols]
        order_stats = compute_order_statistics(
            df, dict.fromkeys(numeric_cols, get_quantile_ranks)
        )
        edges = {
            name: _edges(
                [stats.at_rank[rank] for rank in get_quantile_ranks(stats.count)]
            )
            for name, stats in order_stats.items()
        }
        category_df = df.withColumns(
            {name: _as_category(df, name) for name in categorical_cols}
        )
        categories = OneHotEncoder().fit(category_df, categorical_cols).categories
        levels = {
            name: [level for level in categories[name] if level is not None]
            for name in categorical_cols
        }
        return cls(tuple(inputs), edges, levels)

    def missing_bin(self, name: str) -> int:
        """Return the feature's last bin, which holds missing values."""
        return (
            len(self.levels[name])
            if name in self.levels
            else len(self.edges[name]) + _FIRST_BIN
        )

    def upper_edge(self, name: str, bin_idx: float) -> float:
        """Return the inclusive upper bound of bin ``bin_idx``."""
        return self.edges[name][int(bin_idx) - _FIRST_BIN]

    def bins(self, df: DataFrame) -> Column:
        """Return an array column with the bin index of each feature."""

        @arrow_udf("array<short>")
        def assign_bins(values: pa.Array) -> pa.Array:
            columns = [
                self._locate(*column)
                for column in zip(self.inputs, arrow_to_matrix(values).T)
            ]
            return matrix_to_arrow(np.column_stack(columns).astype(np.int16))

        return assign_bins(input_values(df, self.inputs, self.levels))

    def _locate(self, name: str, values: np.ndarray) -> np.ndarray:
        is_numeric = name in self.edges
        bins = (
            np.searchsorted(self.edges[name], values) + _FIRST_BIN
            if is_numeric
            else values
        )
        return np.where(np.isnan(values), self.missing_bin(name), bins)


def input_values(df: DataFrame, inputs: Sequence[str], levels: Levels) -> Column:
    """Assemble features into an array of doubles, with categories as indices (null if unknown)."""

    def encode_feature(name: str) -> Column:
        if name not in levels:
            return number(name)
        known_levels = lit(list(levels[name])).cast("array<string>")
        return (
            nullifzero(array_position(known_levels, _as_category(df, name))).cast(
                "double"
            )
            - 1
        )

    return array(*map(encode_feature, inputs))


def _as_category(df: DataFrame, name: str) -> Column:
    """Return the column as a string. Adding zero to numeric values normalizes -0.0 to 0.0."""
    is_string = dict(df.dtypes)[name] == "string"
    return col(quoted(name)) if is_string else (number(name) + 0).cast("string")


def _edges(quantiles: Sequence[float]) -> list[float]:
    values, counts = np.unique(quantiles, return_counts=True)
    is_finite = np.isfinite(values)
    frequent_lower_edges = np.nextafter(values[is_finite & (counts > 1)], -math.inf)
    # Values above the observed finite maximum fall into the same bin as that maximum.
    inner_edges = values[is_finite] if math.inf in values else values[is_finite][:-1]
    outer_edges = [
        -_FINITE_BOUND,
        max(_FINITE_BOUND, *values[is_finite][-1:], 0),
        *values[values == math.inf],
    ]
    return np.unique([*inner_edges, *frequent_lower_edges, *outer_edges]).tolist()
