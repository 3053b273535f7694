"""Column imputation, scaling, normalisation and encoding.

Each step is fitted on training data only and returns a lightweight transformer. Transformers use
only projections, so they can be serialised to JSON and later applied to a streaming DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import zip_longest
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    translate,
)

from riskfold.documents import from_document, to_document
from riskfold.functions.normal import to_normal_quantiles
from riskfold.functions.numeric import (
    clip_column,
    double_array_sql,
    double_sql,
    number,
    number_sql,
    quoted,
)
from riskfold.operators.features import (
    get_float_columns,
    replace_infinite,
    require_columns,
)
from riskfold.operators.ordering import with_row_index
from riskfold.operators.quantiles import (
    QUARTILES,
    OrderStatistics,
    RankSelector,
    compute_quantiles,
    evenly_spaced_levels,
    compute_order_statistics,
    interpolation_ranks,
)
from riskfold.schema import double_fields, make_schema
from riskfold.session import map_jobs
from riskfold.sources.storage import read_json, write_json
from riskfold.sources.tables import create_small_df

# Characters stripped from a category when it is used in a column name.
STRIPPED_NAME_CHARS = "([]>< "
NULL_CATEGORY_NAME = "nan"

# Quantile levels are clipped to [epsilon, 1 - epsilon] to keep their normal quantiles finite.
LEVEL_EPSILON = 1e-7

_Quantiles = Mapping[str, Sequence[float | None]]


class FittedTransformer(Protocol):
    """A fitted step that transforms columns in place and may add or replace columns."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted parameters to ``df``."""


class PreprocessingStep(Protocol):
    """An imputer, scaler, normaliser or encoder."""

    def fit(self, train_df: DataFrame, columns: Sequence[str]) -> FittedTransformer:
        """Learn the parameters for ``columns``."""


@dataclass(frozen=True)
class InfinityReplacement:
    """Replaces infinite values in ``columns``. Requires no fitting."""

    columns: Sequence[str]
    replacement: float | None

    def transform(self, df: DataFrame) -> DataFrame:
        return replace_infinite(df, self.replacement, self.columns)


@dataclass(frozen=True)
class FittedImputer:
    """Fills missing values, and adds ``<column>_missing_flag`` for the ``flagged`` columns."""

    fills: Mapping[str, float | None]
    flagged: Sequence[str] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        flag_exprs = {
            f"{name}_missing_flag": number(name).isNull().cast("double")
            for name in self.flagged
        }
        imputed_exprs = {
            name: expr(f"coalesce({number_sql(name)}, {double_sql(fill_value)})")
            for name, fill_value in self.fills.items()
        }
        return df.withColumns(flag_exprs | imputed_exprs)


@dataclass(frozen=True)
class MedianImputer:
    """Imputes the training median; ``add_indicator`` flags columns with missing training values."""

    add_indicator: bool = False
    rank_error: float = 0.0

    levels = (Fraction(1, 2),)

    def fit(self, train_df: DataFrame, columns: Sequence[str]) -> FittedImputer:
        fitted = self.fit_quantiles(
            compute_quantiles(train_df, columns, self.levels, self.rank_error)
        )
        missing_counts = (
            count_missing_by_column(train_df, columns) if self.add_indicator else {}
        )
        return replace(
            fitted,
            flagged=tuple(name for name, count in missing_counts.items() if count),
        )

    def fit_quantiles(self, quantiles: _Quantiles) -> FittedImputer:
        """Fit from each column's precomputed quantiles at ``levels``."""
        return FittedImputer({name: median for name, (median,) in quantiles.items()})


def count_missing_by_column(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the null or NaN values in each numeric column."""
    counts_df = df.selectExpr(
        *[f"count_if({number_sql(name)} IS NULL)" for name in columns]
    )
    return dict(zip(columns, counts_df.first()))


@dataclass(frozen=True)
class FittedRobustScaler:
    """Centres each column on its median and divides by its interquartile range."""

    quartiles: Mapping[str, Sequence[float | None]]

    def scale(self, name: str) -> float | None:
        """Return the interquartile range, or 1 if it is zero."""
        q1, _, q3 = self.quartiles[name]
        return None if q1 is None else q3 - q1 or 1.0

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self._scaled(name) for name in self.quartiles})

    def _scaled(self, name: str) -> Column:
        median = double_sql(self.quartiles[name][1])
        scale = double_sql(self.scale(name))
        return expr(f"({number_sql(name)} - {median}) / {scale}")


@dataclass(frozen=True)
class RobustScaler:
    """Scales by median and interquartile range, which are robust to heavy tails."""

    rank_error: float = 0.0

    levels = QUARTILES

    def fit(self, train_df: DataFrame, columns: Sequence[str]) -> FittedRobustScaler:
        return self.fit_quantiles(
            compute_quantiles(train_df, columns, self.levels, self.rank_error)
        )

    def fit_quantiles(self, quantiles: _Quantiles) -> FittedRobustScaler:
        """Fit from each column's precomputed quantiles at ``levels``."""
        return FittedRobustScaler(quantiles)


@dataclass(frozen=True)
class FittedQuantileNormalizer:
    """Maps a value to its level on a grid of evenly spaced quantiles, or to that level's z-score.

    The grid endpoints map to levels 0 and 1. A value equal to several interior grid points maps to
    the midpoint of their levels, and values between grid points are linearly interpolated.
    """

    grids: Mapping[str, Sequence[float | None]]
    normal: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        varying_grids = {
            name: grid for name, grid in self.grids.items() if grid[0] != grid[-1]
        }
        threshold_exprs = {
            name: expr(f"double({number_sql(name)} > {double_sql(grid[0])})")
            for name, grid in self.grids.items()
            if name not in varying_grids
        }
        levels_df = (
            _interpolate_levels(df, varying_grids) if varying_grids else df
        ).withColumns(threshold_exprs)
        if not self.normal:
            return levels_df
        clipped_exprs = {
            name: clip_column(name, LEVEL_EPSILON, 1 - LEVEL_EPSILON)
            for name in self.grids
        }
        return to_normal_quantiles(
            levels_df.withColumns(clipped_exprs), list(clipped_exprs)
        )


def _interpolate_levels(
    df: DataFrame, grids: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Map values to quantile levels, using binary search to find the knot at or below each one."""
    knot_cols = {name: f"_knot_{i}" for i, name in enumerate(grids)}
    # Bucketizer distinguishes -0.0 from 0.0, so add zero to normalise both values and splits.
    clipped_exprs = {
        f"{knot_cols[name]}_x": clip_column(name, grid[0], grid[-1]) + 0.0
        for name, grid in grids.items()
    }
    bucketizer = Bucketizer(
        splitsArray=[
            [*sorted({knot + 0.0 for knot in grid}), math.inf]
            for grid in grids.values()
        ],
        inputCols=list(clipped_exprs),
        outputCols=list(knot_cols.values()),
    )
    level_exprs = {
        name: _interpolate_level(grids[name], knot_col, f"{knot_col}_x")
        for name, knot_col in knot_cols.items()
    }
    bucketed_df = bucketizer.transform(df.withColumns(clipped_exprs))
    return bucketed_df.withColumns(level_exprs).drop(
        *clipped_exprs, *knot_cols.values()
    )


def _interpolate_level(grid: Sequence[float], knot_col: str, value_col: str) -> Column:
    knots, first_index, counts = np.unique(grid, return_index=True, return_counts=True)
    first_level = first_index / (len(grid) - 1)
    last_level = (first_index + counts - 1) / (len(grid) - 1)
    knot_levels = [0.0, *((first_level + last_level) / 2)[1:-1], 1.0]
    slopes = [*((first_level[1:] - last_level[:-1]) / np.diff(knots)), 0.0]
    knot, level, start_level, slope = (
        f"get({double_array_sql(lookup)}, int({knot_col}))"
        for lookup in (knots, knot_levels, last_level, slopes)
    )
    return expr(
        f"if({value_col} = {knot}, {level}, {start_level} + ({value_col} - {knot}) * {slope})"
    )


@dataclass(frozen=True)
class QuantileNormalizer:
    """Maps skewed columns to a normal distribution, or a uniform one if ``normal=False``."""

    points: int = 100
    normal: bool = True
    rank_error: float = 0.0

    @property
    def levels(self) -> list[Fraction]:
        """The quantile levels of the grid."""
        return evenly_spaced_levels(self.points)

    def fit(
        self, train_df: DataFrame, columns: Sequence[str]
    ) -> FittedQuantileNormalizer:
        return self.fit_quantiles(
            compute_quantiles(train_df, columns, self.levels, self.rank_error)
        )

    def fit_quantiles(self, grids: _Quantiles) -> FittedQuantileNormalizer:
        """Fit from each column's precomputed quantiles at ``levels``."""
        for name, grid in grids.items():
            if not all(point is None or math.isfinite(point) for point in grid):
                raise ValueError(
                    f"{name} holds infinite values; replace them before normalising."
                )
        return FittedQuantileNormalizer(
            {name: tuple(grid) for name, grid in grids.items()}, self.normal
        )


@dataclass(frozen=True)
class FittedOneHotEncoder:
    """Replaces each column with one indicator per category. Unseen values encode as all zeros."""

    categories: Mapping[str, Sequence[str | None]]

    def names(self, column: str) -> list[str]:
        """Return the indicator column names, appending the position to resolve collisions."""
        names, used_names = [], set()
        for position, category in enumerate(self.categories[column]):
            name = indicator_column_name(column, category)
            while name.lower() in used_names:
                name = f"{name}_{position}"
            names.append(name)
            used_names.add(name.lower())
        return names

    def vector(self, column: str) -> Column:
        """Return the one-hot encoding of ``column`` as a single array column."""
        categories = lit(list(self.categories[column])).cast("array<string>")
        return F.transform(categories, lambda category: _indicator(column, category))

    def transform(self, df: DataFrame) -> DataFrame:
        indicator_exprs = {
            name: _indicator(column, category)
            for column, categories in self.categories.items()
            for name, category in zip(self.names(column), categories)
        }
        return df.withColumns(indicator_exprs).drop(*self.categories)


def _indicator(column: str, category: Column | str | None) -> Column:
    return col(quoted(column)).cast("string").eqNullSafe(category).cast("double")


def indicator_column_name(column: str, category: str | None) -> str:
    """Return the indicator column name for a category."""
    suffix = NULL_CATEGORY_NAME if category is None else category
    return f"{column}_{suffix.translate(str.maketrans('', '', STRIPPED_NAME_CHARS))}"


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes ``categories`` if given, otherwise those seen in training (ascending, nulls last)."""

    categories: Sequence[str | None] | None = None
    max_categories: int = 10_000

    def fit(self, train_df: DataFrame, columns: Sequence[str]) -> FittedOneHotEncoder:
        return FittedOneHotEncoder(
            {name: self.categories or self._seen(train_df, name) for name in columns}
        )

    def _seen(self, train_df: DataFrame, name: str) -> tuple[str | None, ...]:
        distinct_df = train_df.select(
            col(quoted(name)).cast("string").alias("category")
        ).distinct()
        category_rows = distinct_df.orderBy(asc_nulls_last("category")).take(
            self.max_categories + 1
        )
        if len(category_rows) > self.max_categories:
            raise ValueError(
                f"{name} has over {self.max_categories} categories to give a column."
            )
        return tuple(row.category for row in category_rows)


def list_categories(train_df: DataFrame, column: str) -> DataFrame:
    """List the categories of ``column`` in encoder order, with indicator names and row counts."""
    counts_df = train_df.groupBy(col(quoted(column)).alias("category")).agg(
        F.count("*").alias("records")
    )
    suffix = translate(
        coalesce("category", lit(NULL_CATEGORY_NAME)), STRIPPED_NAME_CHARS, ""
    )
    return with_row_index(counts_df, [asc_nulls_last("category")], "position").select(
        col("position").cast("int"),
        "category",
        concat(lit(f"{column}_"), suffix).alias("column_name"),
        "records",
    )


@dataclass(frozen=True)
class FittedPreprocessor:
    """A fitted :class:`Preprocessor`, holding its ``steps`` and output ``features``."""

    steps: Sequence[FittedTransformer]
    features: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply each step in order. Other columns remain until the caller selects ``features``."""
        for step in self.steps:
            df = step.transform(df)
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all fitted parameters to a new JSON file."""
        write_json(spark, to_document(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedPreprocessor:
        """Load a preprocessor written by :meth:`save`. The training data is not required."""
        return from_document(read_json(spark, path))


@dataclass(frozen=True)
class Preprocessor:
    """Applies a preprocessing pipeline to each column group.

    ``categorical`` columns are encoded, ``continuous`` columns are imputed and scaled, ``skewed``
    columns are imputed, normalised and scaled, and ``other`` columns pass through. Infinite values
    are first replaced with ``replace_infinite``, unless it is ``None``.
    """

    categorical: Sequence[str] = ()
    continuous: Sequence[str] = ()
    skewed: Sequence[str] = ()
    other: Sequence[str] = ()
    replace_infinite: float | None = None
    encoder: PreprocessingStep = OneHotEncoder()
    imputer: PreprocessingStep = MedianImputer()
    normalizer: PreprocessingStep = QuantileNormalizer()
    scaler: PreprocessingStep = RobustScaler()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns assigned to a group."""
        return (*self.categorical, *self.continuous, *self.skewed, *self.other)

    def fit(self, train_df: DataFrame) -> FittedPreprocessor:
        """Fit each step on ``train_df`` as transformed by the preceding steps."""
        require_columns(self.columns, train_df.columns)
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"A column can have only one role, but got {self.columns}."
            )
        steps: list[FittedTransformer] = []
        if self.replace_infinite is not None:
            float_cols = get_float_columns(
                train_df.selectExpr(*map(quoted, self.columns))
            )
            steps.append(InfinityReplacement(tuple(float_cols), self.replace_infinite))
            train_df = steps[0].transform(train_df)

        groups = [
            _ColumnGroup(self.categorical, [self.encoder]),
            _ColumnGroup(self.continuous, [self.imputer, self.scaler]),
            _ColumnGroup(self.skewed, [self.imputer, self.normalizer, self.scaler]),
            _ColumnGroup(self.other, []),
        ]
        features: list[str] = []
        for fitted in _fit_column_groups(train_df, groups):
            steps += fitted.steps
            features += fitted.features
        return FittedPreprocessor(tuple(steps), tuple(features))


def fit_steps(
    train_df: DataFrame, columns: Sequence[str], steps: Sequence[PreprocessingStep]
) -> FittedPreprocessor:
    """Fit a sequence of steps on ``columns``. Columns added by a step skip the later steps."""
    return _fit_column_groups(train_df, [_ColumnGroup(columns, steps)])[0]


class _ColumnGroup(NamedTuple):
    """A group of columns and the preprocessing steps applied to them."""

    columns: Sequence[str]
    steps: Sequence[PreprocessingStep]

    @property
    def needs_only_quantiles(self) -> bool:
        """Whether the group has columns and steps, and every step needs only exact quantiles."""
        all_exact = all(map(_needs_only_exact_quantiles, self.steps))
        return bool(self.columns and self.steps) and all_exact


def _fit_column_groups(
    train_df: DataFrame, groups: Sequence[_ColumnGroup]
) -> list[FittedPreprocessor]:
    """Fit groups concurrently, computing order statistics once for all quantile-only groups."""
    spark = train_df.sparkSession
    quantile_groups = [group for group in groups if group.needs_only_quantiles]
    ranks = {
        name: interpolation_ranks(
            [level for step in group.steps for level in step.levels]
        )
        for group in quantile_groups
        for name in group.columns
    }
    order_stats = compute_order_statistics(train_df, ranks, also_filled=True)

    def fit_group(group: _ColumnGroup) -> FittedPreprocessor:
        if not group.needs_only_quantiles:
            return _fit_sequentially(train_df, group)
        group_stats = {name: order_stats[name] for name in group.columns}
        return FittedPreprocessor(
            _fit_from_order_statistics(spark, group_stats, ranks, group.steps),
            tuple(group.columns),
        )

    return list(map_jobs(spark, fit_group, groups))


def _needs_only_exact_quantiles(step: PreprocessingStep) -> bool:
    is_exact_normalizer = type(step) is QuantileNormalizer and not step.rank_error
    return is_exact_normalizer or step in (MedianImputer(), RobustScaler())


def _fit_sequentially(train_df: DataFrame, group: _ColumnGroup) -> FittedPreprocessor:
    if not group.columns:
        return FittedPreprocessor((), ())
    train_df = train_df.selectExpr(*map(quoted, group.columns))
    fitted_steps = []
    for step in group.steps:
        fitted_steps.append(step.fit(train_df, group.columns))
        train_df = fitted_steps[-1].transform(train_df)
    return FittedPreprocessor(tuple(fitted_steps), tuple(train_df.columns))


def _fit_from_order_statistics(
    spark: SparkSession,
    order_stats: Mapping[str, OrderStatistics],
    ranks: Mapping[str, RankSelector],
    steps: Sequence[PreprocessingStep],
) -> tuple[FittedTransformer, ...]:
    """Fit ``steps`` from the raw order statistics, which suffice as every step is monotonic."""
    fitted_steps = []
    for step in steps:
        if fitted_steps and isinstance(fitted_steps[-1], FittedImputer):
            order_stats = {
                c: stats.filled(fitted_steps[-1].fills[c], ranks[c])
                for c, stats in order_stats.items()
            }
        elif fitted_steps:
            order_stats = _transform_order_statistics(
                spark, order_stats, fitted_steps[-1]
            )
        quantiles = {
            name: [*map(stats.quantile, step.levels)]
            for name, stats in order_stats.items()
        }
        fitted_steps.append(step.fit_quantiles(quantiles))
    return tuple(fitted_steps)


def _transform_order_statistics(
    spark: SparkSession,
    order_stats: Mapping[str, OrderStatistics],
    step: FittedTransformer,
) -> dict[str, OrderStatistics]:
    input_rows = zip_longest(
        *(stats.at_rank.values() for stats in order_stats.values())
    )
    transformed_rows = step.transform(
        create_small_df(spark, input_rows, make_schema(**double_fields(order_stats)))
    ).collect()
    return {
        name: replace(
            stats,
            at_rank={
                rank: row[name] for rank, row in zip(stats.at_rank, transformed_rows)
            },
        )
        for name, stats in order_stats.items()
    }
