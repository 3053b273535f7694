"""Feature generation, row filtering and column selection.

All transformations are projections or filters, so they need no shuffle and work on both batch and
streaming DataFrames. Unused features are pruned before they are computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskfold.functions.decisions import has_statements, segment
from riskfold.functions.numeric import (
    INFINITY,
    finite_or,
    number,
    number_sql,
    quoted,
    round_half_even,
)
from riskfold.functions.ratios import (
    DERIVED_FEATURES,
    get_derivable_features,
    derived_feature,
)
from riskfold.schema import REVENUE, TEST_FLAG

# Model inputs are rounded to this many decimals before cross-validation.
INPUT_DECIMALS = 6


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets by column name, marking test rows with ``test_flg``."""
    return train_df.withColumn(TEST_FLAG, lit(0)).unionByName(
        test_df.withColumn(TEST_FLAG, lit(1)), allowMissingColumns=True
    )


def is_train() -> Column:
    """Return a predicate that selects the training rows from :func:`union_train_test` output."""
    return col(TEST_FLAG) == 0


def get_float_columns(rows: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN and infinity."""
    return [name for name, dtype in rows.dtypes if dtype in ("double", "float")]


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns, which models must treat as categorical."""
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = get_float_columns(rows)
    return rows.selectExpr(
        *[
            (
                f"{number_sql(name)} AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in rows.columns
        ]
    )


def count_missing(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Count the null or NaN values across ``columns`` in each row."""
    float_cols = get_float_columns(rows)
    exprs = [
        number_sql(name) if name in float_cols else quoted(name) for name in columns
    ]
    return _count_true(f"{expr} IS NULL" for expr in exprs)


def count_infinite(columns: Sequence[str]) -> Column:
    """Count the infinite values across ``columns`` in each row."""
    return _count_true(f"abs({quoted(name)}) <=> {INFINITY}" for name in columns)


def _count_true(conditions: Iterable[str]) -> Column:
    """Count true conditions via an array, which unlike a long sum can be split up by codegen."""
    return F.expr(f"size(array_remove(array({', '.join(conditions)}), false))")


def with_missing_flags(rows: DataFrame, marker: str = REVENUE) -> DataFrame:
    """Add ``has_na`` over all columns, plus ``has_fin`` and ``no_fin`` if ``marker`` is present."""
    flags = {"has_na": (count_missing(rows, rows.columns) > 0).cast("int")}
    if marker in rows.columns:
        flags |= {"has_fin": has_statements(marker), "no_fin": ~has_statements(marker)}
    return rows.withColumns(flags)


def with_derived_features(rows: DataFrame) -> DataFrame:
    """Add the 30 financial ratios and two register features, skipping any that lack inputs."""
    return rows.withColumns(
        {name: derived_feature(name) for name in get_derivable_features(rows.columns)}
    )


def with_model_inputs(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Add ``segment`` and compute the raw or derived ``inputs`` as doubles, with NaN as null."""
    input_exprs = {
        name: derived_feature(name) if name in DERIVED_FEATURES else number(name)
        for name in inputs
    }
    return rows.withColumns({"segment": segment(), **input_exprs})


def replace_infinite(
    rows: DataFrame, replacement: float | None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace positive and negative infinity in ``columns`` (default: all floating-point ones)."""
    columns = get_float_columns(rows) if columns is None else columns
    return rows.withColumns({name: finite_or(name, replacement) for name in columns})


def round_inputs(
    rows: DataFrame, inputs: Sequence[str], decimals: int = INPUT_DECIMALS
) -> DataFrame:
    """Round numeric inputs so that floating-point noise in a ratio cannot affect a split."""
    string_cols = get_string_columns(rows)
    return rows.withColumns(
        {c: round_half_even(c, decimals) for c in inputs if c not in string_cols}
    )


def apply_missing_policy(train_df: DataFrame, policy: str | None) -> DataFrame:
    """Filter rows with missing values: ``drop`` them, ``keep`` only them, or no-op for ``None``."""
    if policy is None:
        return train_df
    if policy not in ("drop", "keep"):
        raise ValueError(
            f"Incomplete rows are handled by 'drop', 'keep' or None, not {policy!r}."
        )
    has_missing = count_missing(train_df, train_df.columns) > 0
    return train_df.filter(has_missing if policy == "keep" else ~has_missing)


def require_columns(required: Sequence[str], available: Sequence[str]) -> None:
    """Raise ``KeyError``, listing the available columns, if any required column is missing."""
    missing_cols = [name for name in required if name not in available]
    if missing_cols:
        raise KeyError(
            f"No such features: {missing_cols}. Available columns: {list(available)}."
        )


def select_features(
    rows: DataFrame,
    feature_cols: Sequence[str],
    renames: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``renames``, then select ``keep`` unchanged and ``feature_cols`` (numbers as doubles)."""
    renamed_df = rows.toDF(*[(renames or {}).get(name, name) for name in rows.columns])
    require_columns(feature_cols, renamed_df.columns)
    string_cols = get_string_columns(renamed_df)
    exprs = [
        quoted(c) if c in string_cols else f"{number_sql(c)} AS {quoted(c)}"
        for c in feature_cols
    ]
    return renamed_df.selectExpr(*map(quoted, keep), *exprs)
